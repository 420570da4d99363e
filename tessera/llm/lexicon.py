"""A Levenshtein automaton over a whole lexicon, run on many words at once.

The trie of all terms is intersected with the automaton of words at most one edit away:
a state is the set of (trie node, edits so far) that a word's bytes can have reached.
States become rows of a table, so a batch of words moves on byte by byte with one numpy
lookup; words that can no longer match drop out. Edits count UTF-8 bytes: one inserted,
missing or changed, or two neighbours swapped.
"""

from __future__ import annotations

import numpy as np

EXACT, FUZZY = 1, 2


def within_one_edit(one: bytes, other: bytes) -> bool:
    """Whether two different words are one edit apart."""
    shorter, longer = sorted((one, other), key=len)
    same = next((i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter))
    if shorter[same : same + 2] == longer[same : same + 2][::-1] and shorter[same + 2 :] == longer[same + 2 :]:
        return True
    return shorter[same + (len(shorter) == len(longer)) :] == longer[same + 1 :]


#: Added to the byte that must follow to complete a swap, in place of a number of edits.
_SWAP = 2


class Automaton:
    """``terms`` match with up to one edit, ``stems`` all words they begin.

    Terms that are ``strict`` match only as they are.
    """

    def __init__(self, terms: set[bytes], stems: set[bytes], strict: set[bytes]) -> None:
        self._children: list[dict[int, int]] = [{}]
        known = sorted(terms | stems | strict)
        self._terms, self._stems, self._strict = (
            {node for node, word in zip(map(self._end, known), known) if word in words}
            for words in (terms, stems, strict)
        )
        self._fuzzy = self._below(terms)
        used = sorted({byte for word in known for byte in word})
        self.classes = np.zeros(256, np.int64)
        self.classes[used] = np.arange(1, len(used) + 1)
        self._build([-1, *used])

    def _end(self, word: bytes) -> int:
        """The trie node of a word, made if it is new."""
        node = 0
        for byte in word:
            if byte not in self._children[node]:
                self._children[node][byte] = len(self._children)
                self._children.append({})
            node = self._children[node][byte]
        return node

    def _below(self, terms: set[bytes]) -> set[int]:
        """Trie nodes on the way to a term; only these may be reached with an edit."""
        nodes = set()
        for word in terms:
            node = 0
            nodes.add(node)
            for byte in word:
                node = self._children[node][byte]
                nodes.add(node)
        return nodes

    def _closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Places and those reached by leaving out a byte of a term."""
        more = {(x, 1) for node, edits in places if not edits for x in self._children[node].values()}
        places = places | {place for place in more if place[0] in self._fuzzy}
        return frozenset(place for place in places if place[1] == 0 or (place[0], 0) not in places)

    def _step(self, state: frozenset[tuple[int, int]], byte: int) -> frozenset[tuple[int, int]]:
        places = set()
        for node, edits in state:
            if edits >= _SWAP:
                if byte == edits - _SWAP:
                    places.add((node, 1))
                continue
            if byte in self._children[node]:
                child = self._children[node][byte]
                if not edits or child in self._fuzzy:
                    places.add((child, edits))
            if not edits and node in self._fuzzy:
                places.add((node, 1))
                for skipped, child in self._children[node].items():
                    if child in self._fuzzy:
                        places.add((child, 1))
                        after = self._children[child].get(byte)
                        if after in self._fuzzy:
                            places.add((after, _SWAP + skipped))
        return self._closed(places)

    def _build(self, alphabet: list[int]) -> None:
        """Number the reachable states; 0 is dead and 1 is any word after a stem."""
        first = self._closed({(0, 0)})
        numbers, queue = {frozenset(): 0, first: 2}, [first]
        table = {0: [0] * len(alphabet), 1: [1] * len(alphabet)}
        accepts = {0: 0, 1: EXACT, 2: 0}
        while queue:
            state = queue.pop()
            row = []
            for byte in alphabet:
                after = self._step(state, byte)
                if any(not edits and node in self._stems for node, edits in after):
                    row.append(1)
                    continue
                if after not in numbers:
                    numbers[after] = len(numbers) + 1
                    ends = {edits for node, edits in after if edits < _SWAP and node in self._terms}
                    ends |= {edits for node, edits in after if not edits and node in self._strict}
                    accepts[numbers[after]] = EXACT if 0 in ends else FUZZY if ends else 0
                    queue.append(after)
                row.append(numbers[after])
            table[numbers[state]] = row
        self.table = np.array([table[i] for i in range(len(table))], np.int32)
        self.accepts = np.array([accepts[i] for i in range(len(table))], np.int8)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """EXACT, FUZZY or 0 for each word of lower-case bytes ``data[start:end]``."""
        found = np.zeros(len(starts), np.int8)
        words, states = np.arange(len(starts)), np.full(len(starts), 2, np.int32)
        offset = 0
        while len(words):
            ended = ends[words] <= starts[words] + offset
            found[words[ended]] = self.accepts[states[ended]]
            words, states = words[~ended], states[~ended]
            states = self.table[states, self.classes[data[starts[words] + offset]]]
            found[words[states == 1]] = EXACT
            alive = states > 1
            words, states = words[alive], states[alive]
            offset += 1
        return found

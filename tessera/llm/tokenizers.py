"""Two public tokenizers read from their files, and the bytes that their tokens stand for.

``ByteTokens`` reads a byte-level BPE vocabulary (JSON), ``PieceTokens`` a sentencepiece
model. Both encode a text with a space in front and without special tokens; the strings
of special tokens in a text are plain text.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

#: How a byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder runs out of stack in much longer runs of white space.
_LONG_GAP = re.compile(r"\s{10000}")


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: visible characters
    of Latin-1 stand for themselves, the others for letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class _Tokens:
    """``pieces[i]`` holds the bytes of token i."""

    pieces: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces], np.int64)

    @property
    def id_type(self) -> np.dtype:
        """The smallest type that holds all ids."""
        return np.min_scalar_type(len(self.pieces))

    def whole(self, ids: list[int], text: str) -> bool:
        """Whether the tokens' bytes are those of a space and the text."""
        return b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode()


class ByteTokens(_Tokens):
    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, ids = _byte_letters(), model["vocab"]
        entries = [entry for entry in ids if all(letter in letters for letter in entry)]
        self.pieces = [b""] * (max(ids.values()) + 1)
        for entry in entries:
            self.pieces[ids[entry]] = bytes(letters[letter] for letter in entry)
        merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        #: Ids in the order of merges, if they have it: the fast encoder takes ids for ranks.
        self._ranked = [*map(ids.get, letters), *merged] if merged == sorted(merged) else []
        self._path = path

    @cached_property
    def _slow(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_file(self._path)
        encoder.encode_special_tokens = True
        return encoder

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {self.pieces[i]: i for i in self._ranked}
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> list[int]:
        if not self._ranked or (len(text) >= 10000 and _LONG_GAP.search(text)):
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokens(_Tokens):
    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, token: int) -> bytes:
        piece = self._model.id_to_piece(token)
        if self._model.is_byte(token):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids; the model itself puts the space in front."""
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def load(kind: type[_Tokens], path: str) -> _Tokens:
    """A tokenizer, read once in each Python process."""
    return kind(path)

"""Token alignment against a plain count over small rows, and the perfect hash."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from tessera.llm.alignment import A_FILE, B_FILE, align_tokens, token_alignment
from tessera.llm.perfect_hash import PerfectHash

TEXTS = [
    "The quick brown fox", "The quick brown fox", "", None, " ", "x", "naïve café — 漢字 🙂", "a\n\n\tb  c   d",
    "<|endoftext|></s><unk> ▁ <0x41>", "fi ﬁ\u0000 \r\n", "ab" * 9000, " " * 12000 + "end", "word " * 3000,
]


def _byte(letter: str) -> int:
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return ord(letter) if ord(letter) < 256 else [x for x in range(256) if x not in visible][ord(letter) - 256]


def _plain(texts):
    """The same columns, one document and token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/{A_FILE}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{B_FILE}")

    def pieces(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_bytes = [bytes(map(_byte, first.id_to_token(i))) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
            else second.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        whole = (" " + text).encode()
        return (a, a_bytes, b, b_bytes) if b"".join(a_bytes) == b"".join(b_bytes) == whole else ([],) * 4

    def ranges(ids, parts):
        end = 0
        for i, part in zip(ids, parts):
            yield i, end, end + len(part)
            end += len(part)

    aligned = []
    for text in texts:
        a, a_bytes, b, b_bytes = pieces(text) if text else ([],) * 4
        one, two = list(ranges(a, a_bytes)), list(ranges(b, b_bytes))
        links, low = [], 0
        for x, start, end in one:
            while low < len(two) and two[low][2] <= start:
                low += 1
            at = low
            while at < len(two) and two[at][1] < end:
                links.append((x, two[at][0]))
                at += 1
        cuts = sorted({end for _, _, end in one} & {end for _, _, end in two})
        groups, i, j = [], 0, 0
        for cut in cuts:
            own = [], []
            while i < len(one) and one[i][2] <= cut:
                own[0].append(str(one[i][0]))
                i += 1
            while j < len(two) and two[j][2] <= cut:
                own[1].append(str(two[j][0]))
                j += 1
            groups.append("|".join(map(",".join, own)))
        aligned.append((len(a), len(b), links, groups))
    counts = Counter(pair for *_, links, _ in aligned for pair in set(links))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
         sum(counts[x] for x in links), ";".join(groups))
        for n_a, n_b, links, groups in aligned
    ]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def test_equals_a_plain_count_in_one_shard_or_many(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    wanted = _plain(TEXTS)
    assert wanted[0][0] and wanted[6][0] and not wanted[2][0]
    for at_once in (1 << 21, 40):
        found = align_tokens(documents, at_once=at_once).orderBy("doc_id").select(*COLUMNS).collect()
        assert [tuple(row) for row in found] == wanted


def test_no_documents_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty).count() == 0
    twice = spark.createDataFrame([(None, "same"), (None, "same")], "doc_id long, text string")
    assert [row["count_sum"] for row in align_tokens(twice).collect()] == [2, 2]


def test_report_hashes_the_groups(spark, tmp_path):
    rows = [(1, "one two"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row["groups_sha256"] for row in token_alignment(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(_plain(["one two"])[0][-1].encode()).hexdigest(), 2: ""}


def test_perfect_hash_numbers_every_key_once_and_knows_others():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    numbers = PerfectHash(keys)
    assert sorted(numbers.find(keys)) == list(range(len(keys)))
    assert (numbers.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]

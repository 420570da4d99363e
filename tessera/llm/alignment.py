"""Align the tokens of two tokenizers, and count linked token pairs over the corpus.

Both tokenizers cut the same bytes: a space and the text. An A token and a B token are
linked where their byte ranges overlap; offsets where tokens of both end cut the text in
groups. A pair of ids counts the documents that hold it linked.

The texts are tokenized once and their ids written. A first pass over the ids finds the
distinct pairs, which a minimal perfect hash numbers. Each task then counts in a dense
vector over these numbers, and the vectors are summed as a tree. A second pass aligns
the documents again and looks the counts up. Pairs beyond ``at_once`` are counted and
looked up in shards by A id, one pass for each shard, so no vector outgrows a task.

Null, empty and not exactly restorable texts have no tokens: zeros and empty groups.
Repeated rows are documents of their own, also those without an id. Other columns of
the documents are left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.perfect_hash import PerfectHash
from tessera.llm.tables import read, written
from tessera.llm.tokenizers import ByteTokens, PieceTokens, load
from tessera.llm.words import chunks, text_bytes

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of packed ids that are aligned together, or one text.
PART = 1 << 17
#: Counts that travel together when vectors are summed.
BLOCK = 1 << 12
_COUNTS = "block int, counts array<long>"


class Links(NamedTuple):
    """The linked tokens of a part in text order; those of text i are ``first[i]`` up to
    ``first[i + 1]``. ``ends`` has 1 where the A token ends with the link, 2 for B."""

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def pairs(self) -> np.ndarray:
        return self.a << 32 | self.b

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each link over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def tokenize(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id with the token ids ``a`` and ``b`` of each document, packed in as few bytes
    as the vocabularies need.

    ``folder`` holds the files of both tokenizers on every executor (default: the
    environment variable TOKENIZER_DIR).
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = folder or os.environ["TOKENIZER_DIR"]
        first, second = load(ByteTokens, f"{where}/{A_FILE}"), load(PieceTokens, f"{where}/{B_FILE}")
        for batch in batches:
            low = 0
            for part in chunks(batch.column("text")):
                texts = [text or "" for text in part.to_pylist()]
                ids = list(zip(texts, first.encode(texts), second.encode(texts)))
                kept = [bool(t) and first.whole(a, t) and second.whole(b, t) for t, a, b in ids]
                columns = [
                    pa.array([np.array(row[i] if whole else [], kind).tobytes() for row, whole in zip(ids, kept)])
                    for i, kind in ((1, first.id_type), (2, second.id_type))
                ]
                own = batch.column("doc_id").slice(low, len(part))
                yield pa.record_batch([own, *columns], names=["doc_id", "a", "b"])
                low += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, a binary, b binary")


def _flat(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids in a column of packed ids and the offset of each text in them."""
    data, offsets = text_bytes(packed)
    return data.view(kind).astype(np.int64), offsets // kind.itemsize


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = text_bytes(batch.column("a"))
        low = 0
        while low < len(batch):
            high = int(np.searchsorted(offsets, offsets[low] + PART, "right")) - 1
            high = min(max(high, low + 1), len(batch))
            yield batch.slice(low, high - low)
            low = high


class _Aligner:
    """Links tokens by the lengths of both vocabularies."""

    def __init__(self, folder: str | None) -> None:
        where = folder or os.environ["TOKENIZER_DIR"]
        self._a, self._b = load(ByteTokens, f"{where}/{A_FILE}"), load(PieceTokens, f"{where}/{B_FILE}")

    def links(self, part: pa.RecordBatch) -> Links:
        """All links of a part. Both tokenizers cover the same bytes, so each stretch
        between neighbouring token ends lies in one token of either."""
        a, a_first = _flat(part.column("a"), self._a.id_type)
        b, _ = _flat(part.column("b"), self._b.id_type)
        a_ends, b_ends = np.cumsum(self._a.lengths[a]), np.cumsum(self._b.lengths[b])
        marks = np.zeros((a_ends[-1] if len(a) else 0) + 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] |= 2
        places = np.flatnonzero(marks)
        ends = marks[places]
        ended_a, ended_b = ends & 1, ends >> 1
        of_a = np.cumsum(ended_a, dtype=np.int64) - ended_a
        of_b = np.cumsum(ended_b, dtype=np.int64) - ended_b
        first = np.searchsorted(places, np.concatenate([[0], a_ends])[a_first], "right")
        return Links(a[of_a], b[of_b], ends, first)


def _group_texts(links: Links) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    closed = links.ends == 3
    group = np.cumsum(closed) - closed
    a, b = links.ends & 1 == 1, links.ends & 2 == 2
    groups = int(closed.sum())
    a_until = np.cumsum(np.bincount(group[a], minlength=groups))
    b_until = np.concatenate([[0], np.cumsum(np.bincount(group[b], minlength=groups))])
    places = np.arange(a.sum()) + b_until[group[a]], np.arange(b.sum()) + a_until[group[b]]
    ids, marks = np.empty((2, a.sum() + b.sum()), np.int32)
    ids[places[0]], ids[places[1]] = links.a[a], links.b[b]
    marks[:] = ord(",")
    ends = a_until + b_until[1:] - 1
    marks[a_until + b_until[:-1] - 1], marks[ends] = ord("|"), ord(";")

    scale = 10 ** np.arange(len(str(ids.max(initial=0))) - 1, -1, -1, dtype=np.int32)
    letters = np.concatenate([ids[:, None] // scale % 10 + ord("0"), marks[:, None]], axis=1).astype(np.uint8)
    shown = np.concatenate([ids[:, None] >= np.where(scale > 1, scale, 0), np.ones((len(ids), 1), bool)], axis=1)
    last = np.concatenate([[0], np.cumsum(closed)])[links.first]
    shown[ends[last[1:][np.diff(last) > 0] - 1], -1] = False
    sizes = np.concatenate([[0], np.cumsum(shown.sum(1))])
    offsets = sizes[np.concatenate([[0], ends + 1])[last]]
    texts = pa.LargeStringArray.from_buffers(len(last) - 1, pa.py_buffer(offsets), pa.py_buffer(letters[shown]))
    return texts.cast(pa.string())


def linked_pairs(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """The distinct linked pairs, as ``pair`` (A id times 2^32 plus B id)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = _Aligner(folder), np.empty(0, np.int64)
        for part in _parts(batches):
            seen = np.union1d(seen, aligner.links(part).pairs())
            if len(seen) > 1 << 21:
                yield pa.record_batch({"pair": seen})
                seen = seen[:0]
        yield pa.record_batch({"pair": seen})

    return tokens.mapInArrow(found, "pair long").distinct()


def _summed(vectors: DataFrame) -> DataFrame:
    """Sum blocks of counts as a tree: first among some tasks each, then all of a block."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                sums[block] = sums.get(block, 0) + counts.values.to_numpy()
        yield from _blocks(sums)

    branches = vectors.withColumn("branch", F.spark_partition_id() % 16)
    first = branches.repartition("block", "branch").select("block", "counts").mapInArrow(added, _COUNTS)
    return first.repartition("block").mapInArrow(added, _COUNTS)


def _blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, counts in sums.items():
        if counts.any():
            lists = pa.array([counts], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([block], pa.int32()), lists], names=["block", "counts"])


class PairCounts(NamedTuple):
    """Numbered pairs with their counts, and the highest count of each A id."""

    hash: PerfectHash
    counts: np.ndarray
    best: np.ndarray


def count_pairs(tokens: DataFrame, pairs: np.ndarray, folder: str | None = None) -> PairCounts:
    """In how many documents each of ``pairs`` is linked."""
    numbers = PerfectHash(np.sort(pairs))
    shared = tokens.sparkSession.sparkContext.broadcast(numbers)
    size = len(pairs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = _Aligner(folder), np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
        for part in _parts(batches):
            links = aligner.links(part)
            number = shared.value.find(links.pairs())
            text = np.repeat(np.arange(len(part)), np.diff(links.first))
            once = np.unique((text * size + number)[number >= 0])
            np.add.at(counts, once % size, 1)
        yield from _blocks(dict(enumerate(counts.reshape(-1, BLOCK))))

    counts = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
    if size:
        found = _summed(tokens.mapInArrow(counted, _COUNTS)).toArrow()
        for block, values in zip(found["block"].to_pylist(), found["counts"]):
            counts[block * BLOCK : (block + 1) * BLOCK] = values.values.to_numpy()
    counts = counts[:size]
    best = np.zeros(int(pairs.max(initial=0) >> 32) + 1, np.int64)
    np.maximum.at(best, numbers.keys >> 32, counts)
    shared.unpersist()
    return PairCounts(numbers, counts, best)


_SUMS = ("n_best", "count_sum")
_SIZES = ("n_a", "n_b", "n_groups", "n_links")


def _looked_up(tokens: DataFrame, counts: Broadcast[PairCounts], folder: str | None, last: bool) -> DataFrame:
    """Add a shard's part to ``n_best`` and ``count_sum``; the last shard's pass also
    describes the alignment and leaves the tokens out."""

    def looked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (numbers, held, best) = _Aligner(folder), counts.value
        for part in _parts(batches):
            links = aligner.links(part)
            number = numbers.find(links.pairs())
            own = np.where(number >= 0, held[number] if len(held) else 0, 0)
            top = (number >= 0) & (own == best[np.minimum(links.a, len(best) - 1)])
            sums = {
                name: pa.array(part.column(name).to_numpy() + links.per_text(values))
                for name, values in zip(_SUMS, (top, own))
            }
            kept = {name: part.column(name) for name in ("doc_id", "a", "b")}
            if last:
                ended = links.ends & 1, links.ends >> 1, links.ends == 3, np.ones(len(links.ends))
                sizes = {name: pa.array(links.per_text(values)) for name, values in zip(_SIZES, ended)}
                kept = {"doc_id": kept["doc_id"]} | sizes | {"groups": _group_texts(links)}
            yield pa.record_batch(kept | sums)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    described = ", ".join(f"{name} long" for name in _SIZES) + ", groups string"
    sums = ", ".join(f"{name} long" for name in _SUMS)
    return tokens.mapInArrow(looked, f"doc_id {kind}, {described if last else 'a binary, b binary'}, {sums}")


def align_tokens(documents: DataFrame, folder: str | None = None, at_once: int = 1 << 21) -> DataFrame:
    """One row per document: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair has the highest count of its A id), count_sum (over links) and
    ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``."""
    spark = documents.sparkSession
    tokens = written(tokenize(documents, folder), "tokens")
    pairs = written(linked_pairs(tokens, folder), "token-pairs")
    shards = -(-pairs.count() // at_once) or 1
    found = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    shard = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(shards))
    for i in range(shards):
        held = pairs.where(shard == i).toArrow()["pair"].to_numpy()
        counts = spark.sparkContext.broadcast(count_pairs(tokens, held, folder))
        found = _looked_up(found, counts, folder, last=i + 1 == shards)
        if i + 1 < shards:
            found = written(found, "token-counts")
            counts.unpersist()
    return found


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both tokenizers align in every document."""
    aligned = align_tokens(read(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")

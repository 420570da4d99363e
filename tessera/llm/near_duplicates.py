"""Near-duplicate documents by tensored MinHash banding, confirmed on full shingle sets.

A document's set holds its distinct runs of a few words. Two small collections of
MinHash bands are computed, and every pair of a band of the first and a band of the
second makes a table key: ``BANDS`` squared tables for the price of twice ``BANDS``
bands. Documents with equal sets are one representative from the start.

Documents that share a key form families. Families are compared whole: blocks of
documents meet pairwise in tasks of bounded size, count their common shingles exactly,
and report just enough links to connect what belongs together. No link between two
documents of a family is missed, and no list of all pairs is ever made. The connected
components of these links are the groups; their smallest doc_id stands for them.

Two documents with a similarity of 0.8 share a key with a chance of 0.9996. Texts with
fewer words than a shingle are one shingle; null texts and those without words are
linked with nothing. Rows with the same doc_id are one document if their texts agree.
A null doc_id counts as the smallest id. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bits import BitSet
from tessera.llm.tables import read, written
from tessera.llm.words import LOWER, chunks, find_words, mix, run_hashes
from tessera.operators.components import connected_components

BANDS, ROWS = 12, 3
#: Shingles of the documents that one task compares with each other, at most and at least.
MOST_SHINGLES, LEAST_SHINGLES = 500_000, 8_000
#: Documents without many shingles weigh this much, so that blocks hold few documents.
LEAST_WEIGHT = 400
_FIRST = -(1 << 63)
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of words."""
    found = find_words(column, LOWER)
    counts = np.diff(found.first)
    starts = np.arange(len(found.hashes))
    ends = np.repeat(found.first[1:], counts)
    whole = (starts + words <= ends) | (starts == np.repeat(found.first[:-1], counts))
    starts = starts[whole]
    hashes = run_hashes(found.hashes, starts, np.minimum(starts + words, ends[whole]))
    cuts = np.searchsorted(starts, found.first)
    return [np.unique(hashes[low:high]) for low, high in zip(cuts[:-1], cuts[1:])]


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash bands of non-empty sets: sets by twice ``BANDS``."""
    shingles = np.concatenate(sets)
    cuts = np.cumsum([0, *map(len, sets[:-1])])
    bands = np.zeros((len(sets), 2 * BANDS), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat((shingles ^ (seed >> np.uint64(7))) * seed, cuts)
        bands[:, i // ROWS] = mix(bands[:, i // ROWS] + least)
    return bands


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part in chunks(batch.column("text")):
                sets = shingle_sets(part, words)
                sizes = np.array(list(map(len, sets)))
                some = np.flatnonzero(sizes)
                bands: list[bytes | None] = [None] * len(sets)
                equal = np.zeros((2, len(sets)), np.int64)
                if len(some):
                    for i, own in zip(some, _bands([sets[i] for i in some])):
                        bands[i] = own.tobytes()
                        equal[:, i] = sets[i].sum().view(np.int64), mix(sets[i]).sum().view(np.int64)
                yield pa.record_batch(
                    [ids[: len(part)], pa.array(sizes), pa.array(equal[0]), pa.array(equal[1]), pa.array(bands, pa.binary())],
                    names=["doc", "shingles", "set1", "set2", "bands"],
                )
                ids = ids[len(part) :]

    return sketch


def _table_keys(bands: list[bytes]) -> np.ndarray:
    """All pairs of a first and a second band: sets by ``BANDS`` squared."""
    held = np.frombuffer(b"".join(bands), np.uint64).reshape(-1, 2, BANDS)
    salt = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(7))
    one, two = held[:, 0] + salt, mix(held[:, 1] + salt)
    return mix(one[:, :, None] + two[:, None, :]).reshape(len(bands), -1)


def _keys(known: BitSet | None):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                part = batch.slice(low, 2048)
                keys = _table_keys(part.column("bands").to_pylist())
                docs = np.repeat(part.column("doc").to_numpy(), keys.shape[1])
                keys = keys.ravel()
                if known:
                    passed = known.may_hold(keys)
                    keys, docs = keys[passed], docs[passed]
                yield pa.record_batch({"key": keys.view(np.int64), "doc": docs})

    return emit


def _families(representatives: DataFrame) -> DataFrame:
    """(doc, family) of the documents that share a table key with another one."""
    sketches = representatives.select("doc", "bands")
    keys = sketches.mapInArrow(_keys(None), "key long, doc long").groupBy("key")
    centres = keys.agg(F.count("*").alias("n"), F.min("doc").alias("centre")).where("n > 1")
    centres = written(centres.select("key", "centre"), "table-keys")
    shared = sketches.mapInArrow(_keys(BitSet.of(centres)), "key long, doc long")
    links = shared.join(centres, "key").where("doc != centre")
    found = connected_components(links.select(F.col("doc").alias("src"), F.col("centre").alias("dst")))
    roots = found.select(F.col("root").alias("v"), "root").distinct()
    return found.unionByName(roots).select(F.col("v").alias("doc"), F.col("root").alias("family"))


def _common(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    shingles, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    repeated = counts[column] > 1
    place = np.cumsum(counts > 1) - 1
    rows, column = rows[repeated], place[column[repeated]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[part], column[part] - low] = 1
        common += held @ held.T
    return common


def spanning_links(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents at least ``percent`` per cent similar."""
    common = _common(sets).astype(np.int64)
    sizes = np.array(list(map(len, sets)))
    union = sizes[:, None] + sizes - common
    linked = 100 * common >= percent * union
    left, links = set(range(len(docs))), []
    while left:
        queue = [left.pop()]
        while queue:
            at = queue.pop()
            near = left.intersection(np.flatnonzero(linked[at]).tolist())
            left -= near
            queue += near
            links += [(int(docs[at]), int(docs[x])) for x in near]
    return links


def _compare(percent: int):
    """Links inside each cell; a partition holds the rows of a cell one after the other."""

    def flush(docs: list, sets: list) -> pa.RecordBatch:
        links = spanning_links(np.array(docs), sets, percent) if len(docs) > 1 else []
        columns = [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)]
        return pa.record_batch(columns, names=["src", "dst"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, docs, sets = None, [], []
        for batch in batches:
            cells = zip(*(batch.column(name).to_pylist() for name in ("family", "one", "two")))
            for own, doc, held in zip(cells, batch.column("doc").to_pylist(), batch.column("set")):
                if own != cell:
                    yield flush(docs, sets)
                    cell, docs, sets = own, [], []
                docs.append(doc)
                sets.append(np.frombuffer(held.as_buffer(), np.uint64).copy())
        yield flush(docs, sets)

    return compare


def _links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links inside families. ``members`` has doc, family and shingles."""
    weight = F.greatest("shingles", F.lit(LEAST_WEIGHT))
    families = members.groupBy("family").agg(F.sum(weight).alias("weight"))
    total = families.agg(F.sum("weight")).first()[0] or 0
    size = min(MOST_SHINGLES, max(LEAST_SHINGLES, total // 200))
    blocks = F.ceil(F.col("weight") / size).cast("int")
    placed = written(members.join(families.select("family", blocks.alias("blocks")), "family"), "families")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for part in chunks(batch.column("text")):
                held = pa.array([x.tobytes() for x in shingle_sets(part, words)], pa.binary())
                own = batch.slice(low, len(part)).drop_columns(["text"])
                yield own.append_column("set", held)
                low += len(part)

    texts = documents.select(_known(F.col("doc_id")).alias("doc"), "text")
    texts = texts.join(placed.select("doc", "family", "blocks"), "doc")
    held = texts.select("doc", "family", "blocks", "text").mapInArrow(
        sets, "doc long, family long, blocks int, set binary"
    )
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = held.withColumn("block", block).withColumn("other", other).select(
        "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc", "set"
    )
    cells = cells.repartition("family", "one", "two").sortWithinPartitions("family", "one", "two")
    return cells.mapInArrow(_compare(percent), "src long, dst long")


def _known(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(_FIRST))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc, shingles, component) of each document; a component is its smallest doc_id."""
    texts = documents.select(_known(F.col("doc_id")).alias("doc_id"), "text")
    sketches = written(
        texts.mapInArrow(_sketches(words), "doc long, shingles long, set1 long, set2 long, bands binary"),
        "sketches",
    )
    some = sketches.where("shingles > 0")
    equal = ["shingles", "set1", "set2"]
    first = written(some.groupBy(equal).agg(F.min("doc").alias("first")), "equal-sets")
    representatives = some.join(first, equal).where("doc = first").dropDuplicates(["doc"])
    representatives = written(representatives.select("doc", "shingles", "bands"), "representatives")
    members = representatives.select("doc", "shingles").join(_families(representatives), "doc")
    components = connected_components(_links(documents, members, words, percent))
    components = components.select(F.col("v").alias("first"), "root")
    groups = some.drop("bands").join(first, equal).join(components, "first", "left")
    groups = groups.select("doc", "shingles", F.coalesce("root", "first").alias("component"))
    alone = sketches.where("shingles = 0").select("doc", "shingles", F.col("doc").alias("component"))
    return groups.unionByName(alone)


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of each group, unchanged."""
    groups = near_duplicate_groups(documents, words, percent)
    kept = groups.where("doc = component").select(F.col("doc").alias("_kept_doc")).distinct()
    return documents.join(kept, _known(F.col("doc_id")) == F.col("_kept_doc"), "left_semi")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, on pairs of words."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), words=2)
    return groups.select(
        F.nullif("doc", F.lit(_FIRST)).alias("doc_id"),
        F.col("shingles").alias("n_shingles"),
        F.nullif("component", F.lit(_FIRST)).alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"),
    )

"""Remove passages that occur earlier, by compacting a De Bruijn graph of the corpus.

Every run of ``WINDOW`` words is an edge of the graph. Only edges that occur more than
once matter. They are found in two steps, so that the many unique ones are never
shuffled: each window has an anchor, the shorter run inside it with the smallest hash,
and a window can only recur if its anchor does. Recurring edges that always follow each
other have the same sources, so they are compacted into one path, a repeated passage
with the coordinates of its first source. Joining the places where a path begins with
its first source tells which copies to remove.

Recurring anchors and path heads travel to the documents as bit sets of bounded size. A
full bit set only lets more windows through to the exact counts; it never loses one.

Words are runs without ASCII white space, compared as they are. A copy is later if its
doc_id is larger, or its place in the same document. Null ids count as the smallest;
rows with the same doc_id are one document and keep or lose the same words. Texts that
are null or shorter than a window keep all their words. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bits import BitSet
from tessera.llm.tables import read, written
from tessera.llm.words import EXACT, chunks, find_words, run_hashes

WINDOW, ANCHOR = 20, 10
#: Paths are cut at multiples of this many words, so that no task sorts a long text.
PATH_RANGE = 4096
_FIRST = -(1 << 63)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def _windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, their anchors, and the recurrence count of each anchor.

    The last array holds the anchor hash at every place where one stands.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(words) < WINDOW:
        return none
    ends = np.repeat(first[1:], np.diff(first))
    places = np.arange(len(words))
    runs = np.full(len(words), np.uint64(0xFFFFFFFFFFFFFFFF))
    whole = np.flatnonzero(places + ANCHOR <= ends)
    runs[whole] = run_hashes(words, whole, whole + ANCHOR) >> np.uint64(1)
    reach = WINDOW - ANCHOR + 1
    anchors = np.zeros(len(words), np.uint64)
    least = _sliding(runs, reach, np.minimum)
    valid = places + WINDOW <= ends
    anchors[: len(least)] = np.where(valid[: len(least)], least, 0)
    before = np.concatenate([np.zeros(reach - 1, np.uint64), anchors])
    chosen = _sliding(before, reach, np.maximum) == runs
    starts = np.flatnonzero(valid)
    return starts, anchors[starts], runs[chosen]


def _documents(batches: Iterator[pa.RecordBatch]):
    """Ids, word hashes and word bounds of parts of each batch of doc_id and text."""
    for batch in batches:
        ids = batch.column("doc_id").fill_null(_FIRST).to_numpy()
        for part in chunks(batch.column("text")):
            words = find_words(part, EXACT)
            yield ids[: len(part)], words.hashes, words.first
            ids = ids[len(part) :]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, first in _documents(batches):
        anchors, counts = np.unique(_windows(words, first)[2], return_counts=True)
        yield pa.record_batch({"key": anchors.view(np.int64), "n": counts})


def _edges(documents: DataFrame, keys: DataFrame, by_anchor: bool) -> DataFrame:
    """Windows (key, doc, start) whose anchor, or which themselves, may be in keys."""
    known = BitSet.of(keys)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, first in _documents(batches):
            starts, anchors, _ = _windows(words, first)
            if by_anchor:
                passed = known.may_hold(anchors)
                starts = starts[passed]
            hashes = run_hashes(words, starts, starts + WINDOW)
            if not by_anchor:
                passed = known.may_hold(hashes)
                starts, hashes = starts[passed], hashes[passed]
            text = np.searchsorted(first, starts, "right") - 1
            yield pa.record_batch(
                {
                    "key": hashes.view(np.int64),
                    "doc": ids[text],
                    "start": (starts - first[text]).astype(np.int32),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(emit, "key long, doc long, start int")


def _sources(back: int) -> Column:
    """A sum over all places of an edge, or the places just before them."""
    return F.sum(F.shiftright(F.xxhash64("doc", F.col("start") - back), 32))


def repeated_paths(documents: DataFrame) -> DataFrame:
    """Maximal passages whose windows all recur together.

    One row per path: key of its first window, number of windows, number of
    sources, and the first source (doc, start).
    """
    anchors = documents.select("doc_id", "text").mapInArrow(_anchors, "key long, n long")
    recurring = anchors.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    windows = _edges(documents, written(recurring, "anchors"), by_anchor=True)
    edges = windows.groupBy("key").agg(
        F.count("*").alias("sources"),
        F.min(F.struct("doc", "start")).alias("first"),
        _sources(0).alias("here"),
        _sources(1).alias("before"),
    )
    edges = edges.where("sources > 1").select("key", "sources", "first.*", "here", "before")
    part = Window.partitionBy("doc", F.expr(f"start div {PATH_RANGE}")).orderBy("start")
    follows = (F.lag("start").over(part) == F.col("start") - 1) & (F.lag("here").over(part) == F.col("before"))
    heads = edges.withColumn("head", ~F.coalesce(follows, F.lit(False)))
    runs = heads.withColumn("path", F.count_if("head").over(part))
    paths = runs.groupBy("doc", F.expr(f"start div {PATH_RANGE}").alias("range"), "path").agg(
        F.min(F.struct("start", "key", "sources")).alias("head"), F.count("*").alias("windows")
    )
    return paths.select("head.key", "windows", "head.sources", "doc", "head.start")


def later_copies(documents: DataFrame, paths: DataFrame) -> DataFrame:
    """Spans of words (doc, start, words) that repeat an earlier source of a path."""
    firsts = paths.select("key", "windows", F.col("doc").alias("of"), F.col("start").alias("at"))
    places = _edges(documents, paths.select("key"), by_anchor=False)
    later = (F.col("doc") != F.col("of")) | (F.col("start") != F.col("at"))
    spans = places.join(firsts, "key").where(later)
    return spans.select("doc", "start", (F.col("windows") + WINDOW - 1).cast("int").alias("words"))


_KEPT = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in columns:
        kept, counts, removed = [], [], []
        for text, own in zip(texts, spans):
            words = (text.as_py() or "").encode().split()
            left = words
            if own.is_valid:
                bounds = np.zeros(len(words) + 1, np.int64)
                spans_ = own.values
                starts = spans_.field("start").to_numpy()
                np.add.at(bounds, starts, 1)
                np.add.at(bounds, starts + spans_.field("words").to_numpy(), -1)
                left = [word for word, depth in zip(words, np.cumsum(bounds[:-1])) if not depth]
            kept.append(b" ".join(left))
            counts.append(len(words))
            removed.append(len(words) - len(left))
        texts = pa.array(kept, pa.binary()).cast(pa.string())
        yield pa.StructArray.from_arrays([texts, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], fields=list(_KEPT))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without passages that occur earlier; adds (or replaces) n_words and n_removed.

    The words that stay are joined by single spaces.
    """
    paths = written(repeated_paths(documents), "paths")
    spans = later_copies(documents, paths).distinct().groupBy("doc")
    spans = spans.agg(F.collect_list(F.struct("start", "words")).alias("_spans"))
    own = documents.select(F.struct(*documents.columns).alias("_row"), "doc_id", "text")
    joined = own.join(spans, F.coalesce("doc_id", F.lit(_FIRST)) == F.col("doc"), "left")
    without = F.arrow_udf(_without, "text string, n_words long, n_removed long")
    joined = joined.withColumn("_kept", without("text", "_spans"))
    own_columns = [x for x in documents.columns if x.lower() not in ("n_words", "n_removed")]
    columns = [F.col("_kept.text").alias("text") if x == "text" else F.col(f"_row.`{x}`") for x in own_columns]
    return joined.select(*columns, "_kept.n_words", "_kept.n_removed")


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", kept)

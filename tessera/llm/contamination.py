"""Find benchmark passages in training documents with suffix arrays.

Each task sorts all word suffixes of its shard of documents and binary-searches every
window of the benchmark in them, so no document leaves its partition. Neighbouring
window matches join into the longest verbatim matches. A benchmark is searched in
blocks of about ``BLOCK_BYTES``, one pass over the documents for each. A block's texts
are broadcast and cut into windows by the tasks; the matches of a pass are stored and its
broadcast is freed before the next one, so memory does not grow with the benchmark.

Words are runs of ASCII letters, digits and non-ASCII characters without ASCII case. An
item with fewer words than a window is one window; an item without words matches
nothing. Null and empty texts have no words and no matches. Items that share an id count
as one. Other columns of the documents are kept, repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, written
from tessera.llm.words import ALPHANUMERIC, chunks, find_words

WINDOW = 13
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
_MATCH = pa.struct(
    [("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("item_start", pa.int64())]
)
_FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH))])
_FOUND_DDL = (
    "n_words long, matches array<struct<item_id:string,start:long,words:long,item_start:long>>"
)


class Windows(NamedTuple):
    """Benchmark windows: word hashes (padded with zeros), sizes, items and places."""

    words: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    names: np.ndarray


def _windows(names: list[str | None], texts: list[str | None], size: int) -> Windows:
    found = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    counts = np.diff(found.first)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    items = np.repeat(np.arange(len(counts)), windows)
    places = np.arange(len(items)) - np.repeat(np.cumsum(windows) - windows, windows)
    sizes = np.minimum(counts[items], size)
    steps = np.arange(size)
    padded = np.append(found.hashes, np.zeros(size, np.uint64))
    words = np.where(steps < sizes[:, None], padded[(found.first[items] + places)[:, None] + steps], 0)
    return Windows(words.astype(np.uint64), sizes, items, places, np.array(names, object))


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's items dealt by hash to blocks of bounded size; one block at least."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [items.where(block == number) for number in range(count)]


def _shared(block: DataFrame) -> Broadcast:
    """The ids and texts of one block, broadcast."""
    rows = block.collect()
    return block.sparkSession.sparkContext.broadcast(([row[0] for row in rows], [row[1] for row in rows]))


def suffix_array(words: np.ndarray, size: int) -> np.ndarray:
    """Positions of a sequence of words in the order of the ``size`` words from there.

    Ranks of runs double in length until two overlapping runs span ``size`` words.
    """
    rank, span = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while True:
        step = min(span, size - span)
        following = np.zeros(len(rank), np.int64)
        following[: len(rank) - step] = rank[step:]
        pairs = rank * (len(rank) + 1) + following
        if span + step >= size:
            return np.argsort(pairs)
        rank, span = np.unique(pairs, return_inverse=True)[1].astype(np.int64), span + step


def _bound(words: np.ndarray, order: np.ndarray, windows: Windows, after: bool) -> np.ndarray:
    """For each window the first suffix not before it, or the first one after it."""
    low, high = np.zeros(len(windows.sizes), np.int64), np.full(len(windows.sizes), len(order))
    steps = np.arange(windows.words.shape[1])
    counted = steps < windows.sizes[:, None]
    rows = np.arange(len(low))
    while (low < high).any():
        middle = (low + high) // 2
        theirs = words[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
        differs = (theirs != windows.words) & counted
        at = np.argmax(differs, axis=1)
        smaller = np.where(differs[rows, at], theirs[rows, at] < windows.words[rows, at], after)
        active = low < high
        low, high = np.where(active & smaller, middle + 1, low), np.where(active & ~smaller, middle, high)
    return low


def _matches(column: pa.Array, windows: Windows, size: int) -> pa.Array:
    """Word count and longest verbatim matches of each text of a shard."""
    found = find_words(column, ALPHANUMERIC)
    counts = np.diff(found.first)
    begins = found.first[:-1] + np.arange(len(counts))
    words = np.zeros(len(found.hashes) + len(counts) + size, np.uint64)
    words[np.arange(len(found.hashes)) + np.repeat(np.arange(len(counts)), counts)] = found.hashes
    text = window = at = np.zeros(0, np.int64)
    if len(found.hashes) and len(windows.sizes):
        order = suffix_array(words, size)
        order = order[order < len(words) - size]
        low, high = _bound(words, order, windows, False), _bound(words, order, windows, True)
        window = np.repeat(np.arange(len(low)), high - low)
        at = order[np.arange(len(window)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)]
        text = np.searchsorted(begins, at, "right") - 1
    item, place = windows.items[window], windows.places[window]
    order = np.lexsort((at, at - place, item, text))
    text, item, place, at, size_ = (x[order] for x in (text, item, place, at, windows.sizes[window]))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(at - place) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(at))[1:] - 1
    matches = pa.StructArray.from_arrays(
        [
            pa.array(windows.names[item[first]], pa.string()),
            pa.array(at[first] - begins[text[first]]),
            pa.array(at[last] - at[first] + size_[last]),
            pa.array(place[first]),
        ],
        fields=list(_MATCH),
    )
    offsets = np.searchsorted(text[first], np.arange(len(counts) + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), matches)
    return pa.StructArray.from_arrays([pa.array(counts), lists], fields=list(_FOUND))


def covered_words(matches: Column) -> Column:
    """How many words of a document lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    nothing = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        nothing,
        lambda seen, x: F.struct(
            F.greatest(seen["to"], x["b"]).alias("to"),
            (seen["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(seen["to"], x["a"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def _search(shared: Broadcast, window: int) -> Callable[[str], Column]:
    """A function of a text column that searches it for the windows of a broadcast block."""

    @F.arrow_udf(_FOUND_DDL)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = _windows(*shared.value, window)
        for column in texts:
            parts = [_matches(part, windows, window) for part in chunks(column, SHARD_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _FOUND)

    return search


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add (or replace) n_words, matches, n_hit and contaminated in documents with a text.

    A document is contaminated when matches cover at least a twentieth of its words.
    """
    first, *others = _blocks(benchmark)
    texts, further, key = documents.select("text").where("text is not null"), [], F.sha2("text", 256).alias("_key")
    for block in others:
        shared = _shared(block)
        found = texts.select(key, _search(shared, window)("text").alias("_found"))
        matches = found.select("_key", F.explode("_found.matches").alias("match")).distinct()
        further.append(written(matches, "benchmark-matches"))
        shared.destroy()
    documents = documents.withColumn("_found", _search(_shared(first), window)("text"))
    matches = F.col("_found.matches")
    if further:
        more = reduce(DataFrame.union, further).groupBy("_key").agg(F.collect_list("match").alias("_more"))
        documents = documents.withColumn("_key", key).join(more, "_key", "left")
        matches = F.concat(matches, F.coalesce("_more", F.array()))
    documents = documents.withColumns({"n_words": F.col("_found.n_words"), "matches": matches})
    documents = documents.withColumn("n_hit", covered_words(F.col("matches"))).drop("_found", "_key", "_more")
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
    return documents.withColumn("contaminated", contaminated)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    row = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return find_contamination(row, benchmark).where("not contaminated").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from which benchmark items."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(documents, read(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )

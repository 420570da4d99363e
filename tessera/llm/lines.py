"""Reversible removal of lines that many documents share.

An index holds exact references (which document has which line) and, for each shard of
line keys, a cuckoo filter of the lines that enough documents share. Documents can be
added and removed: only keys whose status changes are written to or taken from the
filters. To clean documents, their lines pass the filters first; only the few that may
be shared are looked up in the exact reference counts. A shared line stays in the
largest doc_id that holds it and goes from all others.

A line's key is the line without ASCII white space at its ends and without ASCII case;
keys shorter than ``MIN_LENGTH`` code points always stay. A null or empty text is one
empty line. Rows with the same doc_id count as one document; a null doc_id counts as
smaller than all others. Other columns are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.cuckoo import CuckooFilter
from tessera.llm.tables import keeping_columns, read, written

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
#: A shard's filter holds about this many shared lines.
SHARD_KEYS = 1 << 19
#: A shard with more lines than this to look up is split between tasks by document, so
#: that a very common line is split too.
TASK_LINES = 1 << 21
_BLANK = b" \t\n\v\f\r"
_REFERENCES = "doc_id long, key binary, change int"


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """A 16-byte hash of a line without its case and margins; None if it is short."""
    line = line.strip(_BLANK).lower()
    if len(line) < min_length:
        return None
    if len(line) < 4 * min_length and len(line.decode("utf-8", "replace")) < min_length:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = {line_key(line) for line in (text.as_py() or "").encode().split(b"\n")}
            own.discard(None)
            ids += [doc_id] * len(own)
            keys += own
        yield pa.record_batch(
            [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array([1] * len(ids), pa.int32())],
            names=["doc_id", "key", "change"],
        )


def line_references(documents: DataFrame) -> DataFrame:
    """One row per document and distinct long line."""
    return documents.select("doc_id", "text").mapInArrow(_references, _REFERENCES)


def _shared(references: DataFrame) -> DataFrame:
    """Exact counts: lines that enough documents hold, and the last of these."""
    held = references.groupBy("key", "doc_id").agg(F.sum("change").alias("held")).where("held > 0")
    counted = held.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    return counted.where(F.col("documents") >= MIN_DOCUMENTS)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _shards_for(shared: DataFrame) -> int:
    return shared.count() // SHARD_KEYS + 1


def _numbers(keys: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _update(changes: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter with the changed keys added or removed."""
    shard = int((changes if len(changes) else filters)["shard"].iloc[0])
    added = _numbers(changes["key"][changes["now"]])
    if len(filters):
        held = CuckooFilter(np.frombuffer(filters["buckets"].iloc[0], np.uint16).copy())
        held.remove(_numbers(changes["key"][~changes["now"]]))
        if held.add(added):
            return pd.DataFrame({"shard": [shard], "buckets": [held.buckets.tobytes()]})
        return pd.DataFrame({"shard": [shard], "buckets": [None]})
    return pd.DataFrame({"shard": [shard], "buckets": [CuckooFilter.of(added).buckets.tobytes()]})


_FILTERS = "shard int, buckets binary"


@dataclass
class LineIndex:
    """Exact references, the lines shared by enough documents, and their filters, one for
    each of ``shards`` parts of the keys."""

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, documents: DataFrame) -> LineIndex:
        references = written(line_references(documents), "line-references")
        shared = written(_shared(references), "shared-lines")
        shards = _shards_for(shared)
        return cls(references, shared, _fill(shared, shards), shards)

    def add(self, documents: DataFrame) -> LineIndex:
        """The index with more documents."""
        return self._change(line_references(documents))

    def remove(self, documents: DataFrame) -> LineIndex:
        """The index without documents that it holds, given with their texts."""
        return self._change(line_references(documents).withColumn("change", F.lit(-1)))

    def _change(self, changes: DataFrame) -> LineIndex:
        changes = written(changes, "line-changes")
        references = self.references.unionByName(changes)
        touched = changes.select("key").distinct()
        counted = _shared(references.join(touched, "key", "left_semi"))
        untouched = self.shared.join(touched, "key", "left_anti")
        shared = written(untouched.unionByName(counted), "shared-lines")
        if (shards := _shards_for(shared)) > 2 * self.shards:
            return LineIndex(references, shared, _fill(shared, shards), shards)
        shard = _shard(self.shards).alias("shard")
        before, after = self.shared.select("key"), shared.select("key")
        gone = before.join(after, "key", "left_anti").withColumn("now", F.lit(False))
        new = after.join(before, "key", "left_anti").withColumn("now", F.lit(True))
        changed = gone.unionByName(new).select(shard, "key", "now").groupBy("shard")
        filters = changed.cogroup(self.filters.groupBy("shard")).applyInPandas(_update, _FILTERS)
        filters = written(filters, "line-filters")
        full = filters.where("buckets is null").select("shard")
        again = _fill(shared.select(shard, "key").join(full, "shard", "left_semi"), self.shards)
        filters = filters.where("buckets is not null").unionByName(again)
        return LineIndex(references, shared, filters, self.shards)


def _fill(shared: DataFrame, shards: int) -> DataFrame:
    def fill(keys: pd.DataFrame) -> pd.DataFrame:
        buckets = CuckooFilter.of(_numbers(keys["key"])).buckets.tobytes()
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "buckets": [buckets]})

    keys = shared.select(_shard(shards).alias("shard"), "key").groupBy("shard")
    return written(keys.applyInPandas(fill, _FILTERS), "line-filters")


def _pass_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that may be shared. Each shard's filter comes just before its lines."""
    shard, held = None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(low, high - low)
            if shards[low] != shard:
                shard, held = shards[low], None
            while part.num_rows and part.column("buckets")[0].is_valid:
                held = CuckooFilter(np.frombuffer(part.column("buckets")[0].as_py(), np.uint16))
                part = part.slice(1)
            if held is not None and part.num_rows:
                keys = part.column("key")
                passed = pa.array(held.may_hold(_numbers(keys.to_pylist())))
                yield part.select(["doc_id", "key"]).filter(passed)


def shared_lines_of(references: DataFrame, index: LineIndex) -> DataFrame:
    """(doc_id, key) of the lines to drop: shared, and not in their last document."""
    shard = _shard(index.shards).alias("shard")
    sizes = index.references.groupBy(shard).agg((F.count("*") / TASK_LINES).cast("int").alias("more"))
    splits = F.broadcast(index.filters.join(sizes, "shard").select("shard", (F.col("more") + 1).alias("splits")))
    lines = references.select(shard, "doc_id", "key").join(splits, "shard").select(
        "shard",
        F.pmod(F.xxhash64("doc_id"), F.col("splits")).cast("int").alias("split"),
        "doc_id",
        "key",
        F.lit(None).cast("binary").alias("buckets"),
    )
    filters = index.filters.join(splits, "shard").select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"),
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("binary").alias("key"),
        "buckets",
    )
    dealt = lines.unionByName(filters).repartition("shard", "split")
    dealt = dealt.sortWithinPartitions("shard", F.col("buckets").isNull())
    maybe = dealt.mapInArrow(_pass_filters, "doc_id long, key binary")
    exact = maybe.join(index.shared.select("key", "last"), "key")
    return exact.where("doc_id is null or doc_id < last").select("doc_id", "key")


_CLEANED = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def _without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, dropped in columns:
        kept, counts, gone = [], [], []
        for text, keys in zip(texts, dropped):
            if not keys.is_valid:
                kept.append(text.as_py())
                counts.append((kept[-1] or "").count("\n") + 1)
                gone.append(0)
                continue
            drop = set(keys.as_py())
            lines = (text.as_py() or "").encode().split(b"\n")
            left = [line for line in lines if line_key(line) not in drop]
            kept.append(b"\n".join(left).decode())
            counts.append(len(lines))
            gone.append(len(lines) - len(left))
        columns_ = [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
        yield pa.StructArray.from_arrays(columns_, fields=list(_CLEANED))


ADDED = ("n_lines", "n_dropped")


def drop_shared_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Documents of the index without shared lines, with n_lines and n_dropped added (or
    replaced).

    A text that loses all its lines becomes empty; a null text stays null.
    """
    dropped = shared_lines_of(line_references(documents), index)
    dropped = dropped.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("key").alias("_drop"))
    own = documents.select(F.struct(*documents.columns).alias("_row"), "doc_id", "text")
    joined = own.join(dropped, F.col("doc_id").eqNullSafe(F.col("_of")), "left")
    without = F.arrow_udf(_without, "text string, n_lines long, n_dropped long")
    cleaned = joined.withColumn("_cleaned", without("text", "_drop"))
    columns = [
        F.col("_cleaned.text").alias("text") if name == "text" else F.col(f"_row.`{name}`")
        for name in documents.columns
        if name.lower() not in ADDED
    ]
    return cleaned.select(*columns, *(f"_cleaned.{name}" for name in ADDED))


def remove_shared_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines they share with others, columns unchanged."""
    index = LineIndex.of(documents)
    return keeping_columns(lambda own: drop_shared_lines(own, index), documents, ADDED)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many it loses, and a digest of what it keeps."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    cleaned = drop_shared_lines(documents, LineIndex.of(documents))
    kept = F.coalesce("text", F.lit("")).cast("binary")
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))

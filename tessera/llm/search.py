"""Exact top-k inner-product search by no-random-access aggregation.

Vectors stay in their partitions and are read in blocks; each dimension of a block is a
sorted list of its values. Queries read all lists in step, from the best end of each.
What has been read of a vector, and the value that each list has come to, bound its score
from above. A query's lower bound is the score of its k-th best vector so far, carried
from block to block; it starts from a small sample of all vectors. Reading stops when few
vectors can still reach that bound. Only these are read to the end, for their scores.

Queries are broadcast in blocks of bounded size, each for one pass over the vectors. Every
task returns the best it found, which are merged per query.

Missing dimensions of shorter vectors count as zero. A query never finds its own id. Equal
scores go to the smaller id. Rows repeated with the same id are candidates each; a
repeated query asks once, with its smallest vector. Fewer candidates than k give fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, written

#: Vectors whose lists are sorted together, and queries that read them together.
BLOCK = 1024
#: Queries that are broadcast together.
QUERY_BLOCK = 1 << 15
#: Vectors that give the first lower bounds.
SAMPLE = 4096
#: Shares of the lists read before each look at the bounds, and the share of vectors that
#: may be left for a query to stop.
DEPTHS = (0.5, 0.6, 0.7, 0.8, 0.9)
FEW = 0.03
_FOUND = "query_id long, vec_id long, score long"


class Queries(NamedTuple):
    """Ids and vectors of some queries, and scores that their k best are known to reach."""

    ids: np.ndarray
    vectors: np.ndarray
    bar: np.ndarray


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def within_reach(queries: np.ndarray, vectors: np.ndarray, bar: np.ndarray) -> tuple[np.ndarray, float]:
    """Which vectors (rows) may score ``bar`` or more for each query (column), and the
    share of the lists that was read to know."""
    count = len(vectors)
    order = np.sort(vectors, axis=0)
    place = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    left = np.ones((count, len(queries)), bool)
    if not np.isfinite(bar).any():
        return left, 1.0
    for depth in DEPTHS:
        taken = max(1, int(count * depth))
        # An unread value is no better than the last one read of its list.
        from_top = np.where(place >= count - taken, vectors, order[count - taken])
        from_bottom = np.where(place < taken, vectors, order[taken - 1])
        left = from_top @ up + from_bottom @ down >= bar
        if left.mean() <= FEW:
            return left, depth
    return left, depth


def _scores(queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Whole scores of some (vector, query) pairs, a bounded number at a time."""
    found = np.empty(len(rows), np.int64)
    for low in range(0, len(rows), 1 << 15):
        part = slice(low, low + (1 << 15))
        found[part] = np.einsum("ij,ij->i", vectors[rows[part]], queries[columns[part]])
    return found


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best of each query among columns of (query, vec_id, score)."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def search(queries: Queries, batches: Iterator[tuple[np.ndarray, np.ndarray]], k: int) -> np.ndarray:
    """(query, vec_id, score) of the k best of each query over batches of ids and vectors,
    without those below the query's bar. Queries are numbered by place."""
    best, bar = np.empty((3, 0), np.int64), queries.bar.copy()
    for ids, vectors in batches:
        for low in range(0, len(queries.ids), BLOCK):
            part = slice(low, low + BLOCK)
            left, _ = within_reach(queries.vectors[part], vectors, bar[part])
            rows, columns = np.nonzero(left & (ids[:, None] != queries.ids[part]))
            scores = _scores(queries.vectors[part], vectors, rows, columns)
            kept = scores >= bar[part][columns]
            better = _best(np.stack([columns + low, ids[rows], scores])[:, kept], k)
            best = np.concatenate([best, better], axis=1)
        best = _best(best, k)
        last = np.flatnonzero(np.bincount(best[0], minlength=len(bar)) == k)
        ends = np.searchsorted(best[0], last, "right") - 1
        bar[last] = np.maximum(bar[last], best[2, ends])
    return best


def _pass(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best partners of broadcast queries in each partition of the vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                part = batch.slice(low, BLOCK)
                yield part.column("vec_id").to_numpy(), _matrix(part.column("vector"), shared.value.vectors.shape[1])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, ids, scores = search(shared.value, blocks(batches), k)
        yield pa.record_batch({"query_id": shared.value.ids[query], "vec_id": ids, "score": scores})

    return vectors.select("vec_id", "vector").mapInArrow(found, _FOUND)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """The k best partners of each query by inner product, as query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (whole numbers below 2^53 in any product sum);
    ``is_query`` tells which rows are queries too.
    """
    vectors = written(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    sizes = vectors.agg(F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    sample = vectors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    sample = written(sample, "sampled-vectors") if sizes["queries"] else sample
    blocks = -(-sizes["queries"] // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks or 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for i in range(blocks):
        asked = vectors.where("is_query").where(block == i).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        asked = asked.toArrow().combine_chunks()
        if not len(asked):
            continue
        ids = asked["vec_id"].to_numpy()
        held = Queries(ids, _matrix(asked["vector"].chunk(0), sizes["width"]), np.full(len(ids), -np.inf))
        bars = _pass(sample, held, k).groupBy("query_id").agg(F.sort_array(F.collect_list("score"), False).alias("best"))
        known = {row["query_id"]: row["best"][k - 1] for row in bars.where(F.size("best") >= k).collect()}
        held = held._replace(bar=np.array([known.get(x, -np.inf) for x in ids.tolist()]))
        found = _pass(vectors, held, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.union(written(found.select(*ranked.columns), "partners"))
    return ranked


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector, in 256ths rounded down, of embeddings without gaps."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return embeddings.where(usable & F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return nearest(whole_vectors(read(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)

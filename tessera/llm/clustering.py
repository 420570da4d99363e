"""Cluster whole-number vectors around centroids with scalar lookup tables.

In each round, every task tabulates the squared difference to all centroids for each
dimension and each integer that occurs in it. The distances of a vector are then sums of
table rows, gathered with numpy. Vectors stay where they are: a round moves only the
sums and sizes of clusters, one row per task and cluster.

The first centroids are the vectors with the smallest hashes of their ids, so a rerun
gives the same clusters. Fewer vectors than centroids make one centroid each, and no
vectors an empty result. Equal distances go to the centroid with the smaller number. A
cluster that loses all its vectors keeps its centroid. Repeated rows count each; rows
without an id are clustered but make centroids only if there are too few others.
Distances and their sums are exact 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, written

#: Vectors whose distances are summed together, so that they stay in the processor's cache.
ROWS = 1024


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector (row) to each centroid (column)."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, own in zip(vectors.T, centroids.T):
        occurring, place = np.unique(values, return_inverse=True)
        table = (occurring[:, None] - own) ** 2
        for low in range(0, len(vectors), ROWS):
            total[low : low + ROWS] += table[place[low : low + ROWS]]
    return total


def _sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Size and component sums of each cluster."""
    width = centroids.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            held = _matrix(batch.column("vector"), width)
            nearest = squared_distances(held, centroids).argmin(1)
            order = np.argsort(nearest, kind="stable")
            clusters, first = np.unique(nearest[order], return_index=True)
            if len(held):
                sizes[clusters] += np.diff([*first, len(held)])
                sums[clusters] += np.add.reduceat(held[order], first, axis=0)
        used = np.flatnonzero(sizes)
        lists = pa.array(list(sums[used]), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(used), pa.array(sizes[used]), lists], names=["cluster", "size", "sums"])

    found = vectors.select("vector").mapInArrow(summed, "cluster long, size long, sums array<long>")
    total = F.array(*(F.sum(F.get("sums", i)) for i in range(width)))
    return found.groupBy("cluster").agg(F.sum("size").alias("size"), total.alias("sums"))


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            cluster = distances.argmin(1)
            distance = distances[np.arange(len(cluster)), cluster]
            columns = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(nearest, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the final centroids.

    ``vectors`` has vec_id and vector, an array of whole numbers without gaps, all of one
    length.
    """
    vectors = written(vectors.select("vec_id", "vector"), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return vectors.selectExpr("vec_id", "int(null) cluster", "bigint(null) distance"), np.empty((0, 0), np.int64)
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = centroids.copy()
        for row in _sums(vectors, centroids).collect():
            centroids[row["cluster"]] = [total // row["size"] for total in row["sums"]]
    return _assigned(vectors, centroids), centroids


def scaled_vectors(embeddings: DataFrame, width: int) -> DataFrame:
    """vec_id and vector, in 256ths rounded down, of embeddings with ``width`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return embeddings.where((F.size("embedding") == width) & finite).select("vec_id", vector.alias("vector"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding with 64 components, and how tight the clusters are."""
    vectors = scaled_vectors(read(spark, folder, "embeddings"), 64)
    assigned, centroids = cluster_vectors(vectors)
    assigned = written(assigned, "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids]
    total = sum(row["cluster_inertia"] for row in sums)
    described = [(row["cluster"], row["cluster_inertia"], total, digests[row["cluster"]]) for row in sums]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row for each cluster, so at most 40.
    about = F.broadcast(spark.createDataFrame(described, columns))
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])

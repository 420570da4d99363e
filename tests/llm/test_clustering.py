"""Centroid clusters against plain integer arithmetic over small rows."""

import hashlib
import math
import random

from tessera.llm.clustering import cluster_vectors, embedding_clusters


def _plain(rows, clusters, rounds):
    """(cluster, distance) of each kept row and the centroids, one vector at a time."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64
            and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centroids = [vector for _, vector in drawn[:clusters]]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in kept:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    return {i: nearest(vector)[::-1] for i, vector in kept}, centroids


def test_equals_plain_arithmetic(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(draw.choice((-1, 0, 1)), 0.3) for _ in range(64)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]
    rows += [(400, None), (401, [0.5] * 63), (402, [float("nan")] * 64), (403, [None] * 64), (404, [float("inf")] * 64)]
    rows += [(405, [1e5] * 64), (406, [-1e5] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    wanted, centroids = _plain(rows, 40, 5)
    found = embedding_clusters(spark, str(tmp_path)).collect()
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found} == wanted
    total = sum(distance for _, distance in wanted.values())
    for row in found:
        text = ",".join(map(str, centroids[row["cluster"]]))
        assert row["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["inertia"] == total
        assert row["cluster_inertia"] == sum(d for c, d in wanted.values() if c == row["cluster"])


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0, 0]), (None, [9, 9]), (1, [0, 0])], "vec_id long, vector array<long>")
    found, centroids = cluster_vectors(few, clusters=40)
    assert len(centroids) == 3 and {row["distance"] for row in found.collect()} == {0}
    assert cluster_vectors(few.where("false"))[0].count() == 0

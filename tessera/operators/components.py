"""Connected components of a graph given as an edge list, by star contraction.

Each round points the neighbours of every vertex at the smallest vertex among them,
first the larger neighbours, then the smaller ones. Paths halve instead of shrinking by
one step, so long chains need few rounds. There is no limit on rounds: the loop ends
when a round changes nothing, which leaves every vertex linked to the smallest of its
component. Edges are checkpointed every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage.workspace import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    found = both.where("dst > src").join(least, "src")
    return found.select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    found = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    own = least.select("src", F.col("least").alias("dst"))
    return found.where("src != dst").unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(v, root)`` for every vertex of ``edges(src, dst)`` that is not its component's
    smallest, which is its root. Self-links and links with a NULL end are ignored."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    edges, seen = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("src", "dst"), 24))).first()
        if state == seen:
            return edges.select(F.col("src").alias("v"), F.col("dst").alias("root"))
        edges, seen = _small_star(_large_star(edges)).checkpoint(), state


def connected_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(v, label)`` and ``edges(src, dst)`` (undirected) to ``(v, label)`` where
    every vertex carries the smallest non-NULL initial label of its component."""
    roots = connected_components(edges)
    placed = vertices.select("v", "label").join(roots, "v", "left")
    placed = placed.withColumn("root", F.coalesce("root", "v"))
    labels = placed.groupBy("root").agg(F.min("label").alias("label"))
    return placed.drop("label").join(labels, "root").select("v", "label")

"""Competition ranks ("1 plus the number of rows strictly better") at scale.

A window without PARTITION BY runs in a single task, so global ranks are computed
without one: a top-k keeps the k best values per map task before anything is
shuffled, and full ranks reuse the distributed dense-key assigner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_dense_keys

# Distinct values whose running total one task computes.
RANK_RANGE = 100_000


def top_ranked(df: DataFrame, value: str, n: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` descending is at most ``n`` (ties can
    give more than ``n`` rows), with the rank. NULL values rank after all others.

    Only the best ``n`` values reach the driver: every value that outranks a kept row
    is itself among them, so they determine every kept rank exactly."""
    spark = df.sparkSession
    best = [r[0] for r in df.where(F.col(value).isNotNull()).select(value).orderBy(F.col(value).desc()).limit(n).collect()]
    if len(best) < n:
        # Everything ranks within n: non-NULL values by position, NULLs after them all.
        kept = df
        null_rank = len(best) + 1
    else:
        kept = df.where(F.col(value) >= F.lit(best[-1]))
        null_rank = None
    ranks = []
    for i, v in enumerate(best):
        if i == 0 or v != best[i - 1]:
            ranks.append((v, i + 1))
    dtype = df.schema[value].dataType.simpleString()
    rank_df = spark.createDataFrame(ranks, f"_v {dtype}, _rank int") if ranks else None
    if rank_df is None:
        return kept.withColumn(rank_name, F.lit(null_rank).cast("int"))
    joined = kept.join(F.broadcast(rank_df), kept[value] == rank_df["_v"], "left")
    rank_col = F.col("_rank") if null_rank is None else F.coalesce(F.col("_rank"), F.lit(null_rank))
    return joined.withColumn(rank_name, rank_col.cast("int")).drop("_v", "_rank")


def competition_rank(df: DataFrame, order: Column, value: str, rank_name: str) -> DataFrame:
    """Add ``rank_name`` (BIGINT): 1 plus the number of rows that come strictly before this
    row's ``value`` under ``order`` (rows with equal values share a rank).

    Rows are counted per distinct value first, so a very common value is one row. The
    distinct values get running totals range by range, and join back on the value."""
    counts = assign_dense_keys(df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")), [order], "_seq").frame
    counts = counts.withColumn("_range", F.expr(f"_seq div {RANK_RANGE}"))
    sums = counts.groupBy("_range").agg(F.sum("_n").alias("_in_range"))
    sums = sums.withColumn("_before", F.sum("_in_range").over(Window.orderBy("_range")) - F.col("_in_range"))
    inside = F.sum("_n").over(Window.partitionBy("_range").orderBy("_seq")) - F.col("_n")
    first = counts.withColumn("_inside", inside).join(sums, "_range")
    first = first.select(F.col(value).alias("_value"), (F.col("_before") + F.col("_inside") + 1).alias(rank_name))
    return df.join(first, df[value].eqNullSafe(first["_value"]), "left").drop("_value")

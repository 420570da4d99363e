"""Dense surrogate keys 1..N assigned in a total order, without a single-task window.

A global ``row_number()`` puts every row in one task. Instead rows are range-partitioned
and sorted on the order, each row gets its position inside its partition, the result is
checkpointed (range bounds are sampled and could move if recomputed), and every
partition's offset is the number of rows in the partitions before it. The offsets table
has one row per partition, so broadcasting it is bounded by the partition count.
Because the order is total, the keys do not depend on how the data was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.storage.workspace import checkpoint_dir

_LOW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


@dataclass(frozen=True)
class KeyedFrame:
    """A checkpointed frame with its dense key column and its exact row count."""

    frame: DataFrame
    rows: int


def assign_dense_keys(
    df: DataFrame, order: Sequence[Column], key: str, partitions: int | None = None
) -> KeyedFrame:
    """Number the rows of ``df`` 1..N under ``order`` into column ``key`` (BIGINT).

    ``order`` must be total for reproducible keys; rows equal in every order column get
    consecutive keys in an unspecified order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__pos"), _LOW_BITS)
    counts = positioned.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["__part"]):
        offsets.append((int(row["__part"]), total))
        total += int(row["__rows"])
    offset_df = spark.createDataFrame(offsets, "__part long, __offset long")
    local = F.col("__pos").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    keyed = (
        positioned.withColumn("__part", part)
        .join(F.broadcast(offset_df), "__part")
        .withColumn(key, (F.col("__offset") + local + F.lit(1)).cast("bigint"))
        .drop("__part", "__pos", "__offset")
    )
    return KeyedFrame(keyed, total)

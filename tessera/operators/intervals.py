"""Version validity intervals over ordered rows of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def close_intervals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], start: str, end: str
) -> DataFrame:
    """Add ``end``: the next row's ``start`` minus one day within the key, NULL for the
    last row or when the next start is NULL (a type-2 validity interval)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def number_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the row's 1-based position within its key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))

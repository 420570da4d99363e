"""Left lookups of a natural key against a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: A dimension of more rows is looked up by hash. A sort would hold a task's share of the
#: left side in memory, a hash table holds only its share of the dimension.
HASHED_FROM = 1_000_000


def by_hash(right: DataFrame, rows: int | None) -> DataFrame:
    """``right``, with its ``rows``, as the side of a join that is hashed if it is large.
    Its keys should hardly repeat, since a hash table cannot be spilled to disk."""
    return right.hint("shuffle_hash") if (rows or 0) > HASHED_FROM else right


def left_lookup(left: DataFrame, right: DataFrame, left_on: str, right_on: str, rows: int | None = None) -> DataFrame:
    """Left outer equi-join keeping every left row; repeated right keys multiply rows.

    Spark broadcasts the right side if its size in bytes is small enough; otherwise both
    sides are shuffled and adaptive execution splits skewed keys of the left side. ``rows``
    is the size of the right side, if known."""
    return left.join(by_hash(right, rows), left[left_on] == right[right_on], "left")

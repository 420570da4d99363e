"""Delivered CSV files read into bronze tables.

Fields bind by position (header names are ignored), everything is read as text and
typed afterwards, a malformed row fails the load, an unquoted empty field is NULL while
a quoted empty field is the empty string, doubled quotes inside quotes are one quote and
trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codes import MAX_TEXT_LENGTH
from tessera.functions.measures import strict_int
from tessera.sources.bronze import BRONZE_TYPES, FEED_COLUMNS

# Stand-in for NULL that never occurs in a feed, so the reader leaves an unquoted empty
# field NULL and turns a quoted empty field into ''.
_NULL_SENTINEL = "\u0001"


def read_feed_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> DataFrame:
    """The CSV file(s) at ``path`` as text columns of ``table``, bound by position.

    Every column is read (a pruned read could miss a row with too many fields) and a
    row that does not parse fails the read. Files are split across tasks, unless quoted
    fields may hold ``line_breaks``: then each file is read by one task."""
    ddl = ", ".join(f"{c} STRING" for c in FEED_COLUMNS[table])
    return (
        spark.read.schema(ddl)
        .options(
            header=True, mode="FAILFAST", quote='"', escape='"', nullValue=_NULL_SENTINEL, enforceSchema=True,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, multiLine=line_breaks,
        )
        .csv(path)
    )


def type_bronze(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the integer columns strictly and reject text over the column limit
    (trailing spaces beyond it are cut off); columns named in ``keep`` pass through."""
    cols = []
    for c in FEED_COLUMNS[table]:
        if c in BRONZE_TYPES:
            cols.append(strict_int(c, BRONZE_TYPES[c].lower(), c).alias(c))
        else:
            v = F.col(c)
            too_long = F.length(F.rtrim(v)) > F.lit(MAX_TEXT_LENGTH)
            cols.append(
                F.when(too_long, F.raise_error(F.concat(F.lit(f"value too long for {c}: "), v)))
                .otherwise(F.substring(v, 1, MAX_TEXT_LENGTH)).alias(c)
            )
    return df.select(*cols, *keep)

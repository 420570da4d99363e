"""Shape job output to a declared schema and stamp the load time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.functions.codes import MAX_TEXT_LENGTH


def stamp_load_time(df: DataFrame, as_of: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add one load instant, identical on every row of every table in a load."""
    return df.withColumn(name, F.lit(as_of).cast("timestamp_ntz"))


def conform(df: DataFrame, schema: StructType, max_text_length: int | None = None) -> DataFrame:
    """Select the schema's columns by name, in its order and types.

    With ``max_text_length`` a string longer than that (ignoring trailing spaces) fails
    the job, like a write into a bounded text column."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if max_text_length is not None and isinstance(field.dataType, StringType):
            too_long = F.length(F.rtrim(c)) > F.lit(max_text_length)
            c = F.when(
                too_long,
                F.raise_error(F.concat(F.lit(f"value too long for {field.name}: "), c)),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def limit_text(df: DataFrame, most: int = MAX_TEXT_LENGTH) -> DataFrame:
    """The same rows, failing the job that reads a string longer than ``most`` characters
    (trailing spaces aside)."""
    return conform(df, df.schema, most)

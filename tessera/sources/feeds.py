"""Delivered CSV files, received line by line into a landing log.

Each log row is one line of one delivered file with its arrival instant. A file may be
delivered twice (same file name and line numbers, later arrivals) and single lines may
arrive late. Lines are parsed with built-in expressions and classified: a data line is
'loaded' or 'quarantined' with the first problem found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.codes import MAX_TEXT_LENGTH
from tessera.functions.csvline import any_longer_than, has_open_quote, is_blank, parse_fields, strip_line_end
from tessera.operators.dedup import latest_per_key
from tessera.sources.bronze import FEED_COLUMNS

# Feeds delivered as files, with their number of fields per line.
FEED_FIELD_COUNTS = {"crm_cust_info": 7, "crm_sales_details": 9}
# Problems in the order they are checked; a line reports the first that applies.
REASONS = ("blank", "quote", "field_count", "too_long", "bad_id")
FIELD_COLUMNS = [f"c{i}" for i in range(1, 10)]


def latest_copies(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a line delivered more than once counts once,
    keeping its latest arrival (the text is the same in every delivery)."""
    return latest_per_key(
        lines, ["file_name", "line_no"], [F.col("arrived_at").desc(), F.col("line").asc()]
    )


def _fields_of(feed: Column, text: Column) -> Column:
    """A line's fields by the layout of its feed; NULL if their number is wrong."""
    return F.coalesce(*(F.when(feed == F.lit(name), parse_fields(text, n)) for name, n in FEED_FIELD_COUNTS.items()))


def _bad_id(first_field: Column) -> Column:
    return first_field.isNotNull() & F.trim(first_field).try_cast("bigint").isNull()


def _cut_spaces(value: Column) -> Column:
    """A value without the trailing spaces that reach beyond the column limit."""
    fits = F.length(F.rtrim(value)) <= F.lit(MAX_TEXT_LENGTH)
    return F.when(fits, F.substring(value, 1, MAX_TEXT_LENGTH)).otherwise(value)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (parsed values), ``status`` and ``reason`` to data lines (line 1,
    the header, is dropped)."""
    data = lines.where(F.col("line_no") > F.lit(1))
    # A column of its own, since Spark would cut the line anew for every use of it.
    text, fields = F.col("_text"), F.col("fields")
    parsed = data.withColumn("_text", strip_line_end(F.col("line"))).withColumn("fields", _fields_of(F.col("feed"), text))
    # Few lines have a long value, and only those need a look at its spaces.
    is_long = F.coalesce(F.exists(fields, lambda value: F.length(value) > F.lit(MAX_TEXT_LENGTH)), F.lit(False))
    reason = (
        F.when(is_blank(text), F.lit("blank"))
        .when(has_open_quote(text), F.lit("quote"))
        .when(fields.isNull(), F.lit("field_count"))
        .when(is_long & any_longer_than(fields, MAX_TEXT_LENGTH), F.lit("too_long"))
        .when((F.col("feed") == F.lit("crm_cust_info")) & _bad_id(fields[0]), F.lit("bad_id"))
    )
    fitting = F.when(is_long, F.transform(fields, _cut_spaces)).otherwise(fields)
    return parsed.withColumns({"reason": reason, "fields": fitting}).drop("_text").withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    )


def with_field_columns(df: DataFrame) -> DataFrame:
    """Spread ``fields`` into text columns c1..c9 (missing positions are NULL)."""
    return df.withColumns({c: F.get(F.col("fields"), i) for i, c in enumerate(FIELD_COLUMNS)})


def as_feed_rows(df: DataFrame, feed: str) -> DataFrame:
    """Loaded lines of one feed with their fields named like the feed's bronze columns."""
    cols = FEED_COLUMNS[feed]
    rows = df.where((F.col("feed") == F.lit(feed)) & (F.col("status") == F.lit("loaded")))
    return rows.select(
        "file_name", "line_no", "arrived_at", *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(cols)]
    )

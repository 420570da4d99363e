"""Parse delimited text lines with Spark's own CSV reader.

A line is split on commas outside double quotes. Inside quotes a doubled quote stands
for one quote. An unquoted empty field is NULL while a quoted empty field is the empty
string, which is how the warehouse's CSV loader tells "missing" from "blank".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks an unquoted empty field while a line is parsed; it never occurs in a feed.
_MISSING = "\u0001"
_BROKEN = "broken"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only spaces."""
    return F.trim(line) == F.lit("")


def has_open_quote(line: Column) -> Column:
    """True when a quoted section is never closed (an odd number of quote characters)."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (quotes % F.lit(2)) == F.lit(1)


def parse_fields(line: Column, count: int) -> Column:
    """The ``count`` field values of a line as an array of strings; NULL if the line has
    another number of fields."""
    names = [f"c{i}" for i in range(count)]
    options = {"escape": '"', "nullValue": _MISSING, "emptyValue": "", "columnNameOfCorruptRecord": _BROKEN}
    parsed = F.from_csv(line, ", ".join(f"{name} STRING" for name in [*names, _BROKEN]), options)
    # The lambda refers to the parsed line many times but parses it once.
    whole = F.transform(
        F.array(parsed),
        lambda row: F.when(row[_BROKEN].isNull(), F.array(*(row[name] for name in names))),
    )
    return F.get(whole, 0)


def split_fields(line: Column) -> Column:
    """The field values of a line with any number of fields, as an array of strings; an
    unquoted empty field counts as the empty string.

    Cut at quotes, every other part of a line lies outside them, and only commas there end
    a field. An empty part between two quoted ones stands for a doubled quote."""
    border = "\u0001"
    parts = F.transform(
        F.split(line, '"'), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(border))).otherwise(part)
    )

    def value(field: Column) -> Column:
        cut = F.split(field, '"')
        doubled = F.transform(
            cut, lambda part, i: F.when((i % 2 == 0) & (part == "") & (i > 0) & (i < F.size(cut) - 1), '"').otherwise(part)
        )
        return F.array_join(doubled, "")

    return F.transform(F.split(F.array_join(parts, '"'), border), value)


def any_longer_than(values: Column, limit: int) -> Column:
    """True when some value is longer than ``limit`` characters once trailing spaces are
    removed (trailing spaces beyond the limit are tolerated)."""
    return F.exists(values, lambda v: F.length(F.rtrim(v)) > F.lit(limit))

"""Date parsing and bounding expressions.

Parsing is strict: malformed text raises an error that fails the job instead of
silently becoming NULL, unless a ``lenient`` form is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.measures import strict_int


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    # ``parsed`` is referenced once, so generated code evaluates it only where needed.
    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: '"), text, F.lit("'")))
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, failure))


def parse_iso_date(c: str | Column, lenient: bool = False) -> Column:
    """ISO ``YYYY-MM-DD`` text (spaces around it ignored) as a DATE.

    Strict by default: text that is not a valid date fails the job. The shape is
    checked first and the text is then cast, which is much cheaper than a pattern
    parser that throws on every bad value."""
    text = F.trim(_col(c))
    parsed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    return parsed if lenient else _strict(text, parsed, "ISO date")


def compact_number(c: str | Column) -> Column:
    """The number that compact date text stands for; text that is no integer fails the job."""
    return strict_int(c, "bigint", "integer date")


def parse_compact_date(c: str | Column, lenient: bool = False, number: Column | None = None) -> Column:
    """Compact ``YYYYMMDD`` text as a DATE.

    NULL when the text is NULL, numerically zero or not exactly eight characters long.
    Other text must be eight digits and a real calendar date, else the job fails (NULL in
    the lenient form). The date is built from the integer's digits, which avoids a text
    parser per row. ``number`` is a column that already holds the text's ``compact_number``;
    without it every use of the number repeats its parsing in the generated code."""
    text = _col(c)
    if lenient:
        dashed = F.regexp_replace(text, "^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
        return F.when((F.length(text) == 8) & (dashed != text), dashed.try_cast("date"))
    number = compact_number(text) if number is None else number
    parsed = F.make_date(
        (number / F.lit(10000)).cast("int"), ((number / F.lit(100)) % F.lit(100)).cast("int"), (number % F.lit(100)).cast("int")
    )
    digits = (number >= F.lit(10_000_000)) | text.rlike("^[0-9]{8}$")
    parsed = F.when(digits, parsed)
    invalid = text.isNull() | (number == F.lit(0)) | (F.length(text) != F.lit(8))
    return F.when(invalid, F.lit(None).cast("date")).otherwise(_strict(text, parsed, "compact date"))


def compact_date_is_valid(c: str | Column) -> Column:
    """True when compact date text is usable (not NULL, not zero, eight characters)."""
    text = _col(c)
    number = F.trim(text).try_cast("bigint")
    return text.isNotNull() & ~((number == F.lit(0)) | (F.length(text) != F.lit(8)))


def bound_date(d: str | Column, low: str, high: dt.datetime) -> Column:
    """The date when ``low <= d`` and ``d`` is not after the instant ``high``; else NULL.
    Both bounds are inclusive."""
    d = _col(d)
    keep = (d >= F.lit(low).cast("date")) & (d.cast("timestamp_ntz") <= F.lit(high).cast("timestamp_ntz"))
    return F.when(keep, d)


def age_in_years(birth: str | Column, on: str | Column) -> Column:
    """Full years from ``birth`` to ``on`` (NULL when either is NULL)."""
    birth, on = _col(birth), _col(on)
    years = F.year(on) - F.year(birth)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return years - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))


# Age bands used by customer reports: (label, lowest age in the band).
AGE_BANDS = [("<25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65)]


def age_band(age: Column, unknown: str = "unknown") -> Column:
    """Label an age with its band; NULL age is ``unknown``."""
    out = F.when(age.isNull(), F.lit(unknown))
    for (label, _), (_, upper) in zip(AGE_BANDS, AGE_BANDS[1:]):
        out = out.when(age < F.lit(upper), F.lit(label))
    return out.otherwise(F.lit(AGE_BANDS[-1][0]))

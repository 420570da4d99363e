"""Integer typing and the sales measure repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column, dtype: str = "int", what: str = "integer") -> Column:
    """Integer text (spaces around it ignored) as ``dtype``; NULL stays NULL.

    Anything else, including empty text, fails the job, so a bad extract never loads
    half-typed."""
    text = F.trim(_col(c))
    # ``value`` is referenced once, so generated code evaluates it only where needed.
    failure = F.raise_error(F.concat(F.lit(f"invalid {what}: '"), text, F.lit("'")))
    return F.when(text.isNull(), F.lit(None).cast(dtype)).otherwise(F.coalesce(text.try_cast(dtype), failure))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Line amount: ``quantity * |price|`` when the amount is NULL, not positive or
    inconsistent with them; otherwise the amount. A NULL comparison keeps the amount."""
    expected = quantity.cast("bigint") * F.abs(price.cast("bigint"))
    bad = amount.isNull() | (amount <= F.lit(0)) | (amount != expected)
    return F.when(bad, expected).otherwise(amount.cast("bigint"))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Unit price: when the price is NULL or not positive, the raw amount divided by the
    quantity truncated toward zero (NULL for a zero quantity); otherwise the price."""
    quotient = F.when(quantity != F.lit(0), _div_toward_zero(amount.cast("bigint"), quantity.cast("bigint")))
    return F.when(price.isNull() | (price <= F.lit(0)), quotient).otherwise(price.cast("bigint"))


def _div_toward_zero(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)

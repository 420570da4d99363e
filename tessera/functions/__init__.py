"""Column-level building blocks: each function returns a Column expression built from
Spark built-ins, so they stay inside whole-stage code generation."""

from tessera.functions.text import (
    blank_to_default,
    decode_codes,
    decode_country,
    remove_chars,
    replace_prefix,
    strip_prefix,
    trim_spaces,
)
from tessera.functions.dates import (
    age_in_years,
    age_band,
    bound_date,
    parse_compact_date,
    parse_iso_date,
)
from tessera.functions.measures import repair_amount, repair_price, strict_int

__all__ = [
    "age_band",
    "age_in_years",
    "blank_to_default",
    "bound_date",
    "decode_codes",
    "decode_country",
    "parse_compact_date",
    "parse_iso_date",
    "remove_chars",
    "repair_amount",
    "repair_price",
    "replace_prefix",
    "strict_int",
    "strip_prefix",
    "trim_spaces",
]

"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.codes import UNKNOWN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip ASCII spaces (not tabs or other whitespace) from both ends."""
    return F.trim(_col(c))


def blank_to_default(c: str | Column, default: str = UNKNOWN) -> Column:
    """Trim spaces; NULL or empty after trimming becomes ``default``."""
    t = trim_spaces(c)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(default)).otherwise(t)


def decode_codes(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label after trimming and upper-casing; unknown codes get ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in mapping.items():
        out = (F.when if out is None else out.when)(key == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default))


def decode_country(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Rewrite country codes case-sensitively after trimming; blank or NULL becomes
    ``default`` and every other value passes through trimmed."""
    t = trim_spaces(c)
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(default))
    for code, label in mapping.items():
        out = out.when(t == F.lit(code), F.lit(label))
    return out.otherwise(t)


def strip_prefix(c: str | Column, prefix: str, width: int) -> Column:
    """When the text starts with ``prefix`` (case-sensitive, untrimmed) drop its first
    ``width`` characters; otherwise leave it unchanged."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(width + 1))).otherwise(c)


def replace_prefix(c: str | Column, length: int, old: str, new: str) -> Column:
    """The first ``length`` characters with every ``old`` replaced by ``new``."""
    return F.replace(F.substring(_col(c), 1, length), F.lit(old), F.lit(new))


def remove_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of ``chars``."""
    return F.replace(_col(c), F.lit(chars), F.lit(""))


def substring_from(c: str | Column, pos: int) -> Column:
    """Characters from 1-based ``pos`` to the end; empty when shorter, NULL stays NULL."""
    return F.substr(_col(c), F.lit(pos))

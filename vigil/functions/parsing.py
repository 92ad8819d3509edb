"""Parsing text values that arrive loosely typed: quoted integers, decimal readings, durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# An integer exactly as written in JSON, either bare or inside quotes (no padding).
STRICT_INTEGER_TEXT = r"^-?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c, pattern: str = INTEGER_TEXT) -> Column:
    """BIGINT from text holding a decimal integer, else null (no failure on bad input)."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.trim(c).try_cast("bigint"))


def strict_int_text(c) -> Column:
    """BIGINT from a JSON integer or quoted integer read as text, else null."""
    return int_text(c, STRICT_INTEGER_TEXT)


def decimal_text(c) -> Column:
    """DOUBLE from text holding a plain decimal number ('21,5', '', 'NaN' and '-' give null)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def epoch_ms(ts) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(_col(ts))

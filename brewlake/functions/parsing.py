"""Parsing and validation of feed text.

Feed columns arrive as text.  The loads turn them into typed values with
``try_cast`` so that a bad value becomes NULL instead of failing a task; the
caller then decides whether the row is dropped or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape, matched case-insensitively against the whole value:
# local part, '@', domain, '.', and a suffix of two or more letters (the
# suffix class also admits a literal '|').
EMAIL_PATTERN = r"(?i)\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\z"

# A time is the first 19 characters in the form yyyy-MM-dd HH:mm:ss; any
# fraction after them is dropped.
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A decimal number in plain or exponent notation with optional sign and
# surrounding white space; ASCII digits only.
_DECIMAL_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer: optional sign and ASCII digits, white space around allowed.
_INTEGER_SHAPE = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_email(c: Column | str) -> Column:
    """True when the whole value is a well-formed e-mail address."""
    return _col(c).rlike(EMAIL_PATTERN)


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz`` cut to whole seconds; NULL when not a real time."""
    head = F.substring(_col(c), 1, 19)
    return F.when(head.rlike(_TIMESTAMP_SHAPE), head.try_cast("timestamp_ntz"))


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    NULL for text that is not a finite decimal or does not fit the type.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_SHAPE), c.try_cast(f"decimal({precision},{scale})"))


def parse_integer(c: Column | str) -> Column:
    """Text to ``int``; NULL unless it is a sign and digits within range."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_SHAPE), c.try_cast("int"))


def text_too_long(c: Column | str, limit: int) -> Column:
    """True when the text has more than ``limit`` characters."""
    return F.coalesce(F.length(_col(c)) > limit, F.lit(False))


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Name of the first broken rule, or NULL when every rule holds.

    Each rule is a pair (broken, name) where ``broken`` is a boolean column.
    """
    out = None
    for broken, name in reversed(rules):
        out = F.when(broken, F.lit(name)).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out if out is not None else F.lit(None).cast("string")

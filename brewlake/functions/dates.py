"""Calendar expressions and validity columns for versioned rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open version.
OPEN_END = "9999-12-31 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str) -> Column:
    """Timestamp to its calendar day."""
    return _col(c).cast("date")


def date_id(day: Column | str) -> Column:
    """Calendar key year * 10000 + month * 100 + day."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(day: Column | str) -> list[Column]:
    """day, month, year, quarter and ISO week number of a date.

    The ISO week is paired with the calendar year, so 2024-12-30 is week 1
    of 2024.
    """
    d = _col(day)
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
    ]


def month_start(c: Column | str) -> Column:
    """First instant of the timestamp's month, as ``timestamp_ntz``."""
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Exact decimal price times an integer quantity."""
    return _col(price) * _col(quantity)


def validity_columns(as_of: str) -> list[Column]:
    """start_date, end_date and is_current of a new open version."""
    return [
        F.lit(as_of).cast("timestamp_ntz").alias("start_date"),
        F.lit(OPEN_END).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"),
    ]

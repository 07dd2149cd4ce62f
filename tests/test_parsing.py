import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brewlake.functions import parse_integer, parse_money, parse_timestamp, valid_email


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_timestamp_cuts_fraction_and_rejects_bad_times(spark):
    got = _one(spark, ["2024-03-05 10:00:00.123456", "2024-03-05 10:00:00", "2024/03/05 10:00",
                       "2024-02-30 10:00:00", " 2024-03-05 10:00:00", "abc", None], parse_timestamp)
    t = dt.datetime(2024, 3, 5, 10, 0, 0)
    assert got == [t, t, None, None, None, None, None]


def test_money_rounds_half_away_from_zero_and_rejects_dirt(spark):
    got = _one(spark, ["12.50", "12,50", "NaN", "3.0", " 7 ", "1.005", "-1.005", "99999999.995", "abc",
                       "Infinity", "٣"], parse_money)
    assert got == [Decimal("12.50"), None, None, Decimal("3.00"), Decimal("7.00"), Decimal("1.01"),
                   Decimal("-1.01"), None, None, None, None]


def test_integer_accepts_sign_digits_and_spaces_only(spark):
    got = _one(spark, [" 4 ", "4.0", "+5", "-2", "abc", "99999999999", "٣"], parse_integer)
    assert got == [4, None, 5, -2, None, None, None]


def test_email_pattern_is_whole_value_and_case_insensitive(spark):
    got = _one(spark, ["a@b.com", "a@b.c", "a@b.c|m", " a@b.com", "a@b.com\n", "A@B.COM", "ab.com"], valid_email)
    assert got == [True, False, True, False, False, True, False]

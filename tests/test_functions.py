"""Parsing and rounding rules on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from caudal.functions import parse_date_strict, parse_integer, parse_measure, percent_half_up
from caudal.functions.parse import parse_date_lenient


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers_accept_only_digits(spark):
    got = _one_col(spark, ["12", "12.0", "SE", "", " 12", "-7", "99999999999999999999", None], parse_integer)
    assert got == [12, None, None, None, None, -7, None, None]


def test_measures_read_decimal_comma_and_exponents(spark):
    got = _one_col(spark, ["1,5", "1.5", "1e3", "1.234,56", "nan", "", "-2,25", "12\n", "1_000"], parse_measure)
    assert got == [1.5, 1.5, 1000.0, None, None, None, -2.25, None, None]


def test_strict_dates_reject_times_and_impossible_days(spark):
    values = ["2024-02-29", "2023-02-30", "2023", "15/01/2023", "2023-01-15 00:00:00", "2024-2-9", None]
    got = _one_col(spark, values, parse_date_strict)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2024, 2, 9), None]


def test_lenient_dates_try_several_formats(spark):
    got = _one_col(spark, ["15/01/2023", "2023-01-15", "garbage"], parse_date_lenient)
    assert got == [dt.date(2023, 1, 15), dt.date(2023, 1, 15), None]


def test_percent_rounds_half_up_and_is_null_without_rows(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (2, 4)], "n long, t long")
    got = [r[0] for r in df.select(percent_half_up("n", "t")).collect()]
    assert got == [12.5, 33.33, None, 50.0]
    df = spark.createDataFrame([(None,), ("",), (" ",), ("a",)], "s string")
    blank = df.agg(percent_half_up(F.count_if(F.col("s").isNull() | (F.col("s") == "")), F.count("*"))).first()[0]
    assert blank == 50.0

"""Value-level cases of the cleaning expressions and the rounding rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightmart.functions.dates import date_parse_failed, date_text_format, parse_flight_date
from flightmart.functions.measures import hundredths
from flightmart.functions.numbers import to_whole_int
from flightmart.functions.times import conform_time, raw_hour
from flightmart.operators.clean import cancelled_flag


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    values = ["01/15/2022", "1/5/2022", "07-04-2023", "2022-10-01", " 2022/1/5 ", "\t03/01/2024\t",
              "02/30/2022", "13/45/2022", "", "NaT", "NA", None, "1/5/22", "01/05/20222", "2024-02-29",
              "2023-02-29", "remarks: flight moved"]
    got = one_column(spark, values, parse_flight_date)
    assert got == [dt.date(2022, 1, 15), dt.date(2022, 1, 5), dt.date(2023, 7, 4), dt.date(2022, 10, 1),
                   dt.date(2022, 1, 5), dt.date(2024, 3, 1), None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]
    failed = one_column(spark, values, date_parse_failed)
    # Missing values (empty, tokens, null) are never failures; NaT is not a token.
    assert failed == [False, False, False, False, False, False, True, True, False, True, False, False, True, True,
                      False, True, True]


def test_date_format_classes(spark):
    got = one_column(spark, ["01/15/2022", "1-5-2022", "2022-1-5", " 2022-01-05 ", "", "N/A", "02/30/2022", "x"],
                     date_text_format)
    assert got == ["slash", "dash", "iso", "iso", "missing", "missing", "slash", "other"]


def test_whole_numbers(spark):
    values = ["12", " 7", "12.0", "-4.", "+3", "-0", ".0", "12.5", "abc", "NA", "n/a", "-", "", None,
              "2147483647", "2147483648", "-2147483648", "1e3", "0012", " 15 "]
    got = one_column(spark, values, to_whole_int)
    assert got == [12, 7, 12, -4, 3, 0, 0, None, None, None, None, None, None, None,
                   2147483647, None, -2147483648, None, 12, 15]


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("wrap", ["08:05:00", "23:59:30", "00:00:00", "01:10:00", "07:05:00", "03:00:00", None, None, None, None, None, None, None]),
        ("keep", ["08:05:00", "23:59:30", "24:00:00", "25:10:00", "07:05:00", "123:00:00", None, None, None, None, None, None, None]),
        ("null", ["08:05:00", "23:59:30", None, None, "07:05:00", None, None, None, None, None, None, None, None]),
    ],
)
def test_times(spark, rule, expected):
    values = ["8:5", "23:59:30", "24:00", "25:10", " 7:05 ", "123:00", "", "nan", "NaT", "abc", "10", "10:75", "10:05:60"]
    assert one_column(spark, values, lambda c: conform_time(c, rule)) == expected


def test_raw_hour(spark):
    got = one_column(spark, ["24:00", " 25 :10", "23:59", "x:10", "2400", None], raw_hour)
    assert got == [24, 25, 23, None, None, None]


def test_cancellation_flag(spark):
    rows = [("0", "00:00"), ("0", "00:00:00"), ("0.0", "00:00"), ("0", "24:00"), ("118", "00:00"),
            ("0", " 00:00"), (None, "00:00"), ("0", None), ("NA", "00:00")]
    df = spark.createDataFrame(rows, "e string, w string")
    got = [r[0] for r in df.select(cancelled_flag(to_whole_int(F.col("e")), F.col("w"))).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 0, 0]


def test_hundredths(spark):
    rows = [(50, 10001), (1, 8), (-1, 8), (5, 1000), (-5, 1000), (85, 7), (0, 5), (3, 0), (None, 4), (7, None),
            (200, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(hundredths(F.col("n"), F.col("d"))).collect()]
    # 1/8 = 0.125 rounds half away from zero to 0.13; -0.125 to -0.13; 0.005 to 0.01.
    assert got == [0.0, 0.13, -0.13, 0.01, -0.01, 12.14, 0.0, None, None, None, 66.67]


def test_month_first_only_mode(spark):
    values = ["01/15/2022", "07-04-2023", "2022-10-01", "2022/1/5"]
    got = one_column(spark, values, lambda c: parse_flight_date(c, year_first=False))
    assert got == [dt.date(2022, 1, 15), dt.date(2023, 7, 4), None, None]

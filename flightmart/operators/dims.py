"""The carrier, airport and date dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import strip_ws
from flightmart.schemas import CALENDAR_END, CALENDAR_START


def dim_carrier(carrier_ref: DataFrame) -> DataFrame:
    """Carrier code, name (white space trimmed) and type; a repeated code stays repeated."""
    return carrier_ref.select(
        "carrier_code", strip_ws(F.col("carrier_name")).alias("carrier_name"), "carrier_type"
    )


def dim_airport(airport_ref: DataFrame) -> DataFrame:
    """Airport code, name, city, state and role, as listed."""
    return airport_ref.select("airport_code", "airport_name", "city", "state", "airport_role")


def season_of(month) -> F.Column:
    """Meteorological season of a month number: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``date_key``."""
    bounds = spark.range(1).select(F.to_date(F.lit(start)).alias("s"), F.to_date(F.lit(end)).alias("e"))
    return bounds.select(F.explode(F.sequence("s", "e")).alias("date_key"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar attributes of every day in the range.

    Weekdays run Monday 1 to Sunday 7; a year is partial when the range does
    not cover all of it.
    """
    d = F.col("date_key")
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    partial = ((F.year(d) == F.year(s)) & (F.dayofyear(s) != 1)) | (
        (F.year(d) == F.year(e)) & ((F.month(e) != 12) | (F.dayofmonth(e) != 31))
    )
    return date_spine(spark, start, end).select(
        d,
        F.year(d).alias("year_num"),
        F.quarter(d).alias("quarter_num"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("is_weekend"),
        season_of(F.month(d)).alias("season"),
        F.when(partial, 1).otherwise(0).alias("is_partial_year"),
    )

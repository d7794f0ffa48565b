"""How taxi-out time and delay grow with the number of flights that leave around the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.measures import hundredths, operated

DAY_SECONDS = 86_400


def airport_congestion(flights: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Per airport and number of neighbours: flights, mean taxi-out and mean departure delay.

    Neighbours of a flight are the other operated flights of its airport scheduled at most
    ``within_minutes`` earlier or later, also over midnight.  Flights are first summed per airport and
    second of departure.  A window then adds up one airport's day at a time, with the moments near
    midnight repeated in the day beside it, so that no task holds a large airport's whole history.
    """
    reach = within_minutes * 60
    if not 0 <= reach < DAY_SECONDS:
        raise ValueError("within_minutes must be less than a day")
    hour, minute, second = [F.substring("scheduled_departure_time", at, 2).cast("int") for at in (1, 4, 7)]
    timed = flights.filter(operated() & F.col("scheduled_departure_time").isNotNull())
    moments = timed.groupBy(
        "origin_airport",
        F.unix_date("flight_date").alias("day"),
        (hour * 3600 + minute * 60 + second).alias("second"),
    ).agg(
        F.count("*").alias("flights"),
        *[F.sum(c).alias(f"{c}_sum") for c in ("taxi_out_minutes", "departure_delay_minutes")],
        *[F.count(c).alias(f"{c}_n") for c in ("taxi_out_minutes", "departure_delay_minutes")],
    )
    # A day's own moments have shift 0; those of the days beside it only count as neighbours.
    near = F.array(
        F.lit(0),
        F.when(F.col("second") < reach, -1),
        F.when(F.col("second") >= DAY_SECONDS - reach, 1),
    )
    seen = moments.withColumn("shift", F.explode(F.array_compact(near)))
    seen = seen.withColumn("day", F.col("day") + F.col("shift"))
    seen = seen.withColumn("second", F.col("second") - F.col("shift") * DAY_SECONDS)
    around = Window.partitionBy("origin_airport", "day").orderBy("second").rangeBetween(-reach, reach)
    counted = seen.withColumn("neighbours", F.sum("flights").over(around) - 1).filter("shift = 0")
    sums = counted.groupBy("origin_airport", "neighbours").agg(
        *[F.sum(c).alias(c) for c in moments.columns if c not in ("origin_airport", "day", "second")]
    )
    return sums.select(
        "origin_airport",
        "neighbours",
        "flights",
        hundredths(F.col("taxi_out_minutes_sum"), F.col("taxi_out_minutes_n")).alias("avg_taxi_min"),
        hundredths(F.col("departure_delay_minutes_sum"), F.col("departure_delay_minutes_n")).alias("avg_delay_min"),
    )

"""Punctuality reports over clean flights: the headline KPIs and their breakdowns.

Every report aggregates the flights on their own keys first (partial
aggregation on the map side, so a hot carrier or airport never lands in one
task whole) and only then joins the small per-key result to a dimension.
The KPI parts are additive, which makes the second aggregation exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.measures import hundredths, kpi_columns, kpi_parts, on_time, operated, pct
from flightmart.functions.times import clock_hour
from flightmart.schemas import CAUSES, ON_TIME_THRESHOLD_MIN

_PARTS = ["_total", "_cancelled", "_operated", "_on_time", "_delay_sum", "_delay_n", "_taxi_sum", "_taxi_n"]


def kpi_parts_by(flights: DataFrame, keys: list) -> DataFrame:
    """Additive KPI parts per group of ``keys`` (all flights when ``keys`` is empty)."""
    grouped = flights.groupBy(*keys) if keys else flights
    return grouped.agg(*kpi_parts())


def merged_parts() -> list[Column]:
    """Sums that merge the KPI parts of several groups."""
    return [(F.sum(p) if p.endswith("_sum") else F.coalesce(F.sum(p), F.lit(0))).alias(p) for p in _PARTS]


def merge_parts(parts: DataFrame, keys: list) -> DataFrame:
    """Re-aggregate additive KPI parts to coarser ``keys``."""
    return parts.groupBy(*keys).agg(*merged_parts())


def _finish(parts: DataFrame, keys: list, names: dict | None = None, integer_means: bool = False):
    return parts.select(*keys, *kpi_columns(names, integer_means))


HEADLINE_NAMES = {
    "cancelled": "cancelled_flights",
    "cancel_rate_pct": "cancellation_rate_pct",
    "avg_delay_min": "avg_departure_delay_min",
    "avg_taxi_min": "avg_taxi_out_min",
}


def headline_kpis(flights: DataFrame, integer_means: bool = False) -> DataFrame:
    """One row: flights, cancellations and rate, mean delay and taxi-out, on-time share.

    Means cover operated flights with a value; with ``integer_means`` they are
    truncated integer quotients instead of two-decimal values.
    """
    return _finish(kpi_parts_by(flights, []), [], HEADLINE_NAMES, integer_means)


def _by_dimension(flights: DataFrame, fact_key, dim: DataFrame, dim_key: str, keys: list):
    per_key = kpi_parts_by(flights, [F.col(fact_key).alias("_k")])
    joined = per_key.join(dim, F.col("_k") == F.col(dim_key), "inner")
    return _finish(merge_parts(joined, keys), keys)


def carrier_comparison(flights: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """KPIs per carrier name and type, busiest first; a code listed twice counts for both rows."""
    out = _by_dimension(flights, "carrier_code", dim_carrier, "carrier_code", ["carrier_name", "carrier_type"])
    return out.orderBy(F.desc("total_flights"), F.asc("carrier_name"), F.asc("carrier_type"))


def airport_comparison(flights: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """KPIs per listed origin airport, busiest first."""
    out = _by_dimension(
        flights, "origin_airport", dim_airport, "airport_code", ["airport_code", "airport_name"]
    )
    return out.orderBy(F.desc("total_flights"), F.asc("airport_code"))


def _by_calendar(flights: DataFrame, dim_date: DataFrame, keys: list) -> DataFrame:
    """KPI parts per calendar attribute; dates outside the calendar drop out."""
    per_day = kpi_parts_by(flights, [F.col("flight_date").alias("_k")])
    joined = per_day.join(dim_date, F.col("_k") == F.col("date_key"), "inner")
    return merge_parts(joined, keys)


def annual_kpis(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """KPIs per calendar year, with the incomplete year flagged."""
    keys = ["year_num", "is_partial_year"]
    return _finish(_by_calendar(flights, dim_date, keys), keys).orderBy("year_num")


def weekday_pattern(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """KPIs per day of week, Monday (1) first, with the weekend flag."""
    keys = ["day_of_week", "day_name", "is_weekend"]
    return _finish(_by_calendar(flights, dim_date, keys), keys).orderBy("day_of_week")


def seasonal_pattern(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Operated flights, mean delay and on-time share per season, worst mean first."""
    parts = _by_calendar(flights.filter(operated()), dim_date, ["season"])
    return parts.select(
        "season",
        F.col("_operated").alias("flights"),
        hundredths(F.col("_delay_sum"), F.col("_delay_n")).alias("avg_delay_min"),
        pct(F.col("_on_time"), F.col("_operated")).alias("on_time_pct"),
    ).orderBy(F.desc_nulls_last("avg_delay_min"), F.asc("season"))


def monthly_trend(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Operated flights and mean delay per calendar month, all years pooled."""
    parts = _by_calendar(flights.filter(operated()), dim_date, ["month_num", "month_name"])
    return parts.select(
        "month_num",
        "month_name",
        F.col("_operated").alias("flights"),
        hundredths(F.col("_delay_sum"), F.col("_delay_n")).alias("avg_delay_min"),
    ).orderBy("month_num")


def hourly_pattern(flights: DataFrame) -> DataFrame:
    """Operated flights and mean delay per scheduled departure hour; empty hours are absent."""
    hour = clock_hour(F.col("scheduled_departure_time")).alias("departure_hour")
    parts = kpi_parts_by(flights.filter(operated()), [hour])
    return parts.select(
        "departure_hour",
        F.col("_operated").alias("flights"),
        hundredths(F.col("_delay_sum"), F.col("_delay_n")).alias("avg_delay_min"),
    ).orderBy(F.asc_nulls_last("departure_hour"))


def kpis_by(flights: DataFrame, dim_date: DataFrame, keys: list | None = None) -> DataFrame:
    """KPIs for every slice of the star: by default carrier, origin, year and quarter.

    ``keys`` may name flight columns or ``dim_date`` attributes; a dashboard
    filter is a ``filter`` on ``flights`` before the call.
    """
    keys = keys or ["carrier_code", "origin_airport", "year_num", "quarter_num"]
    fact_keys = [k for k in keys if k in flights.columns]
    date_keys = [k for k in keys if k not in flights.columns]
    per_day = kpi_parts_by(flights, [*fact_keys, F.col("flight_date").alias("_k")])
    joined = per_day.join(dim_date, F.col("_k") == F.col("date_key"), "inner")
    out = _finish(merge_parts(joined, [*fact_keys, *date_keys]), keys)
    return out.orderBy(*[F.asc_nulls_last(k) for k in keys])


def route_kpis(flights: DataFrame) -> DataFrame:
    """KPIs per origin-destination pair; destinations need not be known airports."""
    keys = ["origin_airport", "destination_airport"]
    return _finish(kpi_parts_by(flights, keys), keys).orderBy(F.desc("total_flights"), *keys)


def delay_causes(flights: DataFrame) -> DataFrame:
    """One row: minutes attributed to each of the five causes over operated flights."""
    totals = {
        "carrier": "carrier_delay_total",
        "late_aircraft": "late_aircraft_total",
        "nas": "nas_delay_total",
        "weather": "weather_delay_total",
        "security": "security_delay_total",
    }
    return flights.filter(operated()).agg(
        *[F.sum(CAUSES[cause]).cast("bigint").alias(out) for cause, out in totals.items()]
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """One row per cause: its minutes and its share of all attributed minutes."""
    sums = flights.filter(operated()).agg(
        *[F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(cause) for cause, col in CAUSES.items()]
    )
    total = sum((F.col(cause) for cause in CAUSES), F.lit(0))
    long = sums.withColumn("_all", total).unpivot("_all", list(CAUSES), "cause", "minutes")
    return long.select("cause", "minutes", pct(F.col("minutes"), F.col("_all")).alias("share_pct"))


def methodology_comparison(flights: DataFrame) -> DataFrame:
    """Headline measures with cancellations excluded, and with them as zero-delay flights."""
    delay = F.col("departure_delay_minutes")
    cancelled = F.col("is_cancelled") == 1
    as_zero = F.when(cancelled, F.lit(0)).otherwise(delay)
    parts = flights.agg(
        *kpi_parts(),
        F.sum(as_zero).alias("_z_sum"),
        F.count(as_zero).alias("_z_n"),
    )
    excl = parts.select(
        F.lit("exclude_cancelled").alias("method"),
        pct(F.col("_on_time"), F.col("_operated")).alias("on_time_pct"),
        hundredths(F.col("_delay_sum"), F.col("_delay_n")).alias("avg_delay_min"),
        pct(F.col("_cancelled"), F.col("_total")).alias("cancellation_rate_pct"),
    )
    zero = parts.select(
        F.lit("cancelled_as_zero_delay").alias("method"),
        pct(F.col("_on_time") + F.col("_cancelled"), F.col("_total")).alias("on_time_pct"),
        hundredths(F.col("_z_sum"), F.col("_z_n")).alias("avg_delay_min"),
        pct(F.col("_cancelled"), F.col("_total")).alias("cancellation_rate_pct"),
    )
    return excl.unionByName(zero)


# Delay bands of the delay histogram: label, lower bound (inclusive), upper bound (exclusive).
DELAY_BANDS = [
    ("early", None, 0),
    ("0-14", 0, 15),
    ("15-29", 15, 30),
    ("30-59", 30, 60),
    ("60-119", 60, 120),
    ("120-239", 120, 240),
    ("240+", 240, None),
]


def delay_distribution(flights: DataFrame) -> DataFrame:
    """Operated flights per delay band (null delays as ``unknown``), every band present."""
    delay = F.col("departure_delay_minutes")
    counts = []
    for label, lo, hi in DELAY_BANDS:
        cond = delay.isNotNull()
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay < hi)
        counts.append(F.count_if(cond).alias(label))
    counts.append(F.count_if(delay.isNull()).alias("unknown"))
    labels = [b[0] for b in DELAY_BANDS] + ["unknown"]
    wide = flights.filter(operated()).agg(F.count(F.lit(1)).alias("_operated"), *counts)
    long = wide.unpivot("_operated", labels, "band", "flights")
    return long.select("band", "flights", pct(F.col("flights"), F.col("_operated")).alias("share_pct"))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 delay per carrier over operated flights with a delay.

    ``percentile_approx`` merges fixed-size summaries per partition, so a
    carrier holding most flights costs no more than a small one.  Its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    delay = F.col("departure_delay_minutes")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    grouped = flights.filter(operated() & delay.isNotNull()).groupBy("carrier_code")
    out = grouped.agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
    return out.select(
        "carrier_code",
        "flights",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    ).orderBy("carrier_code")


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tail numbers per carrier and month (HyperLogLog++), exact flight count."""
    month = F.trunc("flight_date", "month").alias("month_start")
    out = (
        flights.filter(F.col("tail_number").isNotNull())
        .groupBy("carrier_code", month)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.approx_count_distinct("tail_number", rsd).cast("bigint").alias("tails"),
        )
    )
    return out.orderBy("carrier_code", "month_start")


ON_TIME_THRESHOLDS = [0, 5, 10, 15, 30, 60]


def on_time_threshold_sensitivity(flights: DataFrame, thresholds: list[int] | None = None) -> DataFrame:
    """On-time share per carrier under several lateness thresholds, one row per threshold."""
    thresholds = thresholds or ON_TIME_THRESHOLDS
    wide = flights.filter(operated()).groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("operated"),
        *[F.count_if(on_time(t)).alias(f"t{t}") for t in thresholds],
    )
    long = wide.unpivot(["carrier_code", "operated"], [f"t{t}" for t in thresholds], "_t", "_n")
    return long.select(
        "carrier_code",
        F.substring(F.col("_t"), 2, 10).cast("int").alias("threshold_min"),
        "operated",
        pct(F.col("_n"), F.col("operated")).alias("on_time_pct"),
    ).orderBy("carrier_code", "threshold_min")


def _attributed() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in CAUSES.values()), F.lit(0))


def cause_attribution_gap(flights: DataFrame) -> DataFrame:
    """Per carrier, delayed flights whose cause minutes do not add up to the delay."""
    delay = F.col("departure_delay_minutes")
    delayed = flights.filter(operated() & (delay >= ON_TIME_THRESHOLD_MIN))
    attributed = _attributed()
    return (
        delayed.groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("delayed_flights"),
            F.count_if(attributed != delay).alias("mismatched"),
            F.sum((delay - attributed).cast("bigint")).alias("gap_minutes"),
        )
        .orderBy("carrier_code")
    )


def late_aircraft_by_hour(flights: DataFrame) -> DataFrame:
    """Late-aircraft minutes and their share of attributed minutes per scheduled hour."""
    hour = clock_hour(F.col("scheduled_departure_time")).alias("departure_hour")
    rows = flights.filter(operated() & F.col("scheduled_departure_time").isNotNull())
    late = F.coalesce(F.col(CAUSES["late_aircraft"]), F.lit(0)).cast("bigint")
    out = rows.groupBy(hour).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(late).alias("late_aircraft_minutes"),
        F.sum(_attributed().cast("bigint")).alias("attributed_minutes"),
    )
    share = pct(F.col("late_aircraft_minutes"), F.col("attributed_minutes"))
    return out.withColumn("late_aircraft_share_pct", share).orderBy("departure_hour")


def monthly_kpis_by_carrier(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """KPIs per carrier and calendar month (year and month), the trend a punctuality desk tracks."""
    return kpis_by(flights, dim_date, ["carrier_code", "year_num", "month_num"])


def schedule_reliability(flights: DataFrame) -> DataFrame:
    """How often the flights of each route and scheduled hour are operated and on time.

    ``never_holds`` marks slots without a single punctual flight; ``last_held`` is the last day with one.
    """
    slot = ["origin_airport", "destination_airport", "departure_hour"]
    timed = flights.filter(F.col("scheduled_departure_time").isNotNull())
    timed = timed.withColumn("departure_hour", clock_hour(F.col("scheduled_departure_time")))
    days = timed.groupBy(*slot, "flight_date").agg(
        F.count("*").alias("scheduled"), F.count_if(operated()).alias("operated"), F.count_if(on_time()).alias("on_time")
    )
    slots = days.groupBy(*slot).agg(
        *[F.sum(c).alias(c) for c in ("scheduled", "operated", "on_time")],
        F.count("*").alias("days"),
        F.max(F.when(F.col("on_time") > 0, F.col("flight_date"))).alias("last_held"),
    )
    return slots.select(
        *slot,
        "scheduled",
        "operated",
        "on_time",
        pct(F.col("operated"), F.col("scheduled")).alias("operated_pct"),
        pct(F.col("on_time"), F.col("operated")).alias("on_time_pct"),
        "days",
        "last_held",
        F.col("last_held").isNull().alias("never_holds"),
    )

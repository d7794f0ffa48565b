"""Flight measures shared by every KPI report: operated, on time, means and rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.schemas import ON_TIME_THRESHOLD_MIN

_EXACT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative ``a`` by positive ``b``."""
    return ((a - F.pmod(a, b)).cast(_EXACT) / b.cast(_EXACT)).cast("bigint")


def hundredths(n: Column, d: Column) -> Column:
    """``n / d`` rounded to two decimals, half away from zero, as a double; null if ``d`` is 0.

    Computed from the integer numerator and denominator so that no average is
    rounded twice: ``sign(n) * ((200|n| + d) div 2d) / 100``.
    """
    n = n.cast("bigint")
    d = d.cast("bigint")
    q = _int_div(F.lit(200) * F.abs(n) + d, F.lit(2) * d)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(100.0))


def pct(count: Column, total: Column) -> Column:
    """Percentage ``100 x count / total`` with two decimals; null when ``total`` is 0."""
    return hundredths(F.lit(100) * count.cast("bigint"), total)


def operated() -> Column:
    """Not cancelled: the population of every delay, taxi and on-time measure."""
    return F.col("is_cancelled") == 0


def on_time(threshold: int = ON_TIME_THRESHOLD_MIN) -> Column:
    """Operated and departing less than ``threshold`` minutes late; a null delay is not on time."""
    late = F.col("departure_delay_minutes") < F.lit(threshold)
    return operated() & F.coalesce(late, F.lit(False))


def kpi_parts(threshold: int = ON_TIME_THRESHOLD_MIN) -> list[Column]:
    """Additive partial measures; summed per group they give every headline KPI."""
    op = operated()
    return [
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("is_cancelled") == 1).alias("_cancelled"),
        F.count_if(op).alias("_operated"),
        F.count_if(on_time(threshold=threshold)).alias("_on_time"),
        F.sum(F.when(op, F.col("departure_delay_minutes"))).alias("_delay_sum"),
        F.count(F.when(op, F.col("departure_delay_minutes"))).alias("_delay_n"),
        F.sum(F.when(op, F.col("taxi_out_minutes"))).alias("_taxi_sum"),
        F.count(F.when(op, F.col("taxi_out_minutes"))).alias("_taxi_n"),
    ]


def kpi_columns(names: dict[str, str] | None = None, integer_means: bool = False) -> list[Column]:
    """Finished KPI columns over the ``kpi_parts`` of a group.

    ``names`` renames the outputs (total_flights, cancelled, cancel_rate_pct,
    avg_delay_min, avg_taxi_min, on_time_pct).  With ``integer_means`` the two
    means are integer quotients truncated toward zero, as an SQL ``AVG`` over
    an integer column gives.
    """
    names = {**DEFAULT_KPI_NAMES, **(names or {})}
    if integer_means:
        delay = _truncated_mean(F.col("_delay_sum"), F.col("_delay_n"))
        taxi = _truncated_mean(F.col("_taxi_sum"), F.col("_taxi_n"))
    else:
        delay = hundredths(F.col("_delay_sum"), F.col("_delay_n"))
        taxi = hundredths(F.col("_taxi_sum"), F.col("_taxi_n"))
    return [
        F.col("_total").alias(names["total_flights"]),
        F.col("_cancelled").alias(names["cancelled"]),
        pct(F.col("_cancelled"), F.col("_total")).alias(names["cancel_rate_pct"]),
        delay.alias(names["avg_delay_min"]),
        taxi.alias(names["avg_taxi_min"]),
        pct(F.col("_on_time"), F.col("_operated")).alias(names["on_time_pct"]),
    ]


DEFAULT_KPI_NAMES = {
    "total_flights": "total_flights",
    "cancelled": "cancelled",
    "cancel_rate_pct": "cancel_rate_pct",
    "avg_delay_min": "avg_delay_min",
    "avg_taxi_min": "avg_taxi_min",
    "on_time_pct": "on_time_pct",
}


def _truncated_mean(total: Column, n: Column) -> Column:
    q = _int_div(F.abs(total), n)
    return F.when(n != 0, F.when(total < 0, -q).otherwise(q)).cast("int")

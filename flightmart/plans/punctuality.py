"""When a carrier's punctuality changed, and which differences between carriers are more than chance.

Spark sums the flights per carrier and day.  Only these sums, whose number is bounded by the calendar
and the carriers, are searched or drawn anew with numpy.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.measures import on_time, operated

DRAWS = 4000
DRAWS_AT_ONCE = 500
SHIFT_SCHEMA = (
    "carrier_code string, first_day date, last_day date, flights bigint, on_time_pct double, change_pct double"
)
DIFFERENCE_SCHEMA = (
    "carrier_a string, carrier_b string, flights_a bigint, flights_b bigint, "
    "difference_pct double, low_pct double, high_pct double, certain boolean"
)


def daily_punctuality(flights: DataFrame) -> DataFrame:
    """Operated and on-time flights per carrier and day."""
    days = flights.filter(operated()).groupBy("carrier_code", "flight_date")
    return days.agg(F.count("*").alias("flights"), F.count_if(on_time()).alias("on_time"))


def stretches(flights: np.ndarray, on_time: np.ndarray) -> list[int]:
    """First places of the stretches that days with these counts divide into.

    A stretch costs the spread of its daily shares around its own share, weighted by flights; each
    change costs three times the mean spread of a day, times the logarithm of the number of days.  Of
    equally cheap divisions the one with the fewest, then the earliest changes holds.
    """
    days = len(flights)
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (flights, on_time, on_time**2 / flights)]

    def spread(start: int) -> np.ndarray:
        """Cost of a stretch from ``start`` to each later end."""
        n, k, squares = (s[start + 1 :] - s[start] for s in sums)
        return np.maximum(squares - k * k / n, 0)

    whole = spread(0)[-1]
    # Shares that differ by rounding alone are equal.
    rounding = 1e-10 * sums[2][-1]
    if whole <= rounding:
        return [0]
    change = 3 * np.log(days) * whole / days
    best, count, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    best[days], count[days] = -change, -1  # the last stretch is followed by no change
    for start in range(days - 1, -1, -1):
        costs = spread(start) + change + best[start + 1 :]
        cheapest = np.flatnonzero(costs <= costs.min() + rounding)
        end = cheapest[np.argmin(count[start + 1 + cheapest])]
        best[start], count[start], following[start] = costs[end], count[start + 1 + end] + 1, start + 1 + end
    firsts = [0]
    while following[firsts[-1]] < days:
        firsts.append(int(following[firsts[-1]]))
    return firsts


def _carrier_stretches(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("flight_date", ignore_index=True)
    firsts = stretches(days["flights"].to_numpy(float), days["on_time"].to_numpy(float))
    parts = [days.iloc[a:b] for a, b in zip(firsts, [*firsts[1:], len(days)])]
    found = pd.DataFrame(
        {
            "carrier_code": [p["carrier_code"].iloc[0] for p in parts],
            "first_day": [p["flight_date"].iloc[0] for p in parts],
            "last_day": [p["flight_date"].iloc[-1] for p in parts],
            "flights": [p["flights"].sum() for p in parts],
            "on_time_pct": [100 * p["on_time"].sum() / p["flights"].sum() for p in parts],
        }
    )
    return found.assign(change_pct=found["on_time_pct"].diff())


def punctuality_shifts(flights: DataFrame) -> DataFrame:
    """Stretches of days with lastingly different on-time shares, for every carrier."""
    return daily_punctuality(flights).groupBy("carrier_code").applyInPandas(_carrier_stretches, SHIFT_SCHEMA)


def carrier_differences(flights: DataFrame, carrier_ref: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Difference in on-time percentage of every two listed carriers, with a 95 % interval.

    The flight dates are drawn anew ``draws`` times, each with all its flights, as flights of one day
    share their weather.  The draws are the same in every run.
    """
    listed = carrier_ref.select("carrier_code").distinct()
    days = daily_punctuality(flights).join(listed, "carrier_code", "left_semi").toPandas()
    return flights.sparkSession.createDataFrame(_differences(days, draws), DIFFERENCE_SCHEMA)


def _differences(days: pd.DataFrame, draws: int) -> list[tuple]:
    if days.empty:
        return []
    counted, punctual = (
        days.pivot_table(index="flight_date", columns="carrier_code", values=v, fill_value=0).sort_index().astype(float)
        for v in ("flights", "on_time")
    )
    draw, shares = np.random.default_rng(1), []
    for start in range(0, draws, DRAWS_AT_ONCE):
        size = min(DRAWS_AT_ONCE, draws - start)
        times = draw.multinomial(len(counted), np.full(len(counted), 1 / len(counted)), size)
        with np.errstate(invalid="ignore"):  # a carrier without flights in a draw has no share
            shares.append(100 * (times @ punctual.to_numpy()) / (times @ counted.to_numpy()))
    drawn = dict(zip(counted.columns, np.concatenate(shares).T))
    total, share = counted.sum(), 100 * punctual.sum() / counted.sum()
    rows = []
    for a, b in combinations(sorted(drawn), 2):
        differences = drawn[a] - drawn[b]
        differences = differences[~np.isnan(differences)]
        low, high = np.percentile(differences, [2.5, 97.5]).tolist() if len(differences) else (None, None)
        certain = low is not None and not low <= 0 <= high
        rows.append((a, b, int(total[a]), int(total[b]), float(share[a] - share[b]), low, high, certain))
    return rows

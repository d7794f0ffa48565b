"""Punctuality shifts against all divisions, and carrier differences on simulated flights."""

from __future__ import annotations

import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flightmart.plans import punctuality

DAY = datetime.date(2024, 1, 1)


def plain_stretches(flights, on_time):
    """The cheapest of all divisions; of equals the one with the fewest, then the earliest changes."""

    def cost(a, b):
        share = on_time[a:b] / flights[a:b]
        return (flights[a:b] * (share - on_time[a:b].sum() / flights[a:b].sum()) ** 2).sum()

    days, best = len(flights), []
    change = 3 * np.log(days) * cost(0, days) / days
    for n in range(days):
        for firsts in combinations(range(1, days), n):
            borders = [0, *firsts, days]
            total = sum(cost(a, b) for a, b in zip(borders, borders[1:])) + n * change
            best.append((round(total, 9), n, firsts))
    return [0, *min(best)[2]]


def test_same_as_trying_all_divisions():
    draw = np.random.default_rng(8)
    changed = 0
    for _ in range(40):
        days = draw.integers(1, 11)
        flights = draw.integers(1, 30, days).astype(float)
        share = np.where(np.arange(days) < draw.integers(0, 11), 0.9, draw.choice([0.1, 0.9]))
        on_time = np.round(flights * share)
        found = punctuality.stretches(flights, on_time)
        assert found == plain_stretches(flights, on_time)
        changed += len(found) > 1
    assert changed > 5


def test_equal_shares_are_one_stretch():
    flights = np.array([3.0, 6, 9, 12, 3] * 50)
    assert punctuality.stretches(flights, flights / 3) == [0]
    assert punctuality.stretches(flights, flights * 0) == [0]


@pytest.fixture()
def simulated(spark):
    """Made-up flights of 300 days; B gets worse after day 200, C is as punctual as A at first."""
    draw, rows = np.random.default_rng(4), []
    for day in range(300):
        for carrier, share in (("A", 0.8), ("B", 0.8 if day < 200 else 0.5), ("C", 0.8)):
            delays = np.where(draw.random(20) < share, 0, 40).tolist()
            rows += [(carrier, DAY + datetime.timedelta(day), 0, delay) for delay in delays]
    frame = pd.DataFrame(rows, columns=["carrier_code", "flight_date", "is_cancelled", "departure_delay_minutes"])
    return spark.createDataFrame(frame)


def test_planted_shift_is_dated(simulated):
    found = {}
    for row in punctuality.punctuality_shifts(simulated).orderBy("carrier_code", "first_day").collect():
        found.setdefault(row.carrier_code, []).append(row)
    assert len(found["A"]) == len(found["C"]) == 1 and len(found["B"]) == 2
    assert abs((found["B"][1].first_day - DAY).days - 200) <= 5
    assert found["B"][1].change_pct < -20 and found["B"][0].change_pct is None


def test_only_real_differences_are_certain(spark, simulated):
    listed = spark.createDataFrame([("A",), ("B",), ("B",), ("C",), ("D",)], "carrier_code string")
    rows = punctuality.carrier_differences(simulated, listed).collect()
    assert [(r.carrier_a, r.carrier_b, r.certain) for r in rows] == [("A", "B", True), ("A", "C", False), ("B", "C", True)]
    assert rows == punctuality.carrier_differences(simulated.repartition(7), listed).collect()


def test_intervals_hold_the_true_difference_as_often_as_stated():
    draw, held = np.random.default_rng(6), 0
    for _ in range(200):
        on_time = draw.binomial(20, 0.8, 240)
        days = pd.DataFrame(
            {"carrier_code": ["A", "B"] * 120, "flight_date": np.repeat(np.arange(120), 2), "flights": 20, "on_time": on_time}
        )
        ((*_, low, high, _certain),) = punctuality._differences(days, 500)
        held += low <= 0 <= high
    assert 180 <= held <= 199

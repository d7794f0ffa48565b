"""Neighbouring flights, compared with a plain count over all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from flightmart.plans.congestion import airport_congestion


def test_neighbours_equal_a_count_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        # Most flights leave near midnight, many of them at the same moment.
        moment = datetime(2024, 1, 2) + timedelta(days=rng.randrange(3), minutes=rng.choice([*range(-45, 46, 5), 700]))
        airport = rng.choice(["AAA", "AAA", "BBB", None])
        rows.append((airport, moment.date(), f"{moment:%H:%M:%S}", int(rng.random() < 0.1), rng.choice([None, 5, 9]), 3))
    rows += [("CCC", date(2024, 1, 1), None, 0, 1, 1), ("CCC", date(2024, 1, 1), "23:59:59", 0, None, None)]
    schema = (
        "origin_airport string, flight_date date, scheduled_departure_time string, is_cancelled int, "
        "taxi_out_minutes int, departure_delay_minutes int"
    )
    used = [(a, datetime.combine(d, datetime.strptime(t, "%H:%M:%S").time()), x) for a, d, t, c, x, _ in rows if t and not c]
    expected = defaultdict(list)
    for a, moment, taxi in used:
        near = sum(b == a and abs(other - moment) <= timedelta(minutes=30) for b, other, _ in used) - 1
        expected[a, near].append(taxi)
    got = airport_congestion(spark.createDataFrame(rows, schema)).collect()
    assert {(r.origin_airport, r.neighbours): r.flights for r in got} == {k: len(v) for k, v in expected.items()}
    for r in got:
        known = [t for t in expected[r.origin_airport, r.neighbours] if t is not None]
        assert (r.avg_taxi_min is None) == (not known)
        assert not known or abs(r.avg_taxi_min - sum(known) / len(known)) <= 0.00501

"""Consecutive flights of an aircraft, and delay split between carrier and airport; all flights are made up."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from flightmart.plans.rotations import LEG_COLUMNS, carrier_airport_effects, delay_chains, delay_propagation, turnaround_times
from flightmart.schemas import CLEAN_SCHEMA

DAY = datetime.date(2023, 5, 1)


def _legs(spark, legs):
    names = CLEAN_SCHEMA.names
    types = {f.name: f.dataType.simpleString() for f in CLEAN_SCHEMA} | {"scheduled_minute": "bigint", "record_id": "bigint"}
    base = dict.fromkeys(names) | {
        "carrier_code": "AA", "flight_date": DAY, "tail_number": "N1", "is_cancelled": 0, "scheduled_elapsed_minutes": 60,
    }
    rows = []
    for record_id, minute, delay, over in legs:
        hour = minute // 60 % 24
        row = base | {"scheduled_departure_time": f"{hour:02}:{minute % 60:02}:00", "departure_delay_minutes": delay} | over
        rows.append((record_id, *[row[c] for c in names], minute))
    return spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in ["record_id", *LEG_COLUMNS]))


@pytest.fixture(scope="module")
def legs(spark):
    return _legs(
        spark,
        [
            (1, 22 * 60, 40, {"origin_airport": "SLK", "destination_airport": "ZHZ"}),
            # Scheduled at 24:10: after the flight at 22:00, though its clock time is 00:10.
            (2, 24 * 60 + 10, 20, {"origin_airport": "ZHZ", "late_aircraft_delay_minutes": 18}),
            # The same flight exported again is not its own next leg.
            (3, 24 * 60 + 10, 20, {"origin_airport": "ZHZ", "late_aircraft_delay_minutes": 18}),
            (4, 23 * 60, 5, {"is_cancelled": 1}),
            (5, 8 * 60, None, {"tail_number": "N2", "scheduled_elapsed_minutes": None}),
            (6, 9 * 60, 3, {"tail_number": "N2", "carrier_code": "BB"}),
            (7, 8 * 60, 9, {"tail_number": None}),
        ],
    )


def test_turnaround_times(legs):
    found = sorted(tuple(r) for r in turnaround_times(legs).collect())
    assert found == [(1, 2, "N1", DAY, 70, True, 40, 20, 18), (5, 6, "N2", DAY, None, None, None, 3, None)]


def test_delay_propagation(legs):
    assert [tuple(r) for r in delay_propagation(legs).collect()] == [
        ("AA", "late", 1, 20.0, 100.0),
        ("BB", "unknown", 1, 3.0, 0.0),
    ]


def test_effects_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(1)
    flights, truth = [], {"AA": 4.0, "BB": -2.0, "CC": 9.0}
    for i in range(300):
        carrier, airport = rng.choice(["AA", "BB"]), rng.choice(["SLK", "ZHZ"])
        flights.append((carrier, airport, int(truth[carrier] + (10 if airport == "SLK" else 0) + rng.integers(-3, 4))))
    flights += [("CC", "QQQ", 7), ("CC", "QQQ", 9), ("XX", "SLK", 500), ("AA", "XXX", 500)]
    table = spark.createDataFrame([(*f, 0) for f in flights], "carrier_code string, origin_airport string, departure_delay_minutes int, is_cancelled int")
    carriers = spark.createDataFrame([("AA",), ("AA",), ("BB",), ("CC",)], "carrier_code string")
    airports = spark.createDataFrame([("SLK",), ("ZHZ",), ("QQQ",)], "airport_code string")
    found = {(r["side"], r["code"]): r for r in carrier_airport_effects(table, carriers, airports).collect()}
    assert len(found) == 6
    known = [f for f in flights if f[0] != "XX" and f[1] != "XXX"]
    for side, place, other in (("carrier", 0, "airport"), ("airport", 1, "carrier")):
        for code in {f[place] for f in known}:
            own = [f for f in known if f[place] == code]
            row = found[side, code]
            rest = np.mean([found[other, f[1 - place]]["effect"] for f in own])
            assert row["flights"] == len(own)
            assert row["mean_delay"] == pytest.approx(np.mean([f[2] for f in own]))
            assert row["mean_delay"] == pytest.approx(row["effect"] + rest, abs=1e-4)
    assert (found["carrier", "CC"]["effect"], found["airport", "QQQ"]["effect"]) == (0.0, 8.0)
    assert [found["carrier", c]["group_carriers"] for c in ("AA", "CC")] == [2, 1]
    assert carrier_airport_effects(table.limit(0), carriers, airports).collect() == []


def test_chains_pass_midnights(spark):
    days = [DAY + datetime.timedelta(n) for n in range(6)]
    late = {"late_aircraft_delay_minutes": 10}
    # One flight a day for five days, then one that is late by itself; another aircraft's chain skips a day.
    legs = [(n + 1, 600, 20 + n, {"flight_date": day, "origin_airport": f"A{n}"} | (late if n else {})) for n, day in enumerate(days[:5])]
    legs += [(6, 600, 30, {"flight_date": days[5]}), (7, 700, 40, {"flight_date": days[5]} | late)]
    legs += [(8, 600, 30, {"tail_number": "N2"}), (9, 600, 30, {"tail_number": "N2", "flight_date": days[2]} | late)]
    assert sorted(map(tuple, delay_chains(_legs(spark, legs)).collect())) == [
        ("N1", 1, "A0", DAY, 5, 5, 110, 40),
        ("N1", 6, None, days[5], 7, 2, 70, 10),
    ]

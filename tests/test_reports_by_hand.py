"""KPI reports over seven made-up flights, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from flightmart.operators.dims import dim_date
from flightmart.plans import kpis

COLUMNS = (
    "record_id long, carrier_code string, flight_date date, origin_airport string, scheduled_departure_time string, "
    "departure_delay_minutes int, taxi_out_minutes int, is_cancelled int, carrier_delay_minutes int, "
    "late_aircraft_delay_minutes int, nas_delay_minutes int, weather_delay_minutes int, security_delay_minutes int"
)


def _day(year, month, day):
    return datetime.date(year, month, day)


# Ties, null delays, a cancelled flight, an airport that is not listed, a delay of exactly 15 minutes.
FLIGHTS = [
    (1, "AA", _day(2022, 1, 3), "SLK", "08:00:00", 0, 10, 0, None, None, None, None, None),
    (2, "AA", _day(2022, 1, 3), "SLK", "08:30:00", 15, 20, 0, 10, 5, None, None, None),
    (3, "AA", _day(2022, 7, 3), "SLK", "09:00:00", None, None, 0, None, None, None, None, None),
    (4, "AA", _day(2026, 2, 1), "ZHZ", None, 0, 0, 1, None, None, None, None, None),
    (5, "BB", _day(2022, 7, 4), "ZHZ", "08:59:00", -5, 12, 0, 0, 0, 0, 0, 0),
    (6, "BB", _day(2022, 7, 4), "ZHZ", "23:10:00", 30, 13, 0, 0, 20, 7, 3, 0),
    (7, "CC", _day(2022, 7, 5), "QQQ", "08:00:00", 14, 11, 0, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame(FLIGHTS, COLUMNS)


@pytest.fixture(scope="module")
def carriers(spark):
    rows = [("AA", "Alpha", "Major"), ("AA", "Alpha Air", "Major"), ("BB", "Beta", "Regional")]
    return spark.createDataFrame(rows, "carrier_code string, carrier_name string, carrier_type string")


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame([("SLK", "Salk"), ("ZHZ", "Zhaz")], "airport_code string, airport_name string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_headline_and_methodology(flights):
    # Delays 0, 15, -5, 30 and 14; three of six operated flights are known to be under 15 minutes late.
    assert rows(kpis.headline_kpis(flights)) == [(7, 1, 14.29, 10.8, 13.2, 50.0)]
    assert rows(kpis.methodology_comparison(flights)) == [
        ("exclude_cancelled", 50.0, 10.8, 14.29),
        ("cancelled_as_zero_delay", 57.14, 9.0, 14.29),
    ]


def test_calendar_reports(spark, flights):
    dates = dim_date(spark)
    assert rows(kpis.seasonal_pattern(flights, dates)) == [("Summer", 4, 13.0, 50.0), ("Winter", 2, 7.5, 50.0)]
    assert rows(kpis.monthly_trend(flights, dates)) == [(1, "January", 2, 7.5), (7, "July", 4, 13.0)]
    assert rows(kpis.hourly_pattern(flights)) == [(8, 4, 6.0), (9, 1, None), (23, 1, 30.0)]
    assert rows(kpis.annual_kpis(flights, dates)) == [
        (2022, 0, 6, 0, 0.0, 10.8, 13.2, 50.0),
        (2026, 1, 1, 1, 100.0, None, None, None),
    ]
    assert sorted(rows(kpis.kpis_by(flights, dates)))[:3] == [
        ("AA", "SLK", 2022, 1, 2, 0, 0.0, 7.5, 15.0, 50.0),
        ("AA", "SLK", 2022, 3, 1, 0, 0.0, None, None, 0.0),
        ("AA", "ZHZ", 2026, 1, 1, 1, 100.0, None, None, None),
    ]


def test_causes(flights):
    assert rows(kpis.delay_causes(flights)) == [(10, 25, 7, 3, 0)]
    assert rows(kpis.delay_cause_shares(flights)) == [
        ("carrier", 10, 22.22),
        ("late_aircraft", 25, 55.56),
        ("nas", 7, 15.56),
        ("weather", 3, 6.67),
        ("security", 0, 0.0),
    ]


def test_no_flights(flights, carriers):
    none = flights.limit(0)
    assert rows(kpis.headline_kpis(none)) == [(0, 0, None, None, None, None)]
    assert rows(kpis.carrier_comparison(none, carriers)) == []
    assert {share for *_, share in rows(kpis.delay_cause_shares(none))} == {None}

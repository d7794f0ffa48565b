"""Flights that are published after repair, and those that wait in quarantine."""

from __future__ import annotations

from flightmart.plans.repairs import repair_and_publish
from flightmart.plans.warehouse import newest_fact
from flightmart.schemas import DEPARTURES_SCHEMA, FACT_COLUMNS

# A sound landed row, made up for the test; the cases below change some fields.
SOUND = {
    "record_id": 1,
    "source_file": "AAA_KV_202301_1.csv",
    "carrier_code": "KV",
    "date_text": "01/02/2023",
    "flight_number": "7",
    "tail_number": "N1",
    "destination_airport": "BBB",
    "scheduled_departure": "10:00",
    "scheduled_elapsed": "60",
}

CASES = [
    # changed fields, carrier after repair, repaired, broken
    ({}, "KV", None, None),
    ({"carrier_code": " kv\t"}, "KV", "carrier_code", None),
    ({"carrier_code": "NA"}, "KV", "carrier_code", None),
    ({"carrier_code": "ZZ"}, "KV", "carrier_code", None),
    ({"carrier_code": None, "source_file": "aaa_qp_202301_9.csv"}, "QP", "carrier_code", None),
    ({"carrier_code": None, "source_file": "AAA"}, None, None, "carrier_code"),
    ({"carrier_code": "ZZ", "source_file": "AAA_YY_1.csv"}, "YY", "carrier_code", "carrier_code"),
    ({"tail_number": "N1 (being registered)", "destination_airport": "bbb "}, "KV", "tail_number,destination_airport", None),
    ({"destination_airport": " n/a"}, "KV", "destination_airport", "destination_airport"),
    ({"date_text": "01/02/2031", "flight_number": "x", "scheduled_elapsed": ""}, "KV", None,
     "flight_date,flight_number,scheduled_elapsed_minutes"),
    ({"source_file": "XXX_KV_1.csv", "scheduled_departure": None}, "KV", None, "origin_airport,scheduled_departure_time"),
]


def _tables(spark, cases):
    rows = [SOUND | {"record_id": i} | changed for i, (changed, *_) in enumerate(cases)]
    # The first record landed twice.
    landed = [tuple(row.get(c) for c in DEPARTURES_SCHEMA.names) for row in [*rows, *rows[:1]]]
    return (
        spark.createDataFrame(landed, DEPARTURES_SCHEMA),
        spark.createDataFrame(
            [(SOUND["source_file"], "aaa", "KV")], "file_name string, origin_airport string, carrier_code string"
        ),
        spark.createDataFrame([("KV",), ("KV",), ("QP",)], "carrier_code string"),
        spark.createDataFrame([("AAA",), (None,)], "airport_code string"),
    )


def test_bad_records_never_keep_others_from_being_published(spark, scratch):
    result = repair_and_publish(*_tables(spark, CASES), scratch)
    found = {r.record_id: (r.carrier_code, r.repaired, r.broken) for r in result.records.collect()}
    assert found == {i: case[1:] for i, case in enumerate(CASES)}
    sound = {i for i, case in enumerate(CASES) if case[3] is None}
    fact = newest_fact(spark, scratch)
    assert set(FACT_COLUMNS) < set(fact.columns)
    published = fact.collect()
    assert sorted(r.record_id for r in published) == sorted(sound)
    assert sorted(r.flight_id for r in published) == list(range(1, len(sound) + 1))
    assert {r.record_id for r in result.quarantined.collect()} == set(found) - sound


def test_a_later_load_replaces_the_fact_and_may_be_empty(spark, scratch):
    repair_and_publish(*_tables(spark, CASES), scratch)
    departures, *others = _tables(spark, CASES)
    result = repair_and_publish(departures.limit(0), *others, scratch)
    assert result.records.isEmpty() and newest_fact(spark, scratch).isEmpty()

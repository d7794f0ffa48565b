"""Further jobs: calendar coverage, dashboard slices, warehouse build, bounded streaming state, CLI."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flightmart.__main__ import available_jobs, main
from flightmart.operators.clean import clean_departures
from flightmart.operators.dims import dim_airport, dim_carrier, dim_date
from flightmart.plans.kpis import headline_kpis, kpis_by
from flightmart.plans.warehouse import build_warehouse, warehouse_table
from flightmart.sources.published import PublishedTable
from flightmart.sources.tables import Tables
from flightmart.streaming.ingest import stream_clean_departures

from table_data import data_dir, norm


def test_dashboard_slice_adds_up(spark):
    t = Tables(spark, data_dir("sf0.001"))
    flights = clean_departures(t.departures, t.export_files)
    dated = flights.join(dim_date(spark).select(F.col("date_key").alias("flight_date")), "flight_date", "left_semi")
    by_season = kpis_by(dated, dim_date(spark), ["season"])
    total = headline_kpis(dated).first()["total_flights"]
    assert by_season.agg(F.sum("total_flights")).first()[0] == total
    carrier = flights.select("carrier_code").first()[0]
    one = kpis_by(dated.filter(F.col("carrier_code") == carrier), dim_date(spark), ["carrier_code", "month_num"])
    assert {r["carrier_code"] for r in one.collect()} == {carrier}


def test_build_warehouse_blocked_by_repeated_carrier(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    flights = clean_departures(t.departures, t.export_files)
    built = build_warehouse(flights, dim_carrier(t.carrier_ref), dim_airport(t.airport_ref), dim_date(spark), scratch)
    summary = {r["table_name"]: r for r in built.summary.collect()}
    assert set(summary) == {"dim_carrier", "dim_airport", "dim_date", "fact_flights"}
    assert summary["fact_flights"]["row_count"] == flights.count()
    assert not built.published
    assert PublishedTable(spark, scratch).current_version() is None
    log = {r["entry"]: r["rows"] for r in built.log.collect()}
    assert log["dim_carrier.carrier_code.primary_key"] == 2 and log["published"] == 0


def test_build_warehouse_publishes_all_tables_at_once(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    carriers = dim_carrier(t.carrier_ref).dropDuplicates(["carrier_code"])
    airports = dim_airport(t.airport_ref).fillna("XX", ["state"])
    flights = clean_departures(t.departures, t.export_files).filter(
        "length(carrier_code) = 2 and length(destination_airport) = 3 and scheduled_departure_time is not null "
        "and scheduled_elapsed_minutes is not null and flight_date between '2022-01-01' and '2026-02-28' "
        "and coalesce(length(tail_number), 0) <= 10"
    )
    known = carriers.select("carrier_code"), airports.select(F.col("airport_code").alias("origin_airport"))
    flights = flights.join(known[0], "carrier_code", "left_semi").join(known[1], "origin_airport", "left_semi")
    built = build_warehouse(flights, carriers, airports, dim_date(spark), scratch, staged=flights.count())
    assert built.published and PublishedTable(spark, scratch).current_version() == built.version
    assert {r["entry"]: r["rows"] for r in built.log.collect()} == {"staged": flights.count(), "published": flights.count()}
    assert warehouse_table(spark, scratch, "fact_flights").count() == flights.count()
    assert warehouse_table(spark, scratch, "dim_carrier").count() == carriers.count()
    # A refused build leaves all four tables as they were.
    refused = build_warehouse(flights, dim_carrier(t.carrier_ref), airports, dim_date(spark), scratch)
    assert not refused.published and PublishedTable(spark, scratch).current_version() == built.version


def test_stream_with_bounded_dedupe_state(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    landing = os.path.join(scratch, "landing")
    t.departures.repartitionByRange(3, "landed_at", "record_id").write.parquet(landing)
    table = os.path.join(scratch, "table")
    stream_clean_departures(
        spark, landing, t.export_files, table, os.path.join(scratch, "ckpt"), files_per_batch=1, dedupe_horizon="3650 days"
    )
    got = spark.read.parquet(table)
    expected = clean_departures(t.departures, t.export_files)
    assert norm(got.collect()) == norm(expected.select(*got.columns).collect())


def test_command_line(spark, capsys):
    assert "carrier_comparison" in available_jobs() and "publish_fact_flights" in available_jobs()
    main(["headline_kpis", data_dir("sf0.001"), "--rows", "1"])
    assert "total_flights" in capsys.readouterr().out

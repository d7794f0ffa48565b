"""Streaming cleaning and daily counts equal the batch results, across restarts."""

from __future__ import annotations

import os

from flightmart import jobs
from flightmart.operators.clean import clean_departures
from flightmart.sources.tables import Tables
from flightmart.streaming.aircraft import read_aircraft_days, stream_aircraft_days
from flightmart.streaming.ingest import daily_counts, read_daily_kpis, stream_clean_departures, stream_daily_kpis

from table_data import data_dir, norm


def _land(departures, path, files):
    departures.repartitionByRange(files, "landed_at", "record_id").write.parquet(path)


def test_stream_clean_survives_restart_and_repeats(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    deps = t.departures
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first, later = deps.randomSplit([0.6, 0.4], seed=7)
    _land(first, os.path.join(landing, "a"), 3)
    stream_clean_departures(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    # The rest lands later, with copies of rows already seen.
    _land(later.unionByName(first.limit(50)), os.path.join(landing, "b"), 2)
    stream_clean_departures(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    stream_clean_departures(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    got = spark.read.parquet(table)
    expected = clean_departures(deps, t.export_files)
    assert got.count() == got.select("record_id").distinct().count()
    assert norm(got.collect()) == norm(expected.select(*got.columns).collect())


def test_stream_daily_counts(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    deps = t.departures
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    _land(deps, os.path.join(landing, "a"), 4)
    stream_daily_kpis(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    _land(deps.limit(40), os.path.join(landing, "b"), 1)
    stream_daily_kpis(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    got = read_daily_kpis(spark, table)
    expected = daily_counts(clean_departures(deps, t.export_files))
    assert norm(got.collect()) == norm(expected.select(*got.columns).collect())


def test_stream_aircraft_days_takes_in_late_and_repeated_rows(spark, scratch):
    base = data_dir("odd")
    t = Tables(spark, base)
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "days"), os.path.join(scratch, "ckpt")
    # Every other record lands late, so that flights between those already seen correct their days.
    early = t.departures.filter("record_id % 2 = 0")
    _land(early, os.path.join(landing, "a"), 2)
    stream_aircraft_days(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    _land(t.departures.filter("record_id % 2 = 1").unionByName(early.limit(50)), os.path.join(landing, "b"), 1)
    stream_aircraft_days(spark, landing + "/*", t.export_files, table, ckpt, files_per_batch=1)
    got, expected = read_aircraft_days(spark, table), jobs.aircraft_days(spark, base)
    assert got.count() > 0
    assert norm(got.collect()) == norm(expected.select(*got.columns).collect())

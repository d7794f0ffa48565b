"""Jobs over everything delivered, run as jobs and read back."""

from __future__ import annotations

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from flightmart import jobs
from flightmart.plans.deliveries import coverage_gaps
from flightmart.sources.published import PublishedTable
from flightmart.sources.tables import Tables

from table_data import data_dir, norm


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request):
    return data_dir(request.param)


def test_everything_is_loaded_or_rejected(spark, base, scratch):
    t = Tables(spark, base)
    loaded = jobs.load_all_exports(spark, base, f"{scratch}/all")
    rejected = jobs.rejected_records(spark, base, f"{scratch}/rejected")
    landed, text = jobs.clean_departures(spark, base, f"{scratch}/clean"), jobs.read_raw_exports(spark, base)
    ingested = jobs.ingest_exports(spark, base, f"{scratch}/ingest")
    raw = t.departures.select("record_id").distinct().count() + text.count()
    assert loaded.count() == landed.count() + ingested.count()
    assert loaded.count() + rejected.count() == raw
    assert rejected.filter("missing = '' or missing is null").count() == 0
    bad_date = rejected.filter("missing = 'flight_date' and date_text is not null").first()
    assert bad_date["carrier_code"] and bad_date["flight_number"]
    totals = spark.read.parquet(*glob.glob(f"{scratch}/all/reports/*")).first()
    assert (totals["raw_rows"], totals["clean_rows"]) == (raw, loaded.count())
    assert totals["rows_dropped"] == rejected.count()
    # A second run replaces the table instead of adding to it.
    again = jobs.load_all_exports(spark, base, f"{scratch}/all")
    assert again.count() == loaded.count()
    assert PublishedTable(spark, f"{scratch}/all").read().count() == loaded.count()


def test_ingest_stores_its_report(spark, base, scratch):
    report = jobs.ingest_report(spark, base, scratch)
    stored = spark.read.parquet(*glob.glob(f"{scratch}/reports/*"))
    assert norm(stored.collect()) == norm(report.collect())
    headers = {r["file_name"]: r["header_line_no"] is not None for r in jobs.detect_header(spark, base).collect()}
    assert {r["file"]: r["has_header"] for r in report.collect()} == headers
    without = report.filter("not has_header")
    assert without.filter("raw_rows + clean_rows + rows_dropped + cancellations + date_parse_failures > 0").count() == 0
    assert report.filter("rows_dropped <> raw_rows - clean_rows").count() == 0


def test_staged_rows_are_reported(spark, scratch):
    staged = jobs.load_staging(spark, data_dir("sf0.001"), f"{scratch}/load")
    assert spark.read.parquet(f"{scratch}/load-staged_rows").first()["staged_rows"] == staged.count()


def test_gaps_and_flights_fill_the_calendar(spark, base):
    gaps = jobs.coverage_gaps(spark, base)
    assert gaps.filter("missing_days <> datediff(last_day, first_day) + 1 or missing_days < 1").count() == 0
    pairs = gaps.groupBy("origin_airport", "carrier_code").agg(F.sum("missing_days").alias("missing"), F.count("*").alias("runs"))
    assert pairs.filter("missing >= 1520").count() == 0


def test_gaps_by_hand(spark):
    def day(text):
        return datetime.date.fromisoformat(text)

    # Made-up flights: two runs between flights, one at each end of the calendar, copies and unknown carriers.
    dates = ["2022-01-01", "2022-01-03", "2022-01-03", "2022-01-04", "2022-01-10", "2021-12-31"]
    rows = [("SLK", "AA", day(d)) for d in dates] + [("SLK", "aa", day("2022-02-01")), ("ZHZ", "AA", day("2026-02-28"))]
    flights = spark.createDataFrame(rows, "origin_airport string, carrier_code string, flight_date date")
    found = coverage_gaps(flights, spark.createDataFrame([("AA",), ("AA",)], "carrier_code string"))
    assert sorted((r[0], str(r[2]), str(r[3]), r[4]) for r in found.collect()) == [
        ("SLK", "2022-01-02", "2022-01-02", 1),
        ("SLK", "2022-01-05", "2022-01-09", 5),
        ("SLK", "2022-01-11", "2026-02-28", 1510),
        ("ZHZ", "2022-01-01", "2026-02-27", 1519),
    ]

"""Approximate reports against exact answers, and the shape of the physical plans."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from flightmart import jobs
from flightmart.operators.clean import clean_departures
from flightmart.plans.kpis import approx_delay_quantiles, approx_distinct_tails, carrier_comparison
from flightmart.operators.dims import dim_carrier
from flightmart.sources.tables import Tables

from table_data import data_dir


@pytest.fixture(scope="module")
def flights(spark):
    t = Tables(spark, data_dir("sf0.01"))
    return clean_departures(t.departures, t.export_files)


def test_quantiles_within_one_percent_rank(flights):
    got = {r["carrier_code"]: r for r in approx_delay_quantiles(flights).collect()}
    rows = flights.filter("is_cancelled = 0 and departure_delay_minutes is not null").select(
        "carrier_code", "departure_delay_minutes"
    ).collect()
    by_carrier = {}
    for c, d in rows:
        by_carrier.setdefault(c, []).append(d)
    assert set(got) == set(by_carrier)
    for c, values in by_carrier.items():
        values.sort()
        n = len(values)
        assert got[c]["flights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[c][col]
            assert v in values
            exact_rank = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_distinct_tails_within_five_percent(flights):
    got = {(r[0], r[1]): r for r in approx_distinct_tails(flights).collect()}
    exact = (
        flights.filter(F.col("tail_number").isNotNull())
        .groupBy("carrier_code", F.trunc("flight_date", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("tail_number").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for c, m, n, d in exact:
        row = got[(c, m)]
        assert row["flights"] == n
        assert abs(row["tails"] - d) <= 0.05 * d


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_stays_in_jvm(spark, flights):
    t = Tables(spark, data_dir("sf0.001"))
    out = carrier_comparison(clean_departures(t.departures, t.export_files), dim_carrier(t.carrier_ref))
    plan = _plan(out)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The delay report never reads the landing timestamp or line numbers.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "departures" in line]
    assert scan and all("landed_at" not in line and "line_no" not in line for line in scan)


def test_hourly_report_prunes_unused_columns(spark):
    plan = _plan(jobs.hourly_pattern(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "departures" in line][0]
    assert "tail_number" not in scan and "delay_weather" not in scan


def test_top_cancellation_days_is_top_k(spark):
    plan = _plan(jobs.worst_cancellation_days(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_broadcast_only_below_the_row_bound(spark):
    from flightmart.operators.util import broadcast_if_small, has_at_most

    small = spark.range(10)
    assert has_at_most(small, 10) and not has_at_most(small, 9)
    fact = spark.range(1000).withColumnRenamed("id", "k")
    hinted = fact.join(broadcast_if_small(small.withColumnRenamed("id", "k"), 10), "k")
    assert "BroadcastHashJoin" in _plan(hinted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unhinted = fact.join(broadcast_if_small(small.withColumnRenamed("id", "k"), 9), "k")
        assert "BroadcastHashJoin" not in _plan(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("splits", [2, 50])
def test_landed_rows_are_shuffled_once(spark, splits):
    t = Tables(spark, data_dir("sf0.001"))
    flights = clean_departures(t.departures.repartition(splits), t.export_files)
    plan = _plan(flights)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan


def test_no_task_holds_the_rows_of_a_whole_file_split(spark):
    t = Tables(spark, data_dir("sf0.001"))
    below_the_shuffle = _plan(clean_departures(t.departures, t.export_files)).split("Exchange hashpartitioning")[1]
    assert "FileScan" in below_the_shuffle
    assert "Aggregate" not in below_the_shuffle


def test_generated_methods_are_short_enough_to_be_compiled(spark, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean_departures(t.departures, t.export_files).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets longer methods.
    assert len(sizes) > 2 and max(sizes) <= 8000


def test_copies_landed_at_different_times_are_one_flight_with_the_first_time(spark):
    t = Tables(spark, data_dir("sf0.001"))
    landed = t.departures.withColumn("landed_at", F.lit("2024-02-01"))
    again = landed.withColumn("landed_at", F.lit("2024-01-01"))  # made up for the test
    both = clean_departures(landed.union(again), t.export_files, keep=["record_id", "first_landed"])
    assert [r[0] for r in both.select("first_landed").distinct().collect()] == ["2024-01-01"]
    once = clean_departures(landed, t.export_files)
    assert sorted(map(str, both.drop("first_landed").collect())) == sorted(map(str, once.collect()))

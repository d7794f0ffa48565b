"""Star schema: ids, checks, publishing, layout, load files, samples and JDBC."""

from __future__ import annotations

import datetime
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightmart.operators.checks import check_column_constraints
from flightmart.operators.clean import clean_departures
from flightmart.operators.dims import dim_airport, dim_carrier, dim_date
from flightmart.operators.ids import assign_flight_ids
from flightmart.operators.sample import stratified_sample
from flightmart.plans import warehouse
from flightmart.plans.kpis import headline_kpis
from flightmart.plans.warehouse import (
    candidate_fact,
    newest_fact,
    publish_fact_flights,
    star_view,
    violations_path,
    write_clustered_fact,
)
from flightmart.schemas import CLEAN_COLUMNS
from flightmart.sources import load_files
from flightmart.sources.published import PublishedTable
from flightmart.sources.tables import Tables

from table_data import data_dir, norm


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def flights(tables):
    return clean_departures(tables.departures, tables.export_files)


def test_dim_date(spark):
    d = dim_date(spark)
    assert d.count() == 1520
    first = d.orderBy("date_key").first().asDict()
    assert (first["year_num"], first["day_of_week"], first["day_name"], first["is_weekend"], first["season"],
            first["is_partial_year"]) == (2022, 6, "Saturday", 1, "Winter", 0)
    assert d.filter("is_partial_year = 1").count() == 59


def test_flight_ids_dense_and_stable(spark, flights):
    n = flights.count()
    ids = assign_flight_ids(flights)
    got = sorted(r[0] for r in ids.select("flight_id").collect())
    assert got == list(range(1, n + 1))
    assert ids.select("record_id").distinct().count() == n
    again = assign_flight_ids(flights.repartition(3))
    assert sorted(r[0] for r in again.select("flight_id").collect()) == got


def test_flight_ids_on_empty_input(spark, flights):
    assert assign_flight_ids(flights.limit(0)).count() == 0


def test_candidate_fact_columns(flights):
    fact = candidate_fact(flights)
    row = fact.filter(F.col("scheduled_departure_time").isNotNull()).first()
    assert row["departure_hour"] == int(row["scheduled_departure_time"][:2])
    assert row["flight_month"] == row["flight_date"].month


def test_publish_blocked_then_allowed(spark, tables, flights, scratch):
    carriers, airports, dates = dim_carrier(tables.carrier_ref), dim_airport(tables.airport_ref), dim_date(spark)
    root = os.path.join(scratch, "fact")
    blocked = publish_fact_flights(flights, carriers, airports, dates, root)
    assert not blocked.published
    assert PublishedTable(spark, root).current_version() is None
    problems = {r["entry"]: r["rows"] for r in blocked.violations.collect()}
    assert problems["dim_carrier.carrier_code.primary_key"] == 2  # the carrier list repeats a code
    assert norm(spark.read.parquet(violations_path(root, blocked.version)).collect()) == norm(blocked.violations.collect())
    # A repaired input: unique carriers, known airports, calendar dates, required fields present.
    good_carriers = carriers.dropDuplicates(["carrier_code"])
    good_airports = airports.filter("state is not null and length(state) = 2")
    good = (
        flights.join(good_carriers.select("carrier_code"), "carrier_code", "left_semi")
        .join(good_airports.select(F.col("airport_code").alias("origin_airport")), "origin_airport", "left_semi")
        .filter(F.col("flight_date").between("2022-01-01", "2026-02-28"))
        .filter(F.col("scheduled_departure_time").isNotNull() & F.col("scheduled_elapsed_minutes").isNotNull())
        .filter((F.length("carrier_code") == 2) & (F.length("destination_airport") == 3))
        .filter(F.coalesce(F.length("tail_number") <= 10, F.lit(True)))
    )
    ok = publish_fact_flights(good, good_carriers, good_airports, dates, root)
    assert ok.published and ok.violations.count() == 0
    table = PublishedTable(spark, root)
    assert table.current_version() == ok.version
    assert table.read().count() == good.count()
    # A later failing run leaves the published version in place.
    bad = publish_fact_flights(flights, carriers, airports, dates, root)
    assert not bad.published and table.current_version() == ok.version
    newest = newest_fact(spark, root)
    assert newest.count() == good.count() and {r[0] for r in newest.select("version").distinct().collect()} == {ok.version}
    assert headline_kpis(newest).first()["total_flights"] == good.count()


def test_star_view(spark, tables, flights):
    fact = candidate_fact(flights)
    view = star_view(fact, dim_carrier(tables.carrier_ref), dim_airport(tables.airport_ref), dim_date(spark), "stars")
    assert spark.table("stars").count() == view.count()
    dup = tables.carrier_ref.groupBy("carrier_code").count().filter("count > 1").select("carrier_code")
    dup_code = dup.first()[0]
    in_view = view.filter(F.col("carrier_code") == dup_code).count()
    in_fact = (
        fact.filter(F.col("carrier_code") == dup_code)
        .join(tables.airport_ref.select(F.col("airport_code").alias("origin_airport")), "origin_airport", "left_semi")
        .filter(F.col("flight_date").between("2022-01-01", "2026-02-28"))
        .count()
    )
    assert in_view == 2 * in_fact
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tasks_of_the_clustered_layout_follow_the_number_of_rows(spark, flights, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "CLUSTER_ROWS", 200)
    fact = candidate_fact(flights)
    write_clustered_fact(fact, scratch)
    files = glob.glob(os.path.join(scratch, "versions", "*", "carrier_code=*", "*.parquet"))
    tasks = {os.path.basename(f).split("-")[1] for f in files}
    assert len(tasks) >= fact.count() // 400


def test_clustered_fact_round_trip(flights, scratch):
    fact = candidate_fact(flights)
    back = write_clustered_fact(fact, os.path.join(scratch, "clustered"), partitions=4)
    assert norm(back.collect()) == norm(fact.collect())
    dirs = {os.path.basename(p) for p in glob.glob(os.path.join(scratch, "clustered", "versions", "*", "carrier_code=*"))}
    assert len(dirs) == fact.select("carrier_code").distinct().count()


def column_ranges(file, column):
    """Smallest and largest value of a column in a Parquet file."""
    groups = [pq.ParquetFile(file).metadata.row_group(i) for i in range(pq.ParquetFile(file).num_row_groups)]
    found = [g.column(i).statistics for g in groups for i in range(g.num_columns) if g.column(i).path_in_schema == column]
    return min(s.min for s in found), max(s.max for s in found)


def test_filters_on_each_column_alone_skip_files(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    fact = candidate_fact(clean_departures(t.departures, t.export_files))
    write_clustered_fact(fact, scratch, partitions=64)
    folders = glob.glob(os.path.join(scratch, "versions", "*", "carrier_code=*"))
    files = max((glob.glob(os.path.join(f, "*.parquet")) for f in folders), key=len)
    assert len(files) >= 8
    day = datetime.date(2023, 6, 15)
    destination = fact.groupBy("destination_airport").count().orderBy("count", "destination_airport").tail(12)[0][0]
    wanted = {
        "flight_date": lambda low, high: low <= day <= high,
        "destination_airport": lambda low, high: low <= destination <= high,
        "departure_delay_minutes": lambda low, high: high >= 60,
    }
    for column, may_hold in wanted.items():
        read = sum(may_hold(*column_ranges(f, column)) for f in files)
        assert 0 < read <= 0.7 * len(files), column


def test_one_busy_day_is_written_by_several_tasks(spark, flights, scratch):
    one_day = flights.withColumns({"carrier_code": F.lit("KV"), "flight_date": F.to_date(F.lit("2023-01-01"))})
    write_clustered_fact(candidate_fact(one_day), scratch, partitions=4)
    files = glob.glob(os.path.join(scratch, "versions", "*", "carrier_code=KV", "*.parquet"))
    assert len(files) == 4
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert max(sizes) < sum(sizes) / 2


def test_load_file_round_trip(spark, flights, scratch):
    path = os.path.join(scratch, "load")
    load_files.export_load_csv(flights, path)
    lines = load_files.read_load_lines(spark, path)
    assert lines.count() == flights.count()
    assert all(not r[0].endswith("\r") for r in lines.collect())
    staged, n = load_files.load_staging(spark, path)
    assert n == flights.count()
    assert norm(staged.collect()) == norm(flights.select(*CLEAN_COLUMNS).collect())


def test_load_staging_fails_on_bad_value(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    # Made-up load file for the test: the second line has a fractional flight number.
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("KV,2022-01-15,100,N1,SLK,ABC,08:00:00,08:00:00,120,118,0,08:15:00,15,0,0,0,0,0,0\n")
        fh.write("KV,2022-01-15,12.5,N1,SLK,ABC,08:00:00,08:00:00,120,118,0,08:15:00,15,0,0,0,0,0,0\n")
    with pytest.raises(Exception):
        load_files.load_staging(spark, path)


def test_stratified_sample(flights, scratch):
    one = stratified_sample(flights, per_group=250, seed=42)
    two = stratified_sample(flights.repartition(5), per_group=250, seed=42)
    assert sorted(r[0] for r in one.select("record_id").collect()) == sorted(
        r[0] for r in two.select("record_id").collect()
    )
    sizes = {r[0]: r[1] for r in flights.groupBy("carrier_code").count().collect()}
    got = {r[0]: r[1] for r in one.groupBy("carrier_code").count().collect()}
    assert got == {k: min(250, v) for k, v in sizes.items()}
    assert one.select("record_id").distinct().count() == one.count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    path = os.path.join(scratch, "sample")
    load_files.write_sample_csv(one, path)
    first_line = open(sorted(glob.glob(os.path.join(path, "*.csv")))[0]).readline().strip()
    assert first_line.startswith("record_id,carrier_code,flight_date")


def test_reload_fact_from_load_file(spark, tables, flights, scratch):
    from flightmart.plans.warehouse import reload_fact

    path = os.path.join(scratch, "load")
    load_files.export_load_csv(flights, path)
    result = reload_fact(spark, path, dim_carrier(tables.carrier_ref), dim_airport(tables.airport_ref),
                         dim_date(spark), os.path.join(scratch, "fact"))
    fact = result.candidate
    n = flights.count()
    assert sorted(r[0] for r in fact.select("flight_id").collect()) == list(range(1, n + 1))
    assert norm(fact.select(*CLEAN_COLUMNS).collect()) == norm(flights.select(*CLEAN_COLUMNS).collect())
    assert not result.published  # the carrier list repeats a code


def test_times_that_are_no_times_of_day_are_violations(spark, tables, flights):
    # Made-up damage for the test.
    bad = flights.limit(3).withColumn("wheels_off_time", F.lit("junk"))
    checked = check_column_constraints(bad, dim_carrier(tables.carrier_ref), dim_airport(tables.airport_ref))
    assert checked.filter("column_name = 'wheels_off_time' and rule = 'time_range'").first()["violations"] == 3


def test_column_checks_on_damaged_copy(spark, tables, flights):
    from flightmart.operators.checks import check_foreign_keys

    # Made-up damage for the test: an unknown carrier, a bad width, a null time, a long tail.
    bad = flights.limit(4).withColumn("carrier_code", F.lit("ZZZ")).withColumn(
        "scheduled_departure_time", F.lit(None).cast("string")
    ).withColumn("tail_number", F.lit("N1234567890"))
    fact = candidate_fact(flights.unionByName(bad))
    counts = {
        (r["table_name"], r["column_name"], r["rule"]): r["violations"]
        for r in check_column_constraints(fact, dim_carrier(tables.carrier_ref), dim_airport(tables.airport_ref)).collect()
    }
    base = {
        (r["table_name"], r["column_name"], r["rule"]): r["violations"]
        for r in check_column_constraints(candidate_fact(flights), dim_carrier(tables.carrier_ref),
                                          dim_airport(tables.airport_ref)).collect()
    }
    assert counts[("fact", "carrier_code", "width")] == base[("fact", "carrier_code", "width")] + 4
    assert counts[("fact", "scheduled_departure_time", "not_null")] == base[("fact", "scheduled_departure_time", "not_null")] + 4
    assert counts[("fact", "tail_number", "width")] == base[("fact", "tail_number", "width")] + 4
    orphans = {(r["fk"], r["value"]): r["flights"] for r in check_foreign_keys(
        flights.unionByName(bad), dim_carrier(tables.carrier_ref), dim_airport(tables.airport_ref), dim_date(spark)
    ).collect()}
    assert orphans[("carrier", "ZZZ")] == 4

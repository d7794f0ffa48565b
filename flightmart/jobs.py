"""Runnable jobs: each reads the landed tables of ``base_dir`` and returns its result.

Every job takes ``(spark, base_dir)``.  Jobs that write put their output under
the cluster's shared ``spark.checkpoint.dir`` unless an output folder is
passed: published tables in a folder that stays the same for the same
``base_dir``, load files and samples in a fresh one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators import checks, clean, dims, ids, sample
from flightmart.plans import (
    audits,
    congestion,
    deliveries,
    history,
    ingest,
    kpis,
    punctuality,
    repairs,
    rotations,
    warehouse,
)
from flightmart.schemas import CAUSES, CLEAN_COLUMNS, FACT_COLUMNS
from flightmart.session import job_dir, table_dir
from flightmart.sources import exports, jdbc, load_files, manifest
from flightmart.sources.published import PublishedTable
from flightmart.sources.tables import Tables

log = logging.getLogger(__name__)


def _flights(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean flights, narrowed to ``columns`` (and ``record_id``) when a report needs only those."""
    t = Tables(spark, base_dir)
    return clean.clean_departures(t.departures, t.export_files, columns)


def _flights_with_source(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return clean.clean_with_source(t.departures, t.export_files, columns)


# Columns the KPI measures read: cancellation flag, delay and taxi-out.
_MEASURES = ["is_cancelled", "departure_delay_minutes", "taxi_out_minutes"]
_CAUSES = list(CAUSES.values())


def _dims(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return dims.dim_carrier(t.carrier_ref), dims.dim_airport(t.airport_ref), dims.dim_date(spark)


# Cleaning steps ---------------------------------------------------------------


def clean_departures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed rows typed and cleaned into the published clean flights table; returns the table as stored.

    One row per record_id with origin, cancellation flag and HH:MM:SS times.
    """
    table = PublishedTable(spark, out_dir or table_dir(spark, "clean_departures", base_dir))
    version = table.stage(_flights(spark, base_dir).select("record_id", *CLEAN_COLUMNS))
    table.publish(version)
    return spark.read.parquet(table.version_path(version))


def parse_flight_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight date of every distinct landed row, and whether present date text failed to parse."""
    return clean.parse_flight_dates(Tables(spark, base_dir).departures)


def coerce_numerics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten numeric text fields of every distinct landed row as integers, junk as null."""
    return clean.coerce_numerics(Tables(spark, base_dir).departures)


def flag_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation flag of every distinct landed row, from raw elapsed time and wheels-off text."""
    return clean.flag_cancellations(Tables(spark, base_dir).departures)


def normalize_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three clock times of every distinct landed row as HH:MM:SS, hours past midnight wrapped."""
    return clean.normalize_times(Tables(spark, base_dir).departures)


def pad_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three clock times zero-padded to HH:MM:SS, hours of 24 and more kept as exported."""
    return clean.pad_times(Tables(spark, base_dir).departures)


def validate_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three clock times that are true times of day, as HH:MM:SS; overflow hours null."""
    return clean.validate_times(Tables(spark, base_dir).departures)


# Raw export files ---------------------------------------------------------------


def detect_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line number of the header of every raw export file (null when a file has none)."""
    return exports.detect_header(Tables(spark, base_dir).export_lines)


def read_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records after each export file's header as the 17 raw text fields, bound by header name."""
    return exports.read_raw_exports(Tables(spark, base_dir).export_lines)


def ingest_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw export files cleaned into a published flights table, with a stored report per file; returns the table."""
    t = Tables(spark, base_dir)
    root = out_dir or table_dir(spark, "ingest_exports", base_dir)
    return ingest.ingest_exports(t.export_lines, t.export_files, root).flights


def ingest_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report of ``ingest_exports``: per raw export file its header and its read, dropped and kept records."""
    t = Tables(spark, base_dir)
    root = out_dir or table_dir(spark, "ingest_exports", base_dir)
    return ingest.ingest_exports(t.export_lines, t.export_files, root).report


def load_all_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed rows and raw export files in one published clean flights table, with stored totals."""
    t = Tables(spark, base_dir)
    root = out_dir or table_dir(spark, "load_all_exports", base_dir)
    return deliveries.load_all_exports(t.departures, t.export_lines, t.export_files, root).flights


def rejected_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every exported record that cleaning drops, with the reason and its text, as a table of its own."""
    t = Tables(spark, base_dir)
    table = PublishedTable(spark, out_dir or table_dir(spark, "rejected_records", base_dir))
    version = table.stage(deliveries.rejected_records(t.departures, t.export_lines))
    table.publish(version)
    return spark.read.parquet(table.version_path(version))


def coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days on which nothing was delivered for a carrier at an airport it flies from."""
    t = Tables(spark, base_dir)
    typed = ingest.typed_exports(t.export_lines, t.export_files)
    return deliveries.coverage_gaps(deliveries.delivered_flights(t.departures, typed, t.export_files), t.carrier_ref)


def source_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export file named by the manifest or the data, with origin and listed/present flags."""
    t = Tables(spark, base_dir)
    return manifest.source_manifest(t.export_files, t.departures, t.export_lines)


# Load audits ------------------------------------------------------------------------


def etl_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: raw rows, date parse failures, dropped, clean rows and cancellations."""
    t = Tables(spark, base_dir)
    typed = clean.typed_departures(t.departures, t.export_files, ["origin_airport", "is_cancelled"])
    return audits.etl_report(typed)


def etl_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-load totals of raw, dropped and clean rows."""
    return audits.etl_totals(etl_report(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows per origin airport and per carrier, most frequent first."""
    return audits.value_counts(_flights(spark, base_dir, ["origin_airport", "carrier_code"]))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count and first and last flight date of the clean flights."""
    return audits.dataset_profile(_flights(spark, base_dir, ["flight_date"]))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per clean column."""
    return audits.null_profile(_flights(spark, base_dir))


def time_overflow_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw clock-time values with an hour of 24 or more, per time column."""
    return audits.time_overflow_audit(Tables(spark, base_dir).departures)


def time_overflow_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five raw clock-time values per column starting 24:, 25: or 26:."""
    return audits.time_overflow_examples(Tables(spark, base_dir).departures)


def date_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per file and date-text format, showing what a single-format load would lose."""
    return audits.date_format_audit(Tables(spark, base_dir).departures)


def late_rows_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed file: clean rows dated before the month the file covers."""
    flights = _flights_with_source(spark, base_dir, ["flight_date"])
    return audits.late_rows_audit(flights, Tables(spark, base_dir).export_files)


def duplicate_flight_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean flights repeated with identical values under different landing ids."""
    return audits.duplicate_flight_audit(_flights(spark, base_dir))


def reconcile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: rows declared by the exporter, landed and loaded, and whether they agree."""
    t = Tables(spark, base_dir)
    return audits.reconcile_load(t.export_files, clean.typed_departures(t.departures, t.export_files, []))


def tail_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aircraft tail number: flights, cancellations, active days, date span and carriers."""
    return audits.tail_utilization(
        _flights(spark, base_dir, ["tail_number", "is_cancelled", "flight_date", "carrier_code"])
    )


def worst_cancellation_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten carrier-days with the most cancellations."""
    return audits.worst_cancellation_days(_flights(spark, base_dir, ["carrier_code", "flight_date", "is_cancelled"]))


def carrier_airport_confounding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origins per carrier and carriers per origin, to judge whether their effects separate."""
    return audits.carrier_airport_confounding(_flights(spark, base_dir, ["carrier_code", "origin_airport"]))


# KPI reports ---------------------------------------------------------------------------


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline flights, cancellations and rate, mean delay and taxi-out, on-time share."""
    return kpis.headline_kpis(_flights(spark, base_dir, _MEASURES))


def headline_kpis_integer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs with integer means truncated toward zero."""
    return kpis.headline_kpis(_flights(spark, base_dir, _MEASURES), integer_means=True)


def carrier_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per carrier name and type, busiest first."""
    carrier, _, _ = _dims(spark, base_dir)
    return kpis.carrier_comparison(_flights(spark, base_dir, ["carrier_code", *_MEASURES]), carrier)


def airport_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per listed origin airport, busiest first."""
    _, airport, _ = _dims(spark, base_dir)
    return kpis.airport_comparison(_flights(spark, base_dir, ["origin_airport", *_MEASURES]), airport)


def seasonal_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operated flights, mean delay and on-time share per season, worst mean first."""
    return kpis.seasonal_pattern(_flights(spark, base_dir, ["flight_date", *_MEASURES]), dims.dim_date(spark))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operated flights and mean delay per calendar month, all years pooled."""
    return kpis.monthly_trend(_flights(spark, base_dir, ["flight_date", *_MEASURES]), dims.dim_date(spark))


def hourly_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operated flights and mean delay per scheduled departure hour."""
    return kpis.hourly_pattern(_flights(spark, base_dir, ["scheduled_departure_time", *_MEASURES]))


def annual_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per calendar year, the incomplete year flagged."""
    return kpis.annual_kpis(_flights(spark, base_dir, ["flight_date", *_MEASURES]), dims.dim_date(spark))


def weekday_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per day of week, Monday first, with the weekend flag."""
    return kpis.weekday_pattern(_flights(spark, base_dir, ["flight_date", *_MEASURES]), dims.dim_date(spark))


def kpis_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per carrier, origin, year and quarter, as a dashboard slices them."""
    return kpis.kpis_by(
        _flights(spark, base_dir, ["carrier_code", "origin_airport", "flight_date", *_MEASURES]), dims.dim_date(spark)
    )


def route_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per origin-destination route."""
    return kpis.route_kpis(_flights(spark, base_dir, ["origin_airport", "destination_airport", *_MEASURES]))


def delay_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes attributed to each delay cause over operated flights."""
    return kpis.delay_causes(_flights(spark, base_dir, ["is_cancelled", *_CAUSES]))


def delay_cause_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delay cause's share of all attributed minutes."""
    return kpis.delay_cause_shares(_flights(spark, base_dir, ["is_cancelled", *_CAUSES]))


def methodology_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline measures with cancellations excluded and counted as zero-delay flights."""
    return kpis.methodology_comparison(_flights(spark, base_dir, _MEASURES))


def delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operated flights per delay band, every band present."""
    return kpis.delay_distribution(_flights(spark, base_dir, _MEASURES))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 delay per carrier."""
    return kpis.approx_delay_quantiles(_flights(spark, base_dir, ["carrier_code", *_MEASURES]))


def approx_distinct_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct aircraft per carrier and month."""
    return kpis.approx_distinct_tails(_flights(spark, base_dir, ["carrier_code", "flight_date", "tail_number"]))


def on_time_threshold_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time share per carrier under several lateness thresholds."""
    return kpis.on_time_threshold_sensitivity(_flights(spark, base_dir, ["carrier_code", *_MEASURES]))


def cause_attribution_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier, delayed flights whose cause minutes do not add up to the delay."""
    return kpis.cause_attribution_gap(_flights(spark, base_dir, ["carrier_code", *_MEASURES, *_CAUSES]))


def late_aircraft_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-aircraft minutes and their share of attributed minutes per scheduled hour."""
    return kpis.late_aircraft_by_hour(_flights(spark, base_dir, ["scheduled_departure_time", *_MEASURES, *_CAUSES]))


def monthly_kpis_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per carrier and calendar month."""
    flights = _flights(spark, base_dir, ["carrier_code", "flight_date", *_MEASURES])
    return kpis.monthly_kpis_by_carrier(flights, dims.dim_date(spark))


def schedule_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each route and scheduled hour is operated and on time, and which slots never hold."""
    columns = ["origin_airport", "destination_airport", "flight_date", "scheduled_departure_time", *_MEASURES]
    return kpis.schedule_reliability(_flights(spark, base_dir, columns))


def carrier_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every two carriers differ in punctuality, and whether that is more than chance."""
    flights = _flights(spark, base_dir, ["carrier_code", "flight_date", *_MEASURES])
    return punctuality.carrier_differences(flights, Tables(spark, base_dir).carrier_ref)


def flight_revisions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of every flight across repeated exports, as a published table."""
    t = Tables(spark, base_dir)
    flights = clean.clean_departures(t.departures, t.export_files, keep=["record_id", "landed_at"])
    table = PublishedTable(spark, out_dir or table_dir(spark, "flight_revisions", base_dir))
    version = table.stage(history.flight_revisions(flights))
    table.publish(version)
    return spark.read.parquet(table.version_path(version))


def delay_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of late flights of one aircraft, traced back to the flight that began them."""
    return rotations.delay_chains(_flights(spark, base_dir, rotations.LEG_COLUMNS))


def delay_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay of an aircraft's next departure that day after a late, on-time or unknown leg."""
    return rotations.delay_propagation(_flights(spark, base_dir, rotations.LEG_COLUMNS))


def turnaround_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled ground time between an aircraft's flights, against the delay carried over."""
    return rotations.turnaround_times(_flights(spark, base_dir, rotations.LEG_COLUMNS))


def aircraft_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aircraft and day: flights, the last departure, the tightest ground time and breaks in the route."""
    return rotations.aircraft_days(_flights(spark, base_dir, rotations.LEG_COLUMNS))


def airport_congestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi-out time and delay per airport by the number of flights within half an hour."""
    columns = ["origin_airport", "flight_date", "scheduled_departure_time", *_MEASURES]
    return congestion.airport_congestion(_flights(spark, base_dir, columns))


def carrier_airport_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much departure delay belongs to the carrier and how much to the airport."""
    t = Tables(spark, base_dir)
    flights = _flights(spark, base_dir, ["carrier_code", "origin_airport", *_MEASURES])
    return rotations.carrier_airport_effects(flights, t.carrier_ref, t.airport_ref)


# Star schema -----------------------------------------------------------------------------


def dim_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The carrier dimension."""
    return dims.dim_carrier(Tables(spark, base_dir).carrier_ref)


def dim_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport dimension."""
    return dims.dim_airport(Tables(spark, base_dir).airport_ref)


def assign_flight_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense flight ids 1..N for the clean flights."""
    return ids.assign_flight_ids(_flights(spark, base_dir, [])).select("record_id", "flight_id")


def check_column_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the not-null, width and time-range rules."""
    carrier, airport, _ = _dims(spark, base_dir)
    return checks.check_column_constraints(_flights(spark, base_dir), carrier, airport)


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null or repeated keys of the candidate fact and the dimensions."""
    carrier, airport, date = _dims(spark, base_dir)
    return checks.check_primary_keys(ids.assign_flight_ids(_flights(spark, base_dir, [])), carrier, airport, date)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight carrier, origin and date values without a dimension row."""
    carrier, airport, date = _dims(spark, base_dir)
    flights = _flights(spark, base_dir, ["carrier_code", "origin_airport", "flight_date"])
    return checks.check_foreign_keys(flights, carrier, airport, date)


def publish_fact_flights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The candidate fact, written and published only if every check passes; broken rules are stored beside it."""
    carrier, airport, date = _dims(spark, base_dir)
    root = out_dir or table_dir(spark, "fact_flights", base_dir)
    return warehouse.publish_fact_flights(_flights(spark, base_dir), carrier, airport, date, root).candidate


def repair_and_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all flights that are sound after repair; returns every record with what was repaired and what is broken."""
    t = Tables(spark, base_dir)
    root = out_dir or table_dir(spark, "repaired_flights", base_dir)
    result = repairs.repair_and_publish(t.departures, t.export_files, t.carrier_ref, t.airport_ref, root)
    return result.records.select("record_id", *repairs.REPAIRED_COLUMNS, "repaired", "broken")


def star_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact joined to its carrier, origin airport and date rows, registered as a view."""
    carrier, airport, date = _dims(spark, base_dir)
    shown = ["carrier_code", "flight_date", "origin_airport", "departure_delay_minutes", "is_cancelled"]
    fact = ids.assign_flight_ids(_flights(spark, base_dir, shown))
    return warehouse.star_view(fact, carrier, airport, date, view_name="flights_star")


def build_warehouse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The star schema rebuilt, validated and published as a whole; returns a per-table summary."""
    carrier, airport, date = _dims(spark, base_dir)
    root = out_dir or table_dir(spark, "warehouse", base_dir)
    return warehouse.build_warehouse(_flights(spark, base_dir), carrier, airport, date, root).summary


def warehouse_load_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole load, from load file over staging and checks to publishing, as its log."""
    carrier, airport, date = _dims(spark, base_dir)
    path = job_dir(spark, "load_file")
    load_files.export_load_csv(_flights(spark, base_dir), path)
    staged, count = load_files.load_staging(spark, path)
    root = out_dir or table_dir(spark, "warehouse", base_dir)
    return warehouse.build_warehouse(staged, carrier, airport, date, root, count).log


def write_clustered_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact written split by carrier and ordered for data skipping, as read back."""
    fact = warehouse.candidate_fact(_flights(spark, base_dir))
    root = out_dir or table_dir(spark, "fact_clustered", base_dir)
    return warehouse.write_clustered_fact(fact, root).select(*FACT_COLUMNS)


# Load files, samples and external tables ---------------------------------------------------


def export_load_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean flights written as a headerless positional CSV load file, as its lines."""
    path = out_dir or job_dir(spark, "load_file")
    load_files.export_load_csv(_flights(spark, base_dir), path)
    return load_files.read_load_lines(spark, path)


def load_staging(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The load file loaded back into typed staging columns; any bad value fails the load.

    The number of staged rows is logged and stored beside the load file, in a folder with ``-staged_rows`` after its name.
    """
    path = out_dir or job_dir(spark, "load_file")
    load_files.export_load_csv(_flights(spark, base_dir), path)
    staged, count = load_files.load_staging(spark, path)
    log.info("%d rows staged from %s", count, path)
    spark.createDataFrame([(count,)], "staged_rows bigint").write.parquet(f"{path.rstrip('/')}-staged_rows")
    return staged


def stratified_sample(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A reproducible sample of at most 250 flights per carrier, also written as CSV with a header."""
    drawn = sample.stratified_sample(_flights(spark, base_dir)).select("record_id", *CLEAN_COLUMNS)
    path = out_dir or job_dir(spark, "sample")
    load_files.write_sample_csv(drawn, path)
    return load_files.read_sample_csv(spark, path, drawn.schema)


def append_jdbc(spark: SparkSession, base_dir: str, url: str | None = None, table: str = "fact_flights") -> DataFrame:
    """Append the clean flights to ``table`` at ``url`` and return the table as read back.

    Without ``url`` the session setting ``spark.flightmart.jdbc.url`` is used;
    when that is unset too, an embedded in-memory Derby database, which only
    this Spark process can see.
    """
    url = url or spark.conf.get("spark.flightmart.jdbc.url", None) or "jdbc:derby:memory:flightmart;create=true"
    flights = _flights(spark, base_dir).select(*CLEAN_COLUMNS)
    sent = jdbc.append_jdbc(flights, url, table)
    return jdbc.read_jdbc(spark, url, table, "flight_number", jdbc.value_bounds(sent, "flight_number"))

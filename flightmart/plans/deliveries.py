"""Reports and tables over everything delivered: landed rows and raw export files together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import date_from_text, date_text
from flightmart.functions.numbers import whole_int_from_parts, whole_number_parts
from flightmart.functions.text import missing_to_null
from flightmart.operators.clean import DROP_IF_NULL, clean_with_source, only_kept
from flightmart.plans.ingest import INGEST_COLUMNS, ingest_exports
from flightmart.schemas import CALENDAR_END, CALENDAR_START
from flightmart.sources.exports import read_raw_exports
from flightmart.sources.published import PublishedTable

# Field text of a record that shows why it was dropped.
REJECTED_FIELDS = ["carrier_code", "date_text", "flight_number", "destination_airport"]


@dataclass
class Delivery:
    flights: DataFrame
    totals: DataFrame
    files_without_header: DataFrame


def load_all_exports(departures: DataFrame, export_lines: DataFrame, export_files: DataFrame, root: str) -> Delivery:
    """Every clean flight of both sources in one published table, with the totals of the load.

    Each flight keeps the file and line that it came from; only copies of one
    landed record count once.  A rerun publishes a new version in place of the
    old one.
    """
    spark = departures.sparkSession
    raw = ingest_exports(export_lines, export_files, f"{root.rstrip('/')}/text_files")
    landed = clean_with_source(departures, export_files).withColumnRenamed("source_file", "file_name")
    table = PublishedTable(spark, root)
    version = table.stage(landed.select(*INGEST_COLUMNS).unionByName(raw.flights))
    flights = spark.read.parquet(table.version_path(version))
    text_rows = raw.report.agg(F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("rows"))
    landed_rows = departures.select("record_id").distinct().agg(F.count(F.lit(1)).alias("rows"))
    clean = flights.agg(F.count(F.lit(1)).alias("clean_rows"))
    totals = text_rows.union(landed_rows).agg(F.sum("rows").alias("raw_rows")).crossJoin(clean)
    reports = f"{root.rstrip('/')}/reports/{version}"
    totals.withColumn("rows_dropped", F.col("raw_rows") - F.col("clean_rows")).write.parquet(reports)
    table.publish(version)
    return Delivery(flights, spark.read.parquet(reports), raw.files_without_header)


def rejected_records(departures: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Every record that cleaning drops, with the required columns it lacks and its own text.

    ``missing`` names them in a fixed order; a value that is there but can't be
    used, such as an impossible date, is named too and shows its text.
    """
    landed = departures.select("record_id", F.col("source_file").alias("file_name"), "line_no", *REJECTED_FIELDS)
    texts = [missing_to_null(F.col(c)).alias(c) for c in REJECTED_FIELDS]
    records = (
        landed.distinct()
        .select("file_name", "line_no", *texts)
        .unionByName(read_raw_exports(export_lines).select("file_name", "line_no", *REJECTED_FIELDS))
    )
    ok, head = whole_number_parts(F.col("flight_number"))
    parts = records.select("*", date_text(F.col("date_text")).alias("_date"), ok.alias("_ok"), head.alias("_head"))
    parsed = {
        "carrier_code": F.col("carrier_code"),
        "flight_date": date_from_text(F.col("_date")),
        "flight_number": whole_int_from_parts(F.col("_ok"), F.col("_head")),
        "destination_airport": F.col("destination_airport"),
    }
    missing = F.concat_ws(",", *[F.when(parsed[name].isNull(), name) for name in DROP_IF_NULL])
    named = parts.select("file_name", "line_no", missing.alias("missing"), *REJECTED_FIELDS)
    return only_kept(named, F.col("missing") != "")


def coverage_gaps(flights: DataFrame, carrier_ref: DataFrame) -> DataFrame:
    """Stretches of calendar days without a flight of a carrier from an airport.

    Flights shrink to one row per airport, carrier and day first, so that a
    pair's window never holds more than the calendar.
    """
    day = F.col("flight_date")
    first, last = (F.to_date(F.lit(d)) for d in (CALENDAR_START, CALENDAR_END))
    days = (
        flights.filter(day.between(first, last))
        .join(carrier_ref.select("carrier_code").distinct(), "carrier_code", "left_semi")
        .select("origin_airport", "carrier_code", "flight_date")
        .distinct()
    )
    pair = Window.partitionBy("origin_airport", "carrier_code").orderBy("flight_date")
    before = F.coalesce(F.lag(day).over(pair), F.date_sub(first, 1))
    # The last flight of a pair also opens the gap up to the end of the calendar.
    after = F.when(F.lead(day).over(pair).isNull(), _gap(day, F.date_add(last, 1)))
    return (
        days.select("origin_airport", "carrier_code", F.array(_gap(before, day), after).alias("gaps"))
        .select("origin_airport", "carrier_code", F.inline(F.filter("gaps", lambda g: g["missing_days"] > 0)))
    )


def _gap(before: Column, after: Column) -> Column:
    """The days between two days with flights."""
    return F.struct(
        F.date_add(before, 1).alias("first_day"),
        F.date_sub(after, 1).alias("last_day"),
        (F.datediff(after, before) - 1).alias("missing_days"),
    )


def delivered_flights(departures: DataFrame, typed_exports: DataFrame, export_files: DataFrame) -> DataFrame:
    """Origin, carrier and date of every clean flight of both sources."""
    columns = ["origin_airport", "carrier_code", "flight_date"]
    landed = clean_with_source(departures, export_files, columns).select(*columns)
    return landed.unionByName(only_kept(typed_exports, F.col("kept")).select(*columns))



"""Ingestion of raw export text files into the clean flights table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.clean import keep_row, typed_flights
from flightmart.schemas import CLEAN_COLUMNS
from flightmart.sources.exports import file_headers, files_without_header, read_raw_exports
from flightmart.sources.manifest import attach_origin
from flightmart.sources.published import PublishedTable

INGEST_COLUMNS = ["file_name", "line_no", *CLEAN_COLUMNS]
REPORT_SCHEMA = (
    "file string, origin string, has_header boolean, raw_rows bigint, date_parse_failures bigint, "
    "rows_dropped bigint, clean_rows bigint, cancellations bigint"
)
# Names of files without a header that are logged; the report lists all of them.
LOGGED_FILES = 100

log = logging.getLogger(__name__)


def typed_exports(export_lines: DataFrame, export_files: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every record of every export file, typed as a landed row is, with ``date_failed`` and ``kept``."""
    records = attach_origin(read_raw_exports(export_lines, headers), export_files, "file_name")
    return typed_flights(records, ["file_name", "line_no"]).withColumn("kept", keep_row())


def export_report(typed: DataFrame, export_lines: DataFrame, export_files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: whether it has a header, and its raw, unparsed, dropped, clean and cancelled records."""
    kept = F.col("kept")
    counts = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("date_failed")).alias("date_parse_failures"),
        F.count_if(~kept).alias("rows_dropped"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(kept & (F.col("is_cancelled") == 1)).alias("cancellations"),
    )
    files = attach_origin(export_lines.select("file_name").distinct(), export_files, "file_name")
    known = headers.select(F.col("header_file").alias("file_name"), F.lit(True).alias("found"))
    every = files.join(known, "file_name", "left").join(counts, "file_name", "left")
    return every.select(
        F.col("file_name").alias("file"),
        F.col("origin_airport").alias("origin"),
        F.coalesce("found", F.lit(False)).alias("has_header"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]],
    )


@dataclass
class IngestResult:
    version: str
    flights: DataFrame
    report: DataFrame
    files_without_header: DataFrame


def ingest_exports(export_lines: DataFrame, export_files: DataFrame, root: str) -> IngestResult:
    """Clean all export files into one flights table under ``root`` and report per file.

    The lines are searched for headers once.  The typed records are written
    once, those that cleaning keeps apart from those that it drops; the clean
    table and the report, stored under ``reports`` in ``root``, read that write.
    """
    spark = export_lines.sparkSession
    table = PublishedTable(spark, root)
    headers = file_headers(export_lines)

    def split_by_kept(typed: DataFrame, path: str) -> None:
        typed.write.partitionBy("kept").parquet(path)

    typed = typed_exports(export_lines, export_files, headers)
    version = table.stage(typed, split_by_kept)
    written = spark.read.schema(typed.schema).parquet(table.version_path(version))
    reports = f"{root.rstrip('/')}/reports/{version}"
    export_report(written, export_lines, export_files, headers).write.parquet(reports)
    missing = files_without_header(export_lines, headers)
    for row in missing.limit(LOGGED_FILES).collect():
        log.warning("no header line in export file %s", row.file_name)
    table.publish(version)
    flights = written.filter(F.col("kept")).select(*INGEST_COLUMNS)
    return IngestResult(version, flights, spark.read.schema(REPORT_SCHEMA).parquet(reports), missing)

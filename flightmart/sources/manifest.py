"""The export-file manifest: which files exist, where they come from, what they claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.util import broadcast_if_small


def origin_from_file_name(file_name: Column) -> Column:
    """Origin airport encoded in an export file name ``{origin}_{carrier}_{yyyymm}_{batch}.csv``."""
    return F.upper(F.substring_index(file_name, "_", 1))


def file_origins(export_files: DataFrame) -> DataFrame:
    """``file_name``, ``manifest_origin``: the upper-cased origin the manifest records per file."""
    return export_files.select(
        F.col("file_name").alias("_manifest_file"),
        F.upper("origin_airport").alias("_manifest_origin"),
    )


def attach_origin(df: DataFrame, export_files: DataFrame, file_col: str) -> DataFrame:
    """Add ``origin_airport``: the manifest origin of the row's file, else the file-name prefix."""
    origins = broadcast_if_small(file_origins(export_files))
    joined = df.join(origins, F.col(file_col) == F.col("_manifest_file"), "left")
    origin = F.coalesce(F.col("_manifest_origin"), origin_from_file_name(F.col(file_col)))
    return joined.withColumn("origin_airport", origin).drop("_manifest_file", "_manifest_origin")


def source_manifest(
    export_files: DataFrame, departures: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Every file named by the manifest or the data, with origin, listed and present flags."""
    seen = (
        departures.select(F.col("source_file").alias("file_name"))
        .unionByName(export_lines.select("file_name"))
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    listed = export_files.select(
        "file_name", F.upper("origin_airport").alias("_manifest_origin"), F.lit(True).alias("_listed")
    )
    both = listed.join(seen, "file_name", "full_outer")
    return both.select(
        "file_name",
        F.coalesce("_manifest_origin", origin_from_file_name(F.col("file_name"))).alias(
            "origin_airport"
        ),
        F.coalesce("_listed", F.lit(False)).alias("listed"),
        F.coalesce("_present", F.lit(False)).alias("present"),
    )

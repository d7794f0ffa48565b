"""Positional CSV load files: writing the staging file and loading it back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA

# Writer options of the load file: no header, LF line ends, ISO dates, null as an
# empty field, values kept with their spaces, quotes doubled inside quoted fields.
LOAD_FILE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_load_csv(flights: DataFrame, path: str) -> None:
    """Write the 19 clean columns, in staging order, as a folder of headerless CSV files."""
    flights.select(*CLEAN_COLUMNS).write.mode("errorifexists").options(**LOAD_FILE_OPTIONS).csv(path)


def read_load_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written load files as text, one ``line`` per record, without line ends."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def load_staging(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Load a load-file folder by position into the typed staging columns.

    Any value that does not convert fails the whole load (``FAILFAST``); no
    row is dropped.  Returns the staged rows and their count.
    """
    staged = (
        spark.read.schema(CLEAN_SCHEMA)
        .options(**LOAD_FILE_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
    # Counting every column forces each value through the typed parser; a bare
    # count() would let column pruning skip the values and miss bad ones.
    counted = staged.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in CLEAN_COLUMNS])
    return staged, counted.first()["rows"]


def write_sample_csv(sample: DataFrame, path: str) -> None:
    """Write a sample as CSV with a header row."""
    opts = {**LOAD_FILE_OPTIONS, "header": "true"}
    sample.write.mode("errorifexists").options(**opts).csv(path)


def read_sample_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written sample, typed by ``schema``."""
    return spark.read.schema(schema).options(**{**LOAD_FILE_OPTIONS, "header": "true"}).csv(path)

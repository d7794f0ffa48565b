"""What was known about each flight when, across repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.schemas import CLEAN_COLUMNS

FLIGHT_KEY = ["carrier_code", "flight_date", "flight_number", "origin_airport"]


def flight_revisions(flights: DataFrame) -> DataFrame:
    """Versions of every flight with the time they were valid and the fields that each changed.

    ``flights`` has ``record_id``, ``landed_at`` and the clean columns.  Rows of one flight follow each
    other by landing time; one that repeats the row before it adds nothing.
    """
    exports = Window.partitionBy(*FLIGHT_KEY).orderBy("landed_at", "record_id")
    versions = Window.partitionBy(*FLIGHT_KEY).orderBy("valid_from", "record_id")
    values = [c for c in CLEAN_COLUMNS if c not in FLIGHT_KEY]
    before = flights.withColumn("before", F.lag(F.struct(*values)).over(exports))
    changes = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]
    changed = before.withColumn("changed", F.when(F.col("before").isNotNull(), F.concat_ws(",", *changes)))
    kept = changed.where(F.col("changed").isNull() | (F.col("changed") != ""))
    return kept.select(*FLIGHT_KEY, "record_id", F.col("landed_at").alias("valid_from"), "changed").select(
        *FLIGHT_KEY,
        F.row_number().over(versions).alias("version"),
        "record_id",
        "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"),
        "changed",
    )

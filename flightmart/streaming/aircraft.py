"""Where each aircraft's day stands, kept current while departure rows stream in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.measures import operated
from flightmart.operators.clean import keep_row, typed_flights, with_scheduled_minute
from flightmart.plans.rotations import LEG_COLUMNS, aircraft_days
from flightmart.schemas import RAW_FIELDS
from flightmart.sources.manifest import attach_origin
from flightmart.streaming.ingest import complete_batches, landed_stream, run_stream

DAY_KEYS = ["tail_number", "flight_date"]


def flights_of_days(landed: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per aircraft and day, the set of its operated flights seen so far.

    A record that arrives again is equal to the one before, so the set holds it once.  The state is
    kept without an end, since a row may arrive for any old date.
    """
    raw = attach_origin(landed.select("record_id", "source_file", *RAW_FIELDS), export_files, "source_file")
    flights = with_scheduled_minute(typed_flights(raw, ["record_id"], time_rule=None).filter(keep_row()))
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("tail_number", "scheduled_minute")])
    values = [c for c in LEG_COLUMNS if c not in DAY_KEYS]
    legs = F.collect_set(F.struct("record_id", *values)).alias("legs")
    return flights.filter(operated() & known).groupBy(*DAY_KEYS).agg(legs)


def stream_aircraft_days(
    spark: SparkSession,
    landing_dir: str,
    export_files: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``aircraft_days`` current in ``table_dir`` as landed rows stream in.

    Each batch works out the days that it changed from all their flights, and writes those days alone
    to a folder named by its batch id.  A batch replayed after a restart rewrites its own folder.
    """
    days = flights_of_days(landed_stream(spark, landing_dir, files_per_batch), export_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = aircraft_days(batch.select(*DAY_KEYS, F.inline("legs")))
        changed.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return run_stream(writer, available_now)


def read_aircraft_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: of each aircraft's day, the row that the latest complete batch wrote."""
    root = table_dir.rstrip("/")
    batches = complete_batches(spark, root)
    if not batches:
        raise FileNotFoundError(f"no complete batch under {table_dir}")
    rows = spark.read.option("basePath", root).parquet(*[f"{root}/batch_id={i}" for i in batches])
    values = [c for c in rows.columns if c not in (*DAY_KEYS, "batch_id")]
    newest = rows.groupBy(*DAY_KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*DAY_KEYS, "newest.*")

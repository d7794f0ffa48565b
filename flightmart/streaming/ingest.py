"""Continuous cleaning of landed departure rows with Structured Streaming.

Landed rows arrive as Parquet files in a landing folder.  Both jobs keep
their progress and state in a checkpoint folder, so a restart after a stop
resumes where the last committed batch ended, without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.measures import on_time, operated
from flightmart.operators.clean import keep_row, typed_flights
from flightmart.schemas import CLEAN_COLUMNS, DEPARTURES_SCHEMA, RAW_FIELDS
from flightmart.sources.manifest import attach_origin

DAILY_KEYS = ["carrier_code", "flight_date"]

# Keeps the state of long runs on disk, not in the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed departure rows as a stream over the Parquet files of ``landing_dir``."""
    reader = spark.readStream.schema(DEPARTURES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def clean_stream(landed: DataFrame, export_files: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Clean a stream of landed rows exactly as the batch cleaning does, one row per ``record_id``.

    Re-landed copies are removed with streaming state keyed by ``record_id``.
    By default the state keeps every id, which is exact however late a copy
    arrives.  When copies are known to land within ``dedupe_horizon`` (for
    example ``"7 days"``) of each other, the state is bounded by a
    ``landed_at`` watermark instead.
    """
    raw = landed.select("record_id", "source_file", "landed_at", *RAW_FIELDS)
    typed = typed_flights(attach_origin(raw, export_files, "source_file"), ["record_id", "landed_at"])
    kept = typed.filter(keep_row())
    if dedupe_horizon:
        deduped = kept.withWatermark("landed_at", dedupe_horizon).dropDuplicatesWithinWatermark(["record_id"])
    else:
        deduped = kept.dropDuplicates(["record_id"])
    return deduped.select("record_id", *CLEAN_COLUMNS)


def run_stream(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    """Start the query; the session's setting for the state store holds for it alone."""
    conf = SparkSession.active().conf
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, STATE_STORE)
    try:
        return _start(writer, available_now, path)
    finally:
        conf.set(setting, before)


def _start(writer, available_now: bool, path: str | None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_departures(
    spark: SparkSession,
    landing_dir: str,
    export_files: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    dedupe_horizon: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the clean flights table in ``table_dir`` from the landing folder.

    The Parquet file sink commits each batch exactly once through its log, so
    readers of ``table_dir`` never see a partial or repeated batch.  With
    ``available_now`` the call processes everything landed so far and returns.
    """
    cleaned = clean_stream(landed_stream(spark, landing_dir, files_per_batch), export_files, dedupe_horizon)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return run_stream(writer, available_now, table_dir)


def daily_counts(cleaned: DataFrame) -> DataFrame:
    """Per carrier and flight date: flights, cancelled, operated, on time and summed operated delay."""
    delay = F.col("departure_delay_minutes")
    return cleaned.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled"),
        F.count_if(operated()).alias("operated"),
        F.count_if(on_time()).alias("on_time"),
        F.sum(F.when(operated(), delay)).cast("bigint").alias("delay_sum"),
    )


def complete_batches(spark: SparkSession, snapshots_dir: str) -> list[int]:
    """Ids of the batches whose folder under ``snapshots_dir`` is complete (has a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshots_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _remove_snapshot(spark: SparkSession, snapshots_dir: str, batch_id: int) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{snapshots_dir}/batch_id={batch_id}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stream_daily_kpis(
    spark: SparkSession,
    landing_dir: str,
    export_files: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily per-carrier counts current as landed rows stream in.

    No watermark is set on the flight date, so a late row for an old date
    still updates its day.  The state holds one row per carrier and day, and
    so does the table: each batch merges the days it changed into the
    previous snapshot and writes a new snapshot folder named by its batch id.
    A batch replayed after a restart rewrites its own folder with the same
    content; ``read_daily_kpis`` reads the newest complete snapshot.  Of the
    snapshots that this run wrote, the last two stay.
    """
    cleaned = clean_stream(landed_stream(spark, landing_dir, files_per_batch), export_files)
    daily = daily_counts(cleaned)
    snapshots = f"{table_dir.rstrip('/')}/snapshots"

    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The changed days are read twice below; keep them (one row per carrier and day) so the
        # stateful aggregation runs once per batch.
        changed = batch.persist()
        earlier = [i for i in complete_batches(session, snapshots) if i < batch_id]
        merged = changed
        if earlier:
            previous = session.read.parquet(f"{snapshots}/batch_id={earlier[-1]}")
            kept = previous.join(changed.select(*DAILY_KEYS), DAILY_KEYS, "left_anti")
            merged = kept.unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")
        changed.unpersist()
        written.append(batch_id)
        while len(written) > 2:
            _remove_snapshot(session, snapshots, written.pop(0))

    writer = daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return run_stream(writer, available_now)


def read_daily_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily table: the newest complete snapshot."""
    snapshots = f"{table_dir.rstrip('/')}/snapshots"
    ids = complete_batches(spark, snapshots)
    if not ids:
        raise FileNotFoundError(f"no daily snapshot under {table_dir}")
    values = ["flights", "cancelled", "operated", "on_time", "delay_sum"]
    table = spark.read.parquet(f"{snapshots}/batch_id={ids[-1]}")
    return table.select(*DAILY_KEYS, *[F.col(v).cast("bigint").alias(v) for v in values])

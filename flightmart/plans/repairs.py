"""Publishing flights with repaired fields, while records that stay unsound wait in quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.text import missing_to_null, strip_ws
from flightmart.operators.checks import WIDTH_RULES
from flightmart.operators.clean import typed_records
from flightmart.operators.util import broadcast_if_small
from flightmart.plans.warehouse import candidate_fact
from flightmart.schemas import CALENDAR_END, CALENDAR_START, CLEAN_COLUMNS, FACT_REQUIRED
from flightmart.sources.published import PublishedTable

REPAIRED_COLUMNS = ["carrier_code", "tail_number", "destination_airport"]
MAX_TAIL_CHARACTERS = next(size for table, c, _, size in WIDTH_RULES if (table, c) == ("fact", "tail_number"))


def _names_where(tests: dict[str, Column]) -> Column:
    """Names of the tests that hold, in order and joined with commas; null if none does."""
    names = F.concat_ws(",", *[F.when(test, name) for name, test in tests.items()])
    return F.when(names != "", names)


def repaired_records(
    departures: DataFrame, export_files: DataFrame, carrier_ref: DataFrame, airport_ref: DataFrame
) -> DataFrame:
    """Every landed record cleaned and repaired, with ``repaired`` and ``broken``.

    Carrier and destination codes lose white space around them and are upper-cased.  A carrier that is
    missing or unknown is taken from the file: from the manifest, or from the name of an unlisted file.
    Tail numbers too long to be one become null.  ``repaired`` names the columns that changed, ``broken``
    those that still break a rule of the published fact.
    """
    typed = typed_records(departures, export_files, ["record_id", "source_file"], CLEAN_COLUMNS)
    original = {c: F.col(c).alias(f"original_{c}") for c in REPAIRED_COLUMNS}
    code = {c: F.upper(missing_to_null(strip_ws(F.col(c)))) for c in ("carrier_code", "destination_airport")}
    tail = F.when(F.length("tail_number") <= MAX_TAIL_CHARACTERS, F.col("tail_number"))
    rows = typed.select("*", *original.values()).withColumns(code | {"tail_number": tail})

    carriers = broadcast_if_small(carrier_ref.select(F.col("carrier_code").alias("known_carrier")).distinct())
    airports = broadcast_if_small(airport_ref.select(F.col("airport_code").alias("known_origin")).distinct())
    files = broadcast_if_small(export_files.select("file_name", F.col("carrier_code").alias("file_carrier")))
    named = F.upper(missing_to_null(F.split_part("source_file", F.lit("_"), F.lit(2))))
    rows = (
        rows.join(carriers, F.col("carrier_code") == F.col("known_carrier"), "left")
        .join(files, F.col("source_file") == F.col("file_name"), "left")
        .withColumn("carrier_code", F.coalesce("known_carrier", "file_carrier", named))
        .drop("known_carrier")
        .join(carriers, F.col("carrier_code") == F.col("known_carrier"), "left")
        .join(airports, F.col("origin_airport") == F.col("known_origin"), "left")
    )
    broken = {c: F.col(c).isNull() for c in FACT_REQUIRED}
    for table, column, kind, size in WIDTH_RULES:
        if table == "fact":
            length = F.length(column)
            wrong = F.coalesce(length != size if kind == "exact" else length > size, F.lit(False))
            broken[column] = broken.get(column, F.lit(False)) | wrong
    broken["carrier_code"] |= F.col("known_carrier").isNull()
    broken["origin_airport"] |= F.col("known_origin").isNull()
    broken["flight_date"] |= ~F.col("flight_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    return rows.select(
        "record_id",
        *CLEAN_COLUMNS,
        _names_where({c: ~F.col(c).eqNullSafe(F.col(f"original_{c}")) for c in REPAIRED_COLUMNS}).alias("repaired"),
        _names_where({c: broken[c] for c in CLEAN_COLUMNS if c in broken}).alias("broken"),
    )


@dataclass
class RepairResult:
    version: str
    records: DataFrame
    published: DataFrame
    quarantined: DataFrame


def repair_and_publish(
    departures: DataFrame, export_files: DataFrame, carrier_ref: DataFrame, airport_ref: DataFrame, root: str
) -> RepairResult:
    """Publish every flight that keeps the rules after repair and quarantine the other records.

    The records are written once under ``records`` in ``root``, the sound ones apart from the others,
    which are the quarantine table.  The fact is numbered from that write.  One marker then shows readers
    the new fact; until then they see the one before.
    """
    spark = departures.sparkSession
    table = PublishedTable(spark, root)
    version = table.new_version()
    rows = repaired_records(departures, export_files, carrier_ref, airport_ref)
    rows = rows.withColumn("sound", F.col("broken").isNull())
    path = records_path(root, version)
    rows.write.partitionBy("sound").parquet(path)
    records = spark.read.schema(rows.schema).parquet(path)
    fact = candidate_fact(records.filter("sound").select("record_id", *CLEAN_COLUMNS))
    fact.write.parquet(table.version_path(version))
    table.publish(version)
    return RepairResult(
        version,
        records.drop("sound"),
        spark.read.schema(fact.schema).parquet(table.version_path(version)),
        records.filter("not sound").drop("sound"),
    )


def records_path(root: str, version: str) -> str:
    """Where the repaired records behind a version of the fact are stored."""
    return f"{root.rstrip('/')}/records/{version}"

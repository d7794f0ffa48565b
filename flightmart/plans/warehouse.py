"""Star-schema build: the flight fact, its checks, publishing and the joined view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.times import clock_hour
from flightmart.operators.checks import check_column_constraints, check_foreign_keys, check_primary_keys
from flightmart.operators.ids import assign_flight_ids
from flightmart.operators.util import broadcast_if_small
from flightmart.schemas import FACT_COLUMNS
from flightmart.sources.load_files import load_staging
from flightmart.sources.published import PublishedTable


# Key of each table, and the fact column behind each foreign key.
PRIMARY_KEYS = {
    "fact": "flight_id",
    "dim_carrier": "carrier_code",
    "dim_airport": "airport_code",
    "dim_date": "date_key",
}
FOREIGN_KEYS = {"carrier": "carrier_code", "origin": "origin_airport", "date": "flight_date"}

# Rows that one task of the clustered layout sorts and writes: a few hundred megabytes of memory.
CLUSTER_ROWS = 1_000_000


def candidate_fact(flights: DataFrame) -> DataFrame:
    """Clean flights with a dense ``flight_id`` and the derived ``departure_hour`` and ``flight_month``."""
    with_ids = assign_flight_ids(flights)
    return with_ids.select(
        *[c for c in FACT_COLUMNS if c not in ("departure_hour", "flight_month")],
        clock_hour(F.col("scheduled_departure_time")).alias("departure_hour"),
        F.month("flight_date").alias("flight_month"),
    )


@dataclass
class Validation:
    """Violations found by the three pre-publishing checks."""

    column_constraints: DataFrame
    primary_keys: DataFrame
    foreign_keys: DataFrame

    def problems(self) -> dict[str, int]:
        """Number of failing rules, bad keys and orphan values (each 0 when sound)."""
        return {
            "column_constraints": self.column_constraints.filter(F.col("violations") > 0).count(),
            "primary_keys": self.primary_keys.count(),
            "foreign_keys": self.foreign_keys.count(),
        }

    def ok(self) -> bool:
        return not any(self.problems().values())

    def broken_rules(self) -> DataFrame:
        """``entry``, ``rows``: each broken rule as ``TABLE.COLUMN.RULE`` and how many rows break it."""
        columns = self.column_constraints.filter(F.col("violations") > 0)
        keys = F.create_map(*[F.lit(x) for pair in PRIMARY_KEYS.items() for x in pair])[F.col("table_name")]
        links = F.create_map(*[F.lit(x) for pair in FOREIGN_KEYS.items() for x in pair])[F.col("fk")]
        return (
            columns.select(
                F.concat_ws(".", "table_name", "column_name", "rule").alias("entry"), F.col("violations").alias("rows")
            )
            .unionByName(
                self.primary_keys.groupBy(F.concat_ws(".", "table_name", keys, F.lit("primary_key")).alias("entry"))
                .agg(F.sum("occurrences").alias("rows"))
            )
            .unionByName(
                self.foreign_keys.groupBy(F.concat_ws(".", F.lit("fact"), links, F.lit("foreign_key")).alias("entry"))
                .agg(F.sum("flights").alias("rows"))
            )
        )


def validate(fact: DataFrame, dim_carrier: DataFrame, dim_airport: DataFrame, dim_date: DataFrame) -> Validation:
    return Validation(
        check_column_constraints(fact, dim_carrier, dim_airport),
        check_primary_keys(fact, dim_carrier, dim_airport, dim_date),
        check_foreign_keys(fact, dim_carrier, dim_airport, dim_date),
    )


@dataclass
class PublishResult:
    version: str
    published: bool
    candidate: DataFrame
    violations: DataFrame


def publish_fact_flights(
    flights: DataFrame,
    dim_carrier: DataFrame,
    dim_airport: DataFrame,
    dim_date: DataFrame,
    root: str,
    writer=None,
) -> PublishResult:
    """Write the candidate fact, check it, and publish it only if every check passes.

    The candidate is written once as an unpublished version; the checks read
    those stored files (the write also cuts the lineage, so a lost executor
    never re-runs the de-duplication and numbering).  Every broken rule is
    stored under ``violations`` in ``root``, named after the version.  A failed
    check leaves the published table as it was.
    """
    spark = flights.sparkSession
    table = PublishedTable(spark, root)
    # Rows reloaded from a load file carry no landing id.
    if "record_id" not in flights.columns:
        flights = flights.withColumn("record_id", F.lit(None).cast("bigint"))
    version = table.stage(candidate_fact(flights), writer)
    stored = spark.read.parquet(table.version_path(version)).select(*FACT_COLUMNS)
    checked = validate(stored, dim_carrier, dim_airport, dim_date)
    # Of the dimensions only the keys matter here: their other columns are not published with the fact.
    checked.column_constraints = checked.column_constraints.filter(F.col("table_name") == "fact")
    checked.broken_rules().write.parquet(violations_path(root, version))
    violations = spark.read.schema("entry string, rows bigint").parquet(violations_path(root, version))
    published = violations.isEmpty()
    if published:
        table.publish(version)
    return PublishResult(version, published, stored, violations)


def violations_path(root: str, version: str) -> str:
    """Where the broken rules of a candidate are stored."""
    return f"{root.rstrip('/')}/violations/{version}"


def newest_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published fact with ``version``, the name of the load it came from; refused loads never show."""
    table = PublishedTable(spark, root)
    version = table.current_version()
    if version is None:
        raise FileNotFoundError(f"no published fact under {root}")
    rows = spark.read.parquet(table.version_path(version))
    return rows.select(F.lit(version).alias("version"), *FACT_COLUMNS)


def reload_fact(
    spark: SparkSession,
    load_dir: str,
    dim_carrier: DataFrame,
    dim_airport: DataFrame,
    dim_date: DataFrame,
    root: str,
) -> PublishResult:
    """Full refresh of the fact from a positional load file: load, number, check, publish.

    The load fails on any unconvertible value before anything is written; a
    failed check leaves the published fact as it was, so reruns are safe.
    """
    staged, _ = load_staging(spark, load_dir)
    return publish_fact_flights(staged, dim_carrier, dim_airport, dim_date, root)


def star_view(
    fact: DataFrame, dim_carrier: DataFrame, dim_airport: DataFrame, dim_date: DataFrame, view_name: str | None = None
) -> DataFrame:
    """The fact joined to its carrier, origin airport and date rows, as dashboards read it.

    Facts lacking any match drop out; a carrier code listed twice yields two
    rows.  The dimensions are broadcast after a size check, so the fact is
    never shuffled.  With ``view_name`` the result is registered as a view.
    """
    carriers = broadcast_if_small(dim_carrier.select("carrier_code", "carrier_name", "carrier_type"))
    airports = broadcast_if_small(
        dim_airport.select(F.col("airport_code").alias("origin_airport"), "airport_name")
    )
    dates = broadcast_if_small(
        dim_date.select(F.col("date_key").alias("flight_date"), "year_num", "month_num", "season")
    )
    out = (
        fact.select(
            "record_id", "flight_id", "carrier_code", "flight_date", "origin_airport",
            "departure_delay_minutes", "is_cancelled",
        )
        .join(carriers, "carrier_code", "inner")
        .join(airports, "origin_airport", "inner")
        .join(dates, "flight_date", "inner")
        .select(
            "record_id", "flight_id", "carrier_code", "flight_date", "origin_airport",
            "departure_delay_minutes", "is_cancelled", "carrier_name", "carrier_type",
            "airport_name", "year_num", "month_num", "season",
        )
    )
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


# Columns besides the carrier by which filters skip files, as numbers in the order of their values.
CLUSTER_COLUMNS = {
    "flight_date": "unix_date(flight_date)",
    "destination_airport": "cast(conv(rpad(hex(left(destination_airport, 4)), 8, '0'), 16, 10) as bigint)",
    "departure_delay_minutes": "departure_delay_minutes",
}
# Each column is cut into 2 ** 4 ranges of about equally many rows.
CLUSTER_BITS = 4


def curve_place(df: DataFrame) -> Column:
    """Place of each row on a Z-order curve through date, destination and delay.

    The bits of the three ranks take turns, the most significant first, so rows near each other on the
    curve are near in every column.  Ranks come from approximate quantiles: a busy destination or a common
    delay takes as much of the curve as it has rows.  Nulls come first.
    """
    ranges = 1 << CLUSTER_BITS
    numbers = df.select(*[F.expr(number).alias(name) for name, number in CLUSTER_COLUMNS.items()])
    borders = numbers.approxQuantile(list(CLUSTER_COLUMNS), [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    place = F.lit(0)
    for turn, (number, cuts) in enumerate(zip(CLUSTER_COLUMNS.values(), borders)):
        rank = F.coalesce(sum(((F.expr(number) > cut).cast("int") for cut in cuts), F.lit(0)), F.lit(0))
        for bit in range(CLUSTER_BITS):
            moved = bit * len(CLUSTER_COLUMNS) + len(CLUSTER_COLUMNS) - 1 - turn
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), moved)
    return place


def clustered_writer(partitions: int | None = None, bloom_columns: tuple[str, ...] = ("destination_airport",)):
    """A fact writer that splits files by carrier and lays rows out for data skipping.

    Within a carrier, rows follow a curve through date, destination and delay (``curve_place``), so
    that each file covers a narrow range of all three and a filter on any one of them skips files and
    blocks by Parquet's min/max statistics.  Rows are range-partitioned in that order, down to the landing
    id: neither a carrier with a third of all flights nor a single busy day lands in one task.
    Destinations also get a bloom filter.  The number of tasks follows the number of rows unless
    ``partitions`` gives it.
    """

    def write(df: DataFrame, path: str) -> None:
        n = partitions or max(1, -(-df.count() // CLUSTER_ROWS))
        order = ["carrier_code", "_place", *CLUSTER_COLUMNS, "record_id"]
        placed = df.withColumn("_place", curve_place(df))
        laid_out = placed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_place")
        writer = laid_out.write.mode("errorifexists")
        for c in bloom_columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        writer.partitionBy("carrier_code").parquet(path)

    return write


def write_clustered_fact(fact: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write ``fact`` split by carrier and ordered for skipping; return the rows read back."""
    spark = fact.sparkSession
    table = PublishedTable(spark, root)
    version = table.stage(fact, clustered_writer(partitions))
    table.publish(version)
    return spark.read.schema(fact.schema).parquet(table.version_path(version)).select(*fact.columns)


@dataclass
class WarehouseBuild:
    version: str
    published: bool
    summary: DataFrame
    log: DataFrame


def build_warehouse(
    flights: DataFrame,
    dim_carrier: DataFrame,
    dim_airport: DataFrame,
    dim_date: DataFrame,
    root: str,
    staged: int | None = None,
) -> WarehouseBuild:
    """Recreate and fill the star schema, dimensions first, then validate and publish it.

    The four tables are folders of one new version.  Only when every check
    passes does one marker publish them together, so readers never see a
    half-built warehouse.  The log is stored with the version: the ``staged``
    rows, where given, each broken rule with its rows, and the fact rows
    ``published`` (0 when refused).
    """
    spark: SparkSession = flights.sparkSession
    if "record_id" not in flights.columns:
        flights = flights.withColumn("record_id", F.lit(None).cast("bigint"))
    table = PublishedTable(spark, root)
    version = table.new_version()
    tables = {
        "dim_carrier": dim_carrier,
        "dim_airport": dim_airport,
        "dim_date": dim_date,
        "fact_flights": candidate_fact(flights),
    }
    rows = {}
    for name, df in tables.items():
        df.write.parquet(f"{table.version_path(version)}/{name}")
        tables[name] = warehouse_table(spark, root, name, version)
        rows[name] = tables[name].count()
    checked = validate(tables["fact_flights"], tables["dim_carrier"], tables["dim_airport"], tables["dim_date"])
    broken = checked.broken_rules().collect()  # one row a rule
    published = not broken
    entries = [("staged", staged)] if staged is not None else []
    entries += [*map(tuple, broken), ("published", rows["fact_flights"] if published else 0)]
    log = spark.createDataFrame(entries, "entry string, rows bigint")
    log.coalesce(1).write.parquet(f"{table.version_path(version)}/load_log")
    if published:
        table.publish(version)
    summary = spark.createDataFrame(
        [(name, count, version, published) for name, count in rows.items()],
        "table_name string, row_count bigint, version string, published boolean",
    )
    return WarehouseBuild(version, published, summary, log)


def warehouse_table(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """A table of the published warehouse, or of the ``version`` given."""
    table = PublishedTable(spark, root)
    version = version or table.current_version()
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return spark.read.parquet(f"{table.version_path(version)}/{name}")

"""The six headline reports on the published flights, next to the load before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans import kpis
from flightmart.sources.published import PublishedTable


def _long(report: str, rows: DataFrame, item: Column, groups: tuple[str, ...] = ()) -> DataFrame:
    """``report``, ``item``, ``measure``, ``value``: one row for each measure of each group."""
    measures = [c for c in rows.columns if c not in groups]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return rows.select(F.lit(report).alias("report"), item.alias("item"), F.inline(values))


def headline_reports(flights: DataFrame, dim_carrier: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Headline, carrier, season, month, hour and delay-cause reports in one long table."""
    every = F.lit("all")
    carrier = F.concat_ws("/", "carrier_name", "carrier_type")
    parts = [
        _long("headline_kpis", kpis.headline_kpis(flights), every),
        _long(
            "carrier_comparison", kpis.carrier_comparison(flights, dim_carrier), carrier, ("carrier_name", "carrier_type")
        ),
        _long("seasonal_pattern", kpis.seasonal_pattern(flights, dim_date), F.col("season"), ("season",)),
        _long("monthly_trend", kpis.monthly_trend(flights, dim_date), F.col("month_name"), ("month_num", "month_name")),
        _long("hourly_pattern", kpis.hourly_pattern(flights), F.col("departure_hour").cast("string"), ("departure_hour",)),
        _long("delay_causes", kpis.delay_causes(flights), every),
    ]
    return reduce(DataFrame.unionByName, parts)


def published_report(spark: SparkSession, root: str, dim_carrier: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``headline_reports`` on the newest published fact under ``root``, with the load before and the change.

    Reads published versions only, so refused and unfinished loads never show.  With one load, what
    was before is null.
    """
    table = PublishedTable(spark, root)
    versions = table.published_versions()
    if not versions:
        raise FileNotFoundError(f"no published fact under {root}")
    newest, *before = [
        headline_reports(spark.read.parquet(table.version_path(v)), dim_carrier, dim_date) for v in versions[:-3:-1]
    ]
    keys = ["report", "item", "measure"]
    previous = (before[0] if before else newest.limit(0)).withColumnRenamed("value", "previous")
    both = newest.join(previous, keys, "full")
    return both.select(*keys, "value", "previous", (F.col("value") - F.col("previous")).alias("change"))

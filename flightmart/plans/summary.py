"""A stored summary that answers the headline measures for any slice without reading flights.

It holds one row for each carrier, airport, year and quarter with parts that add up: sums and counts,
a sketch of the tail numbers and a sketch of the delays.  A new load is summarized on its own and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import kpi_columns, kpi_parts, operated
from flightmart.operators.util import broadcast_if_small
from flightmart.plans.kpis import merged_parts
from flightmart.sources.published import PublishedTable

SLICE_KEYS = ["carrier_code", "origin_airport", "year_num", "quarter_num"]

# Standard error of distinct tails: 1.04 / sqrt(2 ** 13), about 1.2 %.
TAILS_LOG_SIZE = 13
# Values that a delay sketch keeps; its rank error is about 0.4 %, and none up to that many delays.
DELAY_SKETCH_SIZE = 800


def summarize(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row for each carrier, airport, year and quarter of ``flights``; dates outside the calendar drop out."""
    quarters = broadcast_if_small(dim_date.select("date_key", "year_num", "quarter_num"))
    dated = flights.join(quarters, F.col("flight_date") == F.col("date_key"))
    delay = F.when(operated(), F.col("departure_delay_minutes")).cast("bigint")
    return dated.groupBy(*SLICE_KEYS).agg(
        *kpi_parts(),
        F.hll_sketch_agg("tail_number", TAILS_LOG_SIZE).alias("_tails"),
        F.kll_sketch_agg_bigint(delay, DELAY_SKETCH_SIZE).alias("_delays"),
    )


def _merged() -> list[Column]:
    return [
        *merged_parts(),
        F.hll_union_agg("_tails").alias("_tails"),
        F.kll_merge_agg_bigint("_delays", DELAY_SKETCH_SIZE).alias("_delays"),
    ]


def add_load(flights: DataFrame, dim_date: DataFrame, root: str) -> DataFrame:
    """Merge a load of flights into the summary stored under ``root``; returns the new summary.

    Only the load and the old summary are read.  Readers see the old or the new summary.  Each load
    must be added once.
    """
    spark = flights.sparkSession
    table = PublishedTable(spark, root)
    parts = summarize(flights, dim_date)
    if table.current_version():
        parts = table.read().unionByName(parts).groupBy(*SLICE_KEYS).agg(*_merged())
    table.publish(table.stage(parts))
    return table.read()


def kpi_slices(spark: SparkSession, root: str) -> DataFrame:
    """Headline measures, aircraft and 90th percentile delay of every slice, from the stored summary.

    A slice fixes any of ``SLICE_KEYS``, from none to all; those that it leaves free are null.
    """
    merged = PublishedTable(spark, root).read().cube(*SLICE_KEYS).agg(*_merged())
    p90 = F.when(F.col("_delay_n") > 0, F.kll_sketch_get_quantile_bigint("_delays", F.lit(0.9)))
    tails = F.coalesce(F.hll_sketch_estimate("_tails"), F.lit(0))
    return merged.select(*SLICE_KEYS, *kpi_columns(), tails.alias("tails"), p90.cast("int").alias("p90_delay"))

"""Reproducible stratified sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    flights: DataFrame, per_group: int = 250, seed: int = 42, group: str = "carrier_code", key: str = "record_id"
) -> DataFrame:
    """``min(per_group, group size)`` distinct rows per ``group``, the same rows for the same seed.

    Each row gets a seeded hash of its unique ``key`` as a random draw; a group
    keeps its ``per_group`` smallest draws.  Spark plans the row-number filter
    as a window group limit, so every task keeps at most ``per_group`` rows
    per group before the shuffle and a hot group costs no more than a small one.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.partitionBy(group).orderBy(draw, F.col(key))
    return flights.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_group).drop("_rn")

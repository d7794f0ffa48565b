"""Constraint checks run before publishing: column rules, keys and foreign keys.

Each check returns its violations as a DataFrame, so they can be reported
and counted together; nothing is written by a check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.util import broadcast_if_small
from flightmart.schemas import FACT_REQUIRED, TIME_FIELDS

# A true time of day as the clean columns write it.
TIME_OF_DAY = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# Width rules: (table, column, kind, characters); kind "exact" or "max".
WIDTH_RULES = [
    ("fact", "carrier_code", "exact", 2),
    ("fact", "origin_airport", "exact", 3),
    ("fact", "destination_airport", "exact", 3),
    ("fact", "tail_number", "max", 10),
    ("dim_carrier", "carrier_name", "max", 50),
    ("dim_carrier", "carrier_type", "max", 20),
    ("dim_airport", "airport_name", "max", 100),
    ("dim_airport", "city", "max", 50),
    ("dim_airport", "state", "exact", 2),
    ("dim_airport", "airport_role", "max", 20),
]


def _rules(table: str, df: DataFrame, not_null: list[str]) -> list[tuple[str, str, Column]]:
    rules = [(c, "not_null", F.col(c).isNull()) for c in not_null]
    for t, c, kind, width in WIDTH_RULES:
        if t == table:
            n = F.length(F.col(c))
            rules.append((c, "width", (n != width) if kind == "exact" else (n > width)))
    if table == "fact":
        for c in TIME_FIELDS.values():
            rules.append((c, "time_range", ~F.col(c).rlike(TIME_OF_DAY)))
    return rules


def _count_violations(table: str, df: DataFrame, not_null: list[str]) -> DataFrame:
    rules = _rules(table, df, not_null)
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
                for i, (c, r, _) in enumerate(rules)
            ]
        )
    )
    return wide.select(stack.alias("_v")).select(F.lit(table).alias("table_name"), "_v.*")


def check_column_constraints(fact: DataFrame, dim_carrier: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Violation counts of not-null, width and time-range rules, one row per rule (zeros included)."""
    return (
        _count_violations("fact", fact, FACT_REQUIRED)
        .unionByName(_count_violations("dim_carrier", dim_carrier, dim_carrier.columns))
        .unionByName(_count_violations("dim_airport", dim_airport, dim_airport.columns))
    )


def _key_problems(table: str, df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.filter(F.col("_key").isNull() | (F.col("occurrences") > 1))
    text = F.date_format("_key", "yyyy-MM-dd") if dict(df.dtypes)[key] == "date" else F.col("_key").cast("string")
    return bad.select(F.lit(table).alias("table_name"), text.alias("key_value"), "occurrences")


def check_primary_keys(
    fact: DataFrame, dim_carrier: DataFrame, dim_airport: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Null or repeated key values of the fact and the three dimensions; empty when sound."""
    return (
        _key_problems("fact", fact, "flight_id")
        .unionByName(_key_problems("dim_carrier", dim_carrier, "carrier_code"))
        .unionByName(_key_problems("dim_airport", dim_airport, "airport_code"))
        .unionByName(_key_problems("dim_date", dim_date, "date_key"))
    )


def check_foreign_keys(
    flights: DataFrame, dim_carrier: DataFrame, dim_airport: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Carrier, origin and date values of the flights with no row in their dimension.

    One pass over the flights: each flight yields its three (link, value)
    pairs, which are counted per value (partial aggregation on the map side)
    and then anti-joined with the dimension keys; a null value passes.
    """
    links = F.explode(
        F.array(
            F.struct(F.lit("carrier").alias("fk"), F.col("carrier_code").alias("value")),
            F.struct(F.lit("origin").alias("fk"), F.col("origin_airport").alias("value")),
            F.struct(F.lit("date").alias("fk"), F.date_format("flight_date", "yyyy-MM-dd").alias("value")),
        )
    )
    per_value = (
        flights.select(links.alias("_l"))
        .select("_l.fk", "_l.value")
        .filter(F.col("value").isNotNull())
        .groupBy("fk", "value")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    keys = (
        dim_carrier.select(F.lit("carrier").alias("fk"), F.col("carrier_code").alias("value"))
        .unionByName(dim_airport.select(F.lit("origin").alias("fk"), F.col("airport_code").alias("value")))
        .unionByName(dim_date.select(F.lit("date").alias("fk"), F.date_format("date_key", "yyyy-MM-dd").alias("value")))
        .distinct()
    )
    return per_value.join(broadcast_if_small(keys), ["fk", "value"], "left_anti").select("fk", "value", "flights")

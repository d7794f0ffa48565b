"""What happens between consecutive flights of an aircraft, and what delay owes to carrier and airport."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from flightmart.functions.measures import hundredths, operated, pct
from flightmart.schemas import CLEAN_COLUMNS, ON_TIME_THRESHOLD_MIN
from flightmart.session import stored

LEG_COLUMNS = [*CLEAN_COLUMNS, "scheduled_minute"]


def single_legs(flights: DataFrame) -> DataFrame:
    """Operated flights of known aircraft; a flight exported twice counts once.

    ``flights`` has ``record_id`` and ``LEG_COLUMNS``.
    """
    legs = flights.filter(operated() & F.col("tail_number").isNotNull() & F.col("scheduled_minute").isNotNull())
    return legs.groupBy(*LEG_COLUMNS).agg(F.min("record_id").alias("record_id"))


def _aircraft_day() -> WindowSpec:
    return Window.partitionBy("tail_number", "flight_date").orderBy("scheduled_minute", "record_id")


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """The flights of ``single_legs``, each with the next one that day.

    Flights follow each other by scheduled minute, in which hours
    past midnight stay after the evening's.  The window holds one aircraft's
    day, after such copies are merged.
    """
    following = F.struct(
        "record_id",
        "carrier_code",
        "origin_airport",
        "scheduled_minute",
        "departure_delay_minutes",
        "late_aircraft_delay_minutes",
    )
    return single_legs(flights).withColumn("next", F.lead(following).over(_aircraft_day()))


def turnaround_times(flights: DataFrame) -> DataFrame:
    """Scheduled ground time between an aircraft's flights, against the delay carried into the next one."""
    legs = aircraft_legs(flights).filter(F.col("next").isNotNull())
    arrival = F.col("scheduled_minute") + F.col("scheduled_elapsed_minutes")
    return legs.select(
        "record_id",
        F.col("next.record_id").alias("next_record_id"),
        "tail_number",
        "flight_date",
        (F.col("next.scheduled_minute") - arrival).cast("bigint").alias("turnaround_minutes"),
        (F.col("next.origin_airport") == F.col("destination_airport")).alias("same_airport"),
        F.col("departure_delay_minutes").alias("delay_minutes"),
        F.col("next.departure_delay_minutes").alias("next_delay_minutes"),
        F.col("next.late_aircraft_delay_minutes").alias("carried_minutes"),
    )


def aircraft_days(flights: DataFrame) -> DataFrame:
    """Where each aircraft's day stands: its last flight, the tightest ground time and breaks in its route.

    ``jumps`` counts flights that leave from another airport than the one the aircraft flew to before.
    """
    arrival = F.col("scheduled_minute") + F.col("scheduled_elapsed_minutes")
    shown = F.struct("record_id", "destination_airport", "departure_delay_minutes")
    days = aircraft_legs(flights).groupBy("tail_number", "flight_date").agg(
        F.count("*").alias("flights"),
        F.max_by(shown, F.struct("scheduled_minute", "record_id")).alias("last"),
        F.min(F.col("next.scheduled_minute") - arrival).cast("bigint").alias("tightest_minutes"),
        F.count_if(F.col("next.origin_airport") != F.col("destination_airport")).alias("jumps"),
    )
    return days.select(
        "tail_number",
        "flight_date",
        "flights",
        F.col("last.record_id").alias("last_record_id"),
        F.col("last.destination_airport").alias("last_destination"),
        F.col("last.departure_delay_minutes").alias("last_delay_minutes"),
        "tightest_minutes",
        "jumps",
    )


def delay_propagation(flights: DataFrame, threshold: int = ON_TIME_THRESHOLD_MIN) -> DataFrame:
    """How a late departure carries over to the same aircraft's next departure that day.

    Per carrier of the next flight and state of the one before it (late by
    ``threshold`` minutes or more, on time, or of unknown delay): legs, their
    mean delay and late share.
    """
    before, after = F.col("departure_delay_minutes"), F.col("next.departure_delay_minutes")
    state = F.when(before >= threshold, "late").when(before.isNotNull(), "on_time").otherwise("unknown")
    follow = aircraft_legs(flights).filter(F.col("next").isNotNull())
    out = follow.groupBy(F.col("next.carrier_code").alias("carrier_code"), state.alias("previous_leg")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(after).alias("_sum"),
        F.count(after).alias("_n"),
        F.count_if(after >= threshold).alias("_late"),
    )
    return out.select(
        "carrier_code",
        "previous_leg",
        "legs",
        hundredths(F.col("_sum"), F.col("_n")).alias("avg_delay_min"),
        pct(F.col("_late"), F.col("legs")).alias("late_pct"),
    ).orderBy("carrier_code", "previous_leg")


def delay_chains(flights: DataFrame, threshold: int = ON_TIME_THRESHOLD_MIN) -> DataFrame:
    """Runs of two or more late flights of one aircraft in which each passes its delay on to the next.

    A late flight continues the chain of the flight before it if that one was late too, left the same
    day or the day before, and the late aircraft cost it minutes.  Chains are found within each day
    first.  Those that reach over midnight are then linked by id, so an aircraft's whole history is
    never one group.
    """
    day = _aircraft_day()
    legs = single_legs(flights)
    late = F.coalesce(F.col("departure_delay_minutes") >= threshold, F.lit(False))
    inherited = F.coalesce(F.col("late_aircraft_delay_minutes"), F.lit(0))
    legs = legs.withColumn("late", late).withColumn("inherited", inherited)
    legs = legs.withColumn("passed_on", F.lag("late").over(day)).withColumn("last_of_day", F.lead("record_id").over(day).isNull())
    begins = F.col("late") & ~(F.coalesce("passed_on", F.lit(False)) & (F.col("inherited") > 0))
    parts = legs.withColumn("part", F.sum(begins.cast("int")).over(day)).filter("late")
    first = F.struct("flight_date", "scheduled_minute", "record_id", "origin_airport", "inherited")
    last = F.struct("flight_date", "scheduled_minute", "record_id")
    parts = parts.groupBy("tail_number", "flight_date", "part").agg(
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.count("*").alias("legs"),
        F.sum("departure_delay_minutes").alias("delay"),
        F.sum("inherited").alias("inherited"),
        F.bool_or(F.col("passed_on").isNull() & (F.col("inherited") > 0)).alias("may_continue"),
        F.bool_or("last_of_day").alias("may_go_on"),
    )
    parts = stored(parts.withColumn("id", F.col("first.record_id")), "delay_parts")
    evenings = parts.filter("may_go_on").select(
        "tail_number", F.date_add("flight_date", 1).alias("flight_date"), F.col("id").alias("root")
    )
    links = parts.filter("may_continue").join(evenings, ["tail_number", "flight_date"]).select("id", "root")
    rooted = parts.join(_chain_roots(links), "id", "left").withColumn("root", F.coalesce("root", "id"))
    chains = rooted.groupBy("tail_number", "root").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("legs", "delay", "inherited")],
    )
    return chains.filter("legs > 1").select(
        "tail_number",
        F.col("root").alias("root_record_id"),
        F.col("first.origin_airport").alias("root_origin"),
        F.col("first.flight_date").alias("root_date"),
        F.col("last.record_id").alias("last_record_id"),
        "legs",
        F.col("delay").alias("delay_minutes"),
        (F.col("inherited") - F.col("first.inherited")).alias("inherited_minutes"),
    )


def _chain_roots(links: DataFrame) -> DataFrame:
    """``links`` from ``id`` to the one before it as ``root``, followed to the first.  Each round doubles the steps."""
    while True:
        links = stored(links, "delay_links")
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("earlier"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("id", F.coalesce("earlier", "root").alias("root"))


def carrier_airport_effects(flights: DataFrame, carrier_ref: DataFrame, airport_ref: DataFrame) -> DataFrame:
    """Least-squares split of the departure delay into a carrier and an airport effect.

    Spark sums the flights per carrier and airport.  Only those sums, one row
    for each pair of the two reference lists, are solved in one place.
    Carriers and airports linked through flights form a group; within it the
    flight-weighted mean of the carrier effects is 0.
    """
    spark = flights.sparkSession
    known = (
        flights.filter(operated() & F.col("departure_delay_minutes").isNotNull())
        .join(carrier_ref.select("carrier_code").distinct(), "carrier_code", "left_semi")
        .join(airport_ref.select(F.col("airport_code").alias("origin_airport")).distinct(), "origin_airport", "left_semi")
    )
    pairs = (
        known.groupBy("carrier_code", "origin_airport")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("departure_delay_minutes").alias("delay"))
        .collect()
    )
    schema = (
        "side string, code string, flights bigint, mean_delay double, effect double, "
        "group_airport string, group_carriers bigint"
    )
    return spark.createDataFrame(_solve([tuple(p) for p in pairs]), schema)


def _solve(pairs: list[tuple[str, str, int, int]]) -> list[tuple]:
    """Effects from (carrier, airport, flights, summed delay)."""
    group: dict[tuple[str, str], set] = {}
    for carrier, airport, *_ in pairs:
        ends = ("carrier", carrier), ("airport", airport)
        merged = set().union(*(group.get(node, {node}) for node in ends))
        group |= dict.fromkeys(merged, merged)
    rows = []
    for members in {id(m): m for m in group.values()}.values():
        nodes = sorted(members)
        place = {node: i for i, node in enumerate(nodes)}
        normal, total = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
        for carrier, airport, flights, delay in pairs:
            if ("carrier", carrier) not in members:
                continue
            c, a = place["carrier", carrier], place["airport", airport]
            normal[[c, a, c, a], [c, a, a, c]] += flights
            total[[c, a]] += delay
        flights = np.diag(normal)
        carriers = np.array([side == "carrier" for side, _ in nodes])
        effects = np.linalg.lstsq(normal, total, rcond=None)[0]
        shift = (effects * flights)[carriers].sum() / flights[carriers].sum()
        effects += np.where(carriers, -shift, shift)
        first = min(code for side, code in nodes if side == "airport")
        for (side, code), n, summed, effect in zip(nodes, flights, total, effects):
            # Adding 0 turns a negative zero into a plain one.
            rows.append((side, code, int(n), float(summed / n), round(float(effect), 6) + 0.0, first, int(carriers.sum())))
    return rows

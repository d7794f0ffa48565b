"""Cleaning of landed departure rows into typed flights.

Re-landed copies are exact, so they are removed first, on the raw text of the
columns that are read: the one shuffle of the landed rows, by their id, so that
a task holds no more than its share of a shuffle.  The distinct rows are then typed in one narrow project ->
filter stage, spread over tasks however few files the table came in.  The
typing runs as successive projections (normalized text, parsed values, final
values) so that each intermediate value is computed once per row; Catalyst
keeps them apart because the shared expressions are not cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import date_from_text, date_text
from flightmart.functions.numbers import whole_int_from_parts, whole_number_parts
from flightmart.functions.text import missing_to_null
from flightmart.functions.times import clock_numbers, clock_parts, clock_text, time_from_numbers
from flightmart.operators.util import compiled_apart
from flightmart.schemas import CLEAN_COLUMNS, NUMERIC_FIELDS, RAW_FIELDS, TIME_FIELDS
from flightmart.sources.manifest import attach_origin

# Rows lacking any of these after typing cannot be attributed and are dropped.
DROP_IF_NULL = ["carrier_code", "flight_date", "flight_number", "destination_airport"]

_TEXT_FIELDS = ["carrier_code", "tail_number", "destination_airport"]


def cancelled_flag(actual_elapsed_minutes: Column, wheels_off_raw: Column) -> Column:
    """1 when the actual elapsed time is 0 and the raw wheels-off text begins ``00:00``.

    Tested on the raw text, before clock times are wrapped, so a wheels-off of
    ``24:00`` is not a cancellation.
    """
    return _cancelled(actual_elapsed_minutes, wheels_off_raw.startswith("00:00"))


def _cancelled(actual_elapsed_minutes: Column, wheels_off_at_zero: Column) -> Column:
    hit = (actual_elapsed_minutes == 0) & wheels_off_at_zero
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0)


def typed_flights(df: DataFrame, keep: list[str], time_rule: str | None = "wrap") -> DataFrame:
    """Type the raw text fields of ``df`` into the clean flight columns.

    ``df`` holds the 17 raw fields, ``origin_airport`` and the ``keep``
    columns, which pass through.  The result has ``keep``, the 19 clean
    columns and ``date_failed`` (date text present but no date).  With
    ``time_rule=None`` the three clock columns hold their trimmed raw text,
    to be conformed later by ``conform_clock_columns``.
    """
    keep_cols = [F.col(c) for c in keep]
    # 1. Normalized text of every field.
    numeric = []
    for raw in NUMERIC_FIELDS:
        ok, head = whole_number_parts(F.col(raw))
        numeric += [ok.alias(f"_ok_{raw}"), head.alias(f"_head_{raw}")]
    step1 = compiled_apart(df).select(
        *keep_cols,
        "origin_airport",
        *[missing_to_null(F.col(c)).alias(c) for c in _TEXT_FIELDS],
        date_text(F.col("date_text")).alias("_date"),
        missing_to_null(F.col("date_text")).isNotNull().alias("_date_given"),
        *numeric,
        *[clock_text(F.col(raw)).alias(name) for raw, name in TIME_FIELDS.items()],
        F.col("wheels_off").startswith("00:00").alias("_wheels_zero"),
    )
    # 2. Parsed dates and numbers, cancellation flag and date failures.
    flight_date = date_from_text(F.col("_date"))
    step2 = compiled_apart(step1).select(
        *keep_cols,
        "origin_airport",
        *_TEXT_FIELDS,
        flight_date.alias("flight_date"),
        (F.col("_date_given") & flight_date.isNull()).alias("date_failed"),
        *[whole_int_from_parts(F.col(f"_ok_{raw}"), F.col(f"_head_{raw}")).alias(n) for raw, n in NUMERIC_FIELDS.items()],
        *TIME_FIELDS.values(),
        "_wheels_zero",
    )
    step3 = compiled_apart(step2).withColumn(
        "is_cancelled", _cancelled(F.col("actual_elapsed_minutes"), F.col("_wheels_zero"))
    ).select(*keep, *CLEAN_COLUMNS, "date_failed")
    return step3 if time_rule is None else conform_clock_columns(step3, time_rule)


def conform_clock_columns(df: DataFrame, time_rule: str = "wrap") -> DataFrame:
    """Conform the clock columns of ``df`` that hold trimmed raw time text to ``HH:MM:SS``.

    Runs as successive projections (parts, numbers, text) so each value is
    computed once; columns of ``df`` keep their order.
    """
    present = [c for c in TIME_FIELDS.values() if c in df.columns]
    if not present:
        return df
    others = [c for c in df.columns if c not in present]
    parts = []
    for c in present:
        ok, split = clock_parts(F.col(c))
        parts += [ok.alias(f"_ok_{c}"), split.alias(f"_parts_{c}")]
    step1 = df.select(*others, *parts)
    numbers = []
    for c in present:
        hour, minute, second = clock_numbers(F.col(f"_parts_{c}"))
        numbers += [F.col(f"_ok_{c}"), hour.alias(f"_h_{c}"), minute.alias(f"_m_{c}"), second.alias(f"_s_{c}")]
    step2 = step1.select(*others, *numbers)
    times = {
        c: time_from_numbers(F.col(f"_ok_{c}"), F.col(f"_h_{c}"), F.col(f"_m_{c}"), F.col(f"_s_{c}"), time_rule)
        for c in present
    }
    return step2.select(*[times[c].alias(c) if c in times else F.col(c) for c in df.columns])


def keep_row() -> Column:
    """True for a typed row that has a carrier, date, flight number and destination."""
    cond = F.lit(True)
    for name in DROP_IF_NULL:
        cond = cond & F.col(name).isNotNull()
    return cond


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``record_id``: re-landed copies are exact, so any copy will do.

    The id and the text columns are grouping keys and every fixed-width
    column is taken with ``first``: copies agree on all of them, and
    fixed-width buffers keep this a hash aggregation with a map-side
    partial step, so a group of many copies shrinks to one row before the
    shuffle.
    """
    types = dict(df.dtypes)
    keys = ["record_id", *[c for c in df.columns if c != "record_id" and types[c] == "string"]]
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in values]).select(*df.columns)


# Raw fields behind clean columns that need others than their own.
_SOURCES = {
    **{name: [raw] for raw, name in (NUMERIC_FIELDS | TIME_FIELDS).items()},
    **{name: [name] for name in _TEXT_FIELDS},
    "flight_date": ["date_text"],
    "date_failed": ["date_text"],
    "is_cancelled": ["actual_elapsed", "wheels_off"],
    "scheduled_minute": ["scheduled_departure"],
}


def typed_records(
    departures: DataFrame,
    export_files: DataFrame | None,
    keep: list[str],
    columns: list[str],
    time_rule: str | None = "wrap",
) -> DataFrame:
    """Every distinct landed row typed: the ``keep`` columns as landed and the clean ``columns``.

    Only the raw fields behind ``columns`` are read; ``export_files`` is
    needed for ``origin_airport`` alone.  ``keep`` may hold ``first_landed``,
    the earliest ``landed_at`` of a row's copies.
    """
    needed = {raw for c in columns for raw in _SOURCES.get(c, [])}
    with_origin = "origin_airport" in columns
    landed = dict.fromkeys(["record_id", "source_file", *keep] if with_origin else ["record_id", *keep])
    landed.pop("first_landed", None)
    read = [*landed, *[f for f in RAW_FIELDS if f in needed]]
    # Copies meet by id first: a map-side step would hold every row of a file split in memory.
    if "first_landed" in keep:
        rows = departures.select(*read, F.col("landed_at").alias("first_landed")).repartition("record_id")
        distinct = rows.groupBy(*read).agg(F.min("first_landed").alias("first_landed"))
    else:
        distinct = departures.select(*read).repartition("record_id").distinct()
    absent = {f: F.lit(None).cast("string") for f in RAW_FIELDS if f not in needed}
    if with_origin:
        whole = attach_origin(distinct, export_files, "source_file").withColumns(absent)
    else:
        whole = distinct.withColumns(absent | {"origin_airport": F.lit(None).cast("string")})
    return typed_flights(whole, keep, time_rule).select(*keep, *columns)


def only_kept(typed: DataFrame, kept: Column) -> DataFrame:
    """Rows where ``kept`` holds, tested after the typing.

    Spark would move a plain filter below the projections and parse dates and
    numbers there once more.  It never moves one that reads the row's position.
    """
    placed = typed.withColumn("_position", F.monotonically_increasing_id())
    return placed.filter(kept & (F.col("_position") >= 0)).drop("_position")


def typed_departures(departures: DataFrame, export_files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct landed row, typed, with ``source_file``, ``date_failed`` and ``kept``.

    Rows that cleaning drops are included, so per-file audits can count them.
    ``columns`` narrows the clean columns carried along to those an audit reads.
    """
    wanted = CLEAN_COLUMNS if columns is None else columns
    every = list(dict.fromkeys([*wanted, *DROP_IF_NULL, "date_failed"]))
    typed = typed_records(departures, export_files, ["record_id", "source_file"], every)
    return typed.withColumn("kept", keep_row()).select("record_id", "source_file", *wanted, "date_failed", "kept")


def clean_with_source(departures: DataFrame, export_files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``clean_departures`` plus the ``source_file`` and ``line_no`` of each row."""
    return clean_departures(departures, export_files, columns, ["record_id", "source_file", "line_no"])


def clean_departures(
    departures: DataFrame,
    export_files: DataFrame,
    columns: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed, cleaned flights: one row per distinct ``record_id`` that has the required fields.

    ``columns`` narrows the result to the columns a report needs (with
    ``record_id``), so only those are read, shuffled and typed.  Among them
    may be ``scheduled_minute``, the scheduled departure in minutes after
    midnight of the flight date, 1440 and more for hours past midnight.
    """
    keep = keep or ["record_id"]
    wanted = CLEAN_COLUMNS if columns is None else columns
    read = list(dict.fromkeys([*[c for c in wanted if c != "scheduled_minute"], *DROP_IF_NULL]))
    if "scheduled_minute" not in wanted:
        typed = typed_records(departures, export_files, keep, read)
        return only_kept(typed, keep_row()).select(*keep, *wanted)
    read = list(dict.fromkeys([*read, "scheduled_departure_time"]))
    raw = only_kept(typed_records(departures, export_files, keep, read, time_rule=None), keep_row())
    return with_scheduled_minute(raw).select(*keep, *wanted)


def with_scheduled_minute(raw: DataFrame) -> DataFrame:
    """Conform the clock columns of ``raw``, which hold trimmed text, and add ``scheduled_minute``."""
    _, parts = clock_parts(F.col("scheduled_departure_time"))
    hour, minute, _ = clock_numbers(parts)
    timed = conform_clock_columns(raw.withColumn("scheduled_minute", hour * 60 + minute))
    valid = F.when(F.col("scheduled_departure_time").isNotNull(), F.col("scheduled_minute"))
    return timed.withColumn("scheduled_minute", valid)


def _per_record(departures: DataFrame, columns: list[str], time_rule: str = "wrap") -> DataFrame:
    return typed_records(departures, None, ["record_id"], columns, time_rule)


def parse_flight_dates(departures: DataFrame) -> DataFrame:
    """``record_id``, ``flight_date``, ``parse_failed`` for every distinct landed row."""
    out = _per_record(departures, ["flight_date", "date_failed"])
    return out.withColumnRenamed("date_failed", "parse_failed")


def coerce_numerics(departures: DataFrame) -> DataFrame:
    """``record_id`` and the ten integer columns for every distinct landed row."""
    return _per_record(departures, list(NUMERIC_FIELDS.values()))


def flag_cancellations(departures: DataFrame) -> DataFrame:
    """``record_id``, ``is_cancelled`` for every distinct landed row, from the raw text."""
    return _per_record(departures, ["is_cancelled"])


def conform_times(departures: DataFrame, overflow: str = "wrap") -> DataFrame:
    """``record_id`` and the three clock times as ``HH:MM:SS`` under an overflow rule.

    ``wrap`` takes hours past midnight modulo 24, ``keep`` writes them as
    exported and ``null`` drops them; see ``time_from_numbers``.
    """
    return _per_record(departures, list(TIME_FIELDS.values()), overflow)


def normalize_times(departures: DataFrame) -> DataFrame:
    return conform_times(departures, "wrap")


def pad_times(departures: DataFrame) -> DataFrame:
    return conform_times(departures, "keep")


def validate_times(departures: DataFrame) -> DataFrame:
    return conform_times(departures, "null")

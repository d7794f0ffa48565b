"""Reference SQL (DuckDB dialect) for the cleaning rules, used to test the Spark jobs.

The fragments below restate each rule independently of the Spark column
expressions; the tests run them over the same Parquet tables, registered as
views under their table names, and compare the results.
"""

from __future__ import annotations

from flightmart.functions.text import MISSING_TOKENS
from flightmart.schemas import CLEAN_COLUMNS, NUMERIC_FIELDS, TIME_FIELDS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_CLOCK = r"^(\d+):(\d+)(:(\d+))?$"


def sql_missing(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def sql_strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def sql_int(x: str) -> str:
    t = sql_missing(x)
    sign = rf"regexp_extract({t}, '^\s*([+-]?)', 1)"
    digits = rf"regexp_extract({t}, '^\s*[+-]?(\d*)', 1)"
    return (
        rf"(CASE WHEN regexp_matches({t}, '^\s*[+-]?(\d+(\.0*)?|\.0+)\s*$') THEN "
        f"(CASE WHEN {digits} = '' THEN 0 ELSE TRY_CAST({sign} || {digits} AS INTEGER) END) END)"
    )


def sql_date(x: str) -> str:
    s = f"replace({sql_strip(sql_missing(x))}, '-', '/')"
    return (
        rf"(CASE WHEN regexp_matches({s}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) "
        rf"WHEN regexp_matches({s}, '^\d{{4}}/\d{{1,2}}/\d{{1,2}}$') THEN CAST(try_strptime({s}, '%Y/%m/%d') AS DATE) END)"
    )


def sql_time(x: str, overflow: str = "wrap") -> str:
    s = sql_strip(sql_missing(x))
    h = f"TRY_CAST(regexp_extract({s}, '{_CLOCK}', 1) AS BIGINT)"
    m = f"TRY_CAST(regexp_extract({s}, '{_CLOCK}', 2) AS INTEGER)"
    sec = f"coalesce(TRY_CAST(regexp_extract({s}, '{_CLOCK}', 4) AS INTEGER), 0)"
    valid = f"regexp_matches({s}, '{_CLOCK}') AND {h} IS NOT NULL AND {m} <= 59 AND {sec} <= 59"
    hour = h
    if overflow == "wrap":
        hour = f"({h} % 24)"
    elif overflow == "null":
        valid += f" AND {h} <= 23"
    return f"(CASE WHEN {valid} THEN printf('%02d:%02d:%02d', {hour}, {m}, {sec}) END)"


def sql_cancelled(elapsed: str, wheels: str) -> str:
    return f"(CASE WHEN {sql_int(elapsed)} = 0 AND starts_with({wheels}, '00:00') THEN 1 ELSE 0 END)"


def sql_clean_columns() -> str:
    typed = {
        "carrier_code": sql_missing("carrier_code"),
        "flight_date": sql_date("date_text"),
        "tail_number": sql_missing("tail_number"),
        "origin_airport": "origin_airport",
        "destination_airport": sql_missing("destination_airport"),
        "is_cancelled": sql_cancelled("actual_elapsed", "wheels_off"),
    }
    for raw, name in NUMERIC_FIELDS.items():
        typed[name] = sql_int(raw)
    for raw, name in TIME_FIELDS.items():
        typed[name] = sql_time(raw)
    return ",\n  ".join(f"{typed[c]} AS {c}" for c in CLEAN_COLUMNS)


# Distinct landed rows with their origin (manifest origin, else file-name prefix).
LANDED_SQL = """
SELECT d.*, coalesce(upper(f.origin_airport), upper(split_part(d.source_file, '_', 1))) AS origin_airport
FROM (SELECT * FROM departures QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY line_no) = 1) d
LEFT JOIN export_files f ON f.file_name = d.source_file
"""

# Every distinct landed row typed, with its file, date-failure and kept flags.
TYPED_DEPARTURES_SQL = f"""
SELECT *, (carrier_code IS NOT NULL AND flight_date IS NOT NULL AND flight_number IS NOT NULL
           AND destination_airport IS NOT NULL) AS kept
FROM (
  SELECT record_id, source_file,
  {sql_clean_columns()},
  ({sql_missing('date_text')} IS NOT NULL AND {sql_date('date_text')} IS NULL) AS date_failed
  FROM ({LANDED_SQL}) landed
) typed
"""

# The clean flights with their source file.
CLEAN_WITH_SOURCE_SQL = f"SELECT * EXCLUDE (kept, date_failed) FROM ({TYPED_DEPARTURES_SQL}) t WHERE kept"

CLEAN_DEPARTURES_SQL = f"SELECT * EXCLUDE (source_file) FROM ({CLEAN_WITH_SOURCE_SQL}) c"

_DISTINCT_DEPARTURES = "(SELECT * FROM departures QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY line_no) = 1) d"

PARSE_FLIGHT_DATES_SQL = f"""
SELECT record_id, {sql_date('date_text')} AS flight_date,
  ({sql_missing('date_text')} IS NOT NULL AND {sql_date('date_text')} IS NULL) AS parse_failed
FROM {_DISTINCT_DEPARTURES}
"""

COERCE_NUMERICS_SQL = (
    "SELECT record_id, "
    + ", ".join(f"{sql_int(raw)} AS {name}" for raw, name in NUMERIC_FIELDS.items())
    + f" FROM {_DISTINCT_DEPARTURES}"
)

FLAG_CANCELLATIONS_SQL = (
    f"SELECT record_id, {sql_cancelled('actual_elapsed', 'wheels_off')} AS is_cancelled FROM {_DISTINCT_DEPARTURES}"
)


def _times_sql(overflow: str) -> str:
    cols = ", ".join(f"{sql_time(raw, overflow)} AS {name}" for raw, name in TIME_FIELDS.items())
    return f"SELECT record_id, {cols} FROM {_DISTINCT_DEPARTURES}"


NORMALIZE_TIMES_SQL = _times_sql("wrap")
PAD_TIMES_SQL = _times_sql("keep")
VALIDATE_TIMES_SQL = _times_sql("null")

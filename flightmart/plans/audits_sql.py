"""Reference SQL (DuckDB dialect) for the load audits and star-schema checks."""

from __future__ import annotations

from flightmart.operators.clean_sql import (
    CLEAN_DEPARTURES_SQL,
    CLEAN_WITH_SOURCE_SQL,
    TYPED_DEPARTURES_SQL,
    sql_missing,
    sql_strip,
)
from flightmart.plans.kpis_sql import DIM_DATE_SQL
from flightmart.schemas import CLEAN_COLUMNS

_CLEAN = f"({CLEAN_DEPARTURES_SQL}) c"
_DISTINCT = "(SELECT * FROM departures QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY line_no) = 1) d"

ETL_REPORT_SQL = f"""
SELECT source_file AS file, origin_airport AS origin, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE date_failed) AS BIGINT) AS date_parse_failures,
  CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS rows_dropped,
  CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS clean_rows,
  CAST(count(*) FILTER (WHERE kept AND is_cancelled = 1) AS BIGINT) AS cancellations
FROM ({TYPED_DEPARTURES_SQL}) t GROUP BY source_file, origin_airport ORDER BY file
"""

ETL_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(raw_rows), 0) AS BIGINT) AS raw_rows, CAST(coalesce(sum(rows_dropped), 0) AS BIGINT) AS rows_dropped,
  CAST(coalesce(sum(clean_rows), 0) AS BIGINT) AS clean_rows
FROM ({ETL_REPORT_SQL}) r
"""

VALUE_COUNTS_SQL = f"""
SELECT 'origin_airport' AS column_name, origin_airport AS value, CAST(count(*) AS BIGINT) AS rows FROM {_CLEAN} GROUP BY 2
UNION ALL
SELECT 'carrier_code', carrier_code, CAST(count(*) AS BIGINT) FROM {_CLEAN} GROUP BY 2
ORDER BY column_name, rows DESC, value
"""

DATASET_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count, 19 AS column_count, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM {_CLEAN}
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {_CLEAN}"
    for c in CLEAN_COLUMNS
)


def _overflow(col: str) -> str:
    head = f"split_part({col}, ':', 1)"
    return (
        rf"count(*) FILTER (WHERE contains({col}, ':') AND regexp_matches({head}, '^\s*\d+\s*$') "
        f"AND TRY_CAST({sql_strip(head)} AS BIGINT) >= 24)"
    )


TIME_OVERFLOW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({_overflow(c)} AS BIGINT) AS overflow_values FROM {_DISTINCT}"
    for c in ("scheduled_departure", "actual_departure", "wheels_off")
)

TIME_OVERFLOW_EXAMPLES_SQL = (
    "SELECT column_name, CAST(rank AS INTEGER) AS rank, value FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, row_number() OVER (ORDER BY {c}, record_id) AS rank, {c} AS value "
        f"FROM {_DISTINCT} WHERE regexp_matches({c}, '^2[456]:')"
        for c in ("scheduled_departure", "actual_departure", "wheels_off")
    )
    + ") e WHERE rank <= 5 ORDER BY column_name, rank"
)

_S = sql_strip("date_text")
DATE_FORMAT_AUDIT_SQL = rf"""
SELECT source_file, date_format, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT source_file, CASE WHEN {sql_missing('date_text')} IS NULL THEN 'missing'
    WHEN regexp_matches({_S}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN 'slash'
    WHEN regexp_matches({_S}, '^\d{{1,2}}-\d{{1,2}}-\d{{4}}$') THEN 'dash'
    WHEN regexp_matches({_S}, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}$') THEN 'iso' ELSE 'other' END AS date_format
  FROM {_DISTINCT}
) x GROUP BY source_file, date_format ORDER BY source_file, date_format
"""

LATE_ROWS_AUDIT_SQL = f"""
SELECT f.file_name, f.period_month, CAST(count(*) AS BIGINT) AS clean_rows,
  CAST(count(*) FILTER (WHERE c.flight_date < f.period_month) AS BIGINT) AS late_rows,
  min(c.flight_date) AS earliest_date
FROM ({CLEAN_WITH_SOURCE_SQL}) c JOIN export_files f ON f.file_name = c.source_file
GROUP BY f.file_name, f.period_month ORDER BY f.file_name
"""

DUPLICATE_FLIGHT_AUDIT_SQL = f"""
SELECT carrier_code, flight_date, flight_number, origin_airport, destination_airport, scheduled_departure_time,
  CAST(count(*) AS BIGINT) AS copies
FROM {_CLEAN} GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(CLEAN_COLUMNS))

RECONCILE_LOAD_SQL = f"""
WITH landed AS (SELECT source_file AS file_name, count(*) AS landed_rows FROM {_DISTINCT} GROUP BY 1),
loaded AS (SELECT source_file AS file_name, count(*) AS loaded_rows FROM ({CLEAN_WITH_SOURCE_SQL}) c GROUP BY 1),
files AS (SELECT file_name FROM export_files UNION SELECT file_name FROM landed)
SELECT files.file_name, CAST(f.declared_rows AS INTEGER) AS declared_rows,
  CAST(coalesce(landed_rows, 0) AS BIGINT) AS landed_rows, CAST(coalesce(loaded_rows, 0) AS BIGINT) AS loaded_rows,
  CASE WHEN f.declared_rows IS NULL THEN NULL ELSE f.declared_rows = coalesce(landed_rows, 0) END AS matches
FROM files LEFT JOIN export_files f USING (file_name) LEFT JOIN landed USING (file_name) LEFT JOIN loaded USING (file_name)
ORDER BY file_name
"""

TAIL_UTILIZATION_SQL = f"""
SELECT tail_number, CAST(count(*) AS BIGINT) AS flights,
  CAST(count(*) FILTER (WHERE is_cancelled = 1) AS BIGINT) AS cancelled,
  CAST(count(DISTINCT flight_date) AS BIGINT) AS active_days, min(flight_date) AS first_date, max(flight_date) AS last_date,
  CAST(count(DISTINCT carrier_code) AS BIGINT) AS carriers
FROM {_CLEAN} WHERE tail_number IS NOT NULL GROUP BY tail_number ORDER BY tail_number
"""

WORST_CANCELLATION_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cancelled DESC, flight_date, carrier_code) AS INTEGER) AS rank,
  carrier_code, flight_date, cancelled, flights
FROM (
  SELECT carrier_code, flight_date, CAST(count(*) FILTER (WHERE is_cancelled = 1) AS BIGINT) AS cancelled,
    CAST(count(*) AS BIGINT) AS flights
  FROM {_CLEAN} GROUP BY carrier_code, flight_date
) g WHERE cancelled > 0 ORDER BY rank LIMIT 10
"""

CARRIER_AIRPORT_CONFOUNDING_SQL = f"""
SELECT 'carrier' AS side, carrier_code AS code, CAST(count(DISTINCT origin_airport) AS BIGINT) AS partners,
  CAST(count(*) AS BIGINT) AS flights FROM {_CLEAN} GROUP BY carrier_code
UNION ALL
SELECT 'origin', origin_airport, CAST(count(DISTINCT carrier_code) AS BIGINT), CAST(count(*) AS BIGINT)
FROM {_CLEAN} GROUP BY origin_airport
ORDER BY side, code
"""

SOURCE_MANIFEST_SQL = """
WITH seen AS (SELECT source_file AS file_name FROM departures UNION SELECT file_name FROM export_lines),
names AS (SELECT file_name FROM export_files UNION SELECT file_name FROM seen)
SELECT n.file_name, coalesce(upper(f.origin_airport), upper(split_part(n.file_name, '_', 1))) AS origin_airport,
  f.file_name IS NOT NULL AS listed, n.file_name IN (SELECT file_name FROM seen) AS present
FROM names n LEFT JOIN export_files f ON f.file_name = n.file_name ORDER BY n.file_name
"""

DETECT_HEADER_SQL = """
SELECT file_name, min(line_no) FILTER (WHERE starts_with(l, 'Carrier Code') OR starts_with(l, '"Carrier Code')
                                          OR contains(l, 'Carrier Code,Date')) AS header_line_no
FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS l FROM export_lines) x
GROUP BY file_name
"""

DIM_CARRIER_SQL = f"SELECT carrier_code, {sql_strip('carrier_name')} AS carrier_name, carrier_type FROM carrier_ref"

DIM_AIRPORT_SQL = "SELECT airport_code, airport_name, city, state, airport_role FROM airport_ref"

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'carrier' AS fk, carrier_code AS value, CAST(count(*) AS BIGINT) AS flights FROM {_CLEAN}
WHERE carrier_code IS NOT NULL AND carrier_code NOT IN (SELECT carrier_code FROM carrier_ref) GROUP BY carrier_code
UNION ALL
SELECT 'origin', origin_airport, CAST(count(*) AS BIGINT) FROM {_CLEAN}
WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT airport_code FROM airport_ref) GROUP BY origin_airport
UNION ALL
SELECT 'date', strftime(flight_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT) FROM {_CLEAN}
WHERE flight_date IS NOT NULL AND flight_date NOT IN (SELECT date_key FROM ({DIM_DATE_SQL}) dd) GROUP BY flight_date
"""

_WIDTH_RULES = [
    ("fact", "carrier_code", "<> 2"),
    ("fact", "origin_airport", "<> 3"),
    ("fact", "destination_airport", "<> 3"),
    ("fact", "tail_number", "> 10"),
    ("dim_carrier", "carrier_name", "> 50"),
    ("dim_carrier", "carrier_type", "> 20"),
    ("dim_airport", "airport_name", "> 100"),
    ("dim_airport", "city", "> 50"),
    ("dim_airport", "state", "<> 2"),
    ("dim_airport", "airport_role", "> 20"),
]
_FACT_REQUIRED = [
    "carrier_code", "flight_date", "flight_number", "origin_airport", "destination_airport",
    "scheduled_departure_time", "scheduled_elapsed_minutes", "is_cancelled",
]
_TABLE_SOURCES = {"fact": _CLEAN, "dim_carrier": f"({DIM_CARRIER_SQL}) dc", "dim_airport": f"({DIM_AIRPORT_SQL}) da"}
_NOT_NULL = {
    "fact": _FACT_REQUIRED,
    "dim_carrier": ["carrier_code", "carrier_name", "carrier_type"],
    "dim_airport": ["airport_code", "airport_name", "city", "state", "airport_role"],
}


def _rule_rows() -> list[str]:
    rows = []
    for table, cols in _NOT_NULL.items():
        for c in cols:
            rows.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {_TABLE_SOURCES[table]}"
            )
    for table, c, cond in _WIDTH_RULES:
        rows.append(
            f"SELECT '{table}', '{c}', 'width', CAST(count(*) FILTER (WHERE length({c}) {cond}) AS BIGINT) "
            f"FROM {_TABLE_SOURCES[table]}"
        )
    for c in ("scheduled_departure_time", "actual_departure_time", "wheels_off_time"):
        rows.append(
            f"SELECT 'fact', '{c}', 'time_range', "
            f"CAST(count(*) FILTER (WHERE TRY_CAST(split_part({c}, ':', 1) AS INTEGER) > 23) AS BIGINT) FROM {_CLEAN}"
        )
    return rows


CHECK_COLUMN_CONSTRAINTS_SQL = " UNION ALL ".join(_rule_rows())

# Dense ids cannot be restated exactly (their assignment order is open), but the
# fact's key is sound by construction, so only the dimensions can report here.
CHECK_PRIMARY_KEYS_SQL = f"""
SELECT 'dim_carrier' AS table_name, carrier_code AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM carrier_ref GROUP BY carrier_code HAVING count(*) > 1 OR carrier_code IS NULL
UNION ALL
SELECT 'dim_airport', airport_code, CAST(count(*) AS BIGINT) FROM airport_ref
GROUP BY airport_code HAVING count(*) > 1 OR airport_code IS NULL
UNION ALL
SELECT 'dim_date', strftime(date_key, '%Y-%m-%d'), CAST(count(*) AS BIGINT) FROM ({DIM_DATE_SQL}) dd
GROUP BY date_key HAVING count(*) > 1
"""

"""Reference SQL (DuckDB dialect) for repaired records."""

from __future__ import annotations

from flightmart.operators.clean_sql import TYPED_DEPARTURES_SQL, sql_missing, sql_strip

REPAIRED_RECORDS_SQL = f"""
WITH typed AS (
  SELECT t.*, upper({sql_missing(sql_strip("t.carrier_code"))}) AS given,
    coalesce(f.carrier_code, upper({sql_missing("nullif(split_part(t.source_file, '_', 2), '')")})) AS of_file
  FROM ({TYPED_DEPARTURES_SQL}) t LEFT JOIN export_files f ON f.file_name = t.source_file
), mended AS (
  SELECT *, CASE WHEN given IN (SELECT carrier_code FROM carrier_ref) THEN given ELSE of_file END AS carrier,
    CASE WHEN length(tail_number) <= 10 THEN tail_number END AS tail,
    upper({sql_missing(sql_strip("destination_airport"))}) AS destination
  FROM typed
)
SELECT record_id, carrier AS carrier_code, tail AS tail_number, destination AS destination_airport,
  nullif(concat_ws(',', CASE WHEN carrier IS DISTINCT FROM carrier_code THEN 'carrier_code' END,
    CASE WHEN tail IS DISTINCT FROM tail_number THEN 'tail_number' END,
    CASE WHEN destination IS DISTINCT FROM destination_airport THEN 'destination_airport' END), '') AS repaired,
  nullif(concat_ws(',',
    CASE WHEN coalesce(length(carrier) <> 2 OR carrier NOT IN (SELECT carrier_code FROM carrier_ref), true)
      THEN 'carrier_code' END,
    CASE WHEN coalesce(flight_date NOT BETWEEN DATE '2022-01-01' AND DATE '2026-02-28', true) THEN 'flight_date' END,
    CASE WHEN flight_number IS NULL THEN 'flight_number' END,
    CASE WHEN coalesce(length(origin_airport) <> 3 OR origin_airport NOT IN (SELECT airport_code FROM airport_ref), true)
      THEN 'origin_airport' END,
    CASE WHEN coalesce(length(destination) <> 3, true) THEN 'destination_airport' END,
    CASE WHEN scheduled_departure_time IS NULL THEN 'scheduled_departure_time' END,
    CASE WHEN scheduled_elapsed_minutes IS NULL THEN 'scheduled_elapsed_minutes' END), '') AS broken
FROM mended
"""

"""Reference SQL (DuckDB dialect) for the reports on consecutive flights of an aircraft."""

from __future__ import annotations

from flightmart.operators.clean_sql import CLEAN_DEPARTURES_SQL
from flightmart.plans.kpis_sql import pct, r2
from flightmart.schemas import CLEAN_COLUMNS

_TIME = "trim(d.scheduled_departure, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_MINUTE = f"CAST(split_part({_TIME}, ':', 1) AS BIGINT) * 60 + CAST(split_part({_TIME}, ':', 2) AS BIGINT)"

# Each operated flight of a known aircraft once, by scheduled minute with hours past midnight kept.
_LEGS_SQL = f"""
SELECT min(record_id) AS record_id, minute, {", ".join(CLEAN_COLUMNS)}
FROM (
  SELECT c.*, {_MINUTE} AS minute
  FROM ({CLEAN_DEPARTURES_SQL}) c
  JOIN (SELECT DISTINCT record_id, scheduled_departure FROM departures) d ON d.record_id = c.record_id
  WHERE is_cancelled = 0 AND tail_number IS NOT NULL AND scheduled_departure_time IS NOT NULL
) timed GROUP BY minute, {", ".join(CLEAN_COLUMNS)}
"""

TURNAROUND_TIMES_SQL = f"""
SELECT record_id, next_record_id, tail_number, flight_date,
  CAST(next_minute - (minute + scheduled_elapsed_minutes) AS BIGINT) AS turnaround_minutes,
  next_origin = destination_airport AS same_airport, departure_delay_minutes AS delay_minutes,
  next_delay AS next_delay_minutes, next_carried AS carried_minutes
FROM (
  SELECT *, lead(record_id) OVER w AS next_record_id, lead(minute) OVER w AS next_minute,
    lead(origin_airport) OVER w AS next_origin, lead(departure_delay_minutes) OVER w AS next_delay,
    lead(late_aircraft_delay_minutes) OVER w AS next_carried
  FROM ({_LEGS_SQL}) legs
  WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY minute, record_id)
) followed WHERE next_record_id IS NOT NULL
"""

AIRCRAFT_DAYS_SQL = f"""
SELECT tail_number, flight_date, CAST(count(*) AS BIGINT) AS flights,
  CAST(min(record_id) FILTER (WHERE next_minute IS NULL) AS BIGINT) AS last_record_id,
  min(destination_airport) FILTER (WHERE next_minute IS NULL) AS last_destination,
  min(departure_delay_minutes) FILTER (WHERE next_minute IS NULL) AS last_delay_minutes,
  CAST(min(next_minute - (minute + scheduled_elapsed_minutes)) AS BIGINT) AS tightest_minutes,
  CAST(count(*) FILTER (WHERE next_origin <> destination_airport) AS BIGINT) AS jumps
FROM (
  SELECT *, lead(minute) OVER w AS next_minute, lead(origin_airport) OVER w AS next_origin FROM ({_LEGS_SQL}) legs
  WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY minute, record_id)
) followed GROUP BY tail_number, flight_date
"""

DELAY_PROPAGATION_SQL = f"""
WITH legs AS (
  SELECT carrier_code, departure_delay_minutes AS d,
    lag(departure_delay_minutes) OVER w AS prev, row_number() OVER w AS rn
  FROM ({_LEGS_SQL}) l
  WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY minute, record_id)
), states AS (
  SELECT carrier_code, d,
    CASE WHEN prev >= 15 THEN 'late' WHEN prev IS NOT NULL THEN 'on_time' ELSE 'unknown' END AS previous_leg
  FROM legs WHERE rn > 1
)
SELECT carrier_code, previous_leg, CAST(count(*) AS BIGINT) AS legs,
  {r2('sum(d)', 'count(d)')} AS avg_delay_min,
  {pct('count(*) FILTER (WHERE d >= 15)', 'count(*)')} AS late_pct
FROM states GROUP BY carrier_code, previous_leg ORDER BY carrier_code, previous_leg
"""

DELAY_CHAINS_SQL = f"""
WITH legs AS (
  SELECT *, coalesce(departure_delay_minutes >= 15, false) AS late, coalesce(late_aircraft_delay_minutes, 0) AS carried
  FROM ({_LEGS_SQL}) l
), followed AS (
  SELECT *, lag(late) OVER w AS late_before, lag(flight_date) OVER w AS date_before FROM legs
  WINDOW w AS (PARTITION BY tail_number ORDER BY flight_date, minute, record_id)
), numbered AS (
  SELECT *, sum(CASE WHEN late AND NOT (coalesce(late_before, false) AND flight_date - date_before <= 1 AND carried > 0)
      THEN 1 ELSE 0 END) OVER (PARTITION BY tail_number ORDER BY flight_date, minute, record_id) AS chain
  FROM followed
), placed AS (
  SELECT *, row_number() OVER w AS place FROM numbered WHERE late
  WINDOW w AS (PARTITION BY tail_number, chain ORDER BY flight_date, minute, record_id)
)
SELECT tail_number, min(record_id) FILTER (WHERE place = 1) AS root_record_id,
  min(origin_airport) FILTER (WHERE place = 1) AS root_origin, min(flight_date) AS root_date,
  arg_max(record_id, place) AS last_record_id, count(*) AS legs,
  CAST(sum(departure_delay_minutes) AS BIGINT) AS delay_minutes,
  CAST(sum(carried) FILTER (WHERE place > 1) AS BIGINT) AS inherited_minutes
FROM placed GROUP BY tail_number, chain HAVING count(*) > 1
"""

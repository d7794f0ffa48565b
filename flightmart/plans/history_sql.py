"""Reference SQL (DuckDB dialect) for the history of flights."""

from __future__ import annotations

from flightmart.operators.clean_sql import CLEAN_DEPARTURES_SQL
from flightmart.schemas import CLEAN_COLUMNS

_KEY = "carrier_code, flight_date, flight_number, origin_airport"
_VALUES = [c for c in CLEAN_COLUMNS if c not in _KEY.split(", ")]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)

FLIGHT_REVISIONS_SQL = f"""
WITH compared AS (
  SELECT c.*, landed_at, row_number() OVER w AS place, concat_ws(',', {_CHANGED}) AS changed
  FROM ({CLEAN_DEPARTURES_SQL}) c JOIN (SELECT DISTINCT record_id, landed_at FROM departures) l USING (record_id)
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY landed_at, c.record_id)
)
SELECT {_KEY}, CAST(row_number() OVER v AS INTEGER) AS version, record_id, landed_at AS valid_from,
  lead(landed_at) OVER v AS valid_to, CASE WHEN place > 1 THEN changed END AS changed
FROM compared WHERE place = 1 OR changed <> ''
WINDOW v AS (PARTITION BY {_KEY} ORDER BY landed_at, record_id)
"""

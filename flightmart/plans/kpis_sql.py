"""Reference SQL (DuckDB dialect) for the KPI reports, used to test the Spark jobs."""

from __future__ import annotations

from flightmart.operators.clean_sql import CLEAN_DEPARTURES_SQL

# The date dimension's calendar, restated.
DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year_num, CAST(quarter(d) AS INTEGER) AS quarter_num,
  CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%B') AS month_name,
  CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
  CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
       WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
  CASE WHEN year(d) = 2026 THEN 1 ELSE 0 END AS is_partial_year
FROM generate_series(DATE '2022-01-01', DATE '2026-02-28', INTERVAL 1 DAY) g(d)
"""


def r2(n: str, d: str) -> str:
    """``n / d`` to two decimals, half away from zero, as a double; null when ``d`` is 0."""
    n = f"CAST({n} AS BIGINT)"
    d = f"CAST({d} AS BIGINT)"
    return (
        f"(CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE "
        f"CAST((CASE WHEN {n} < 0 THEN -1 ELSE 1 END) * ((200 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / 100 END)"
    )


def pct(count: str, total: str) -> str:
    return r2(f"100 * ({count})", total)


_OP = "is_cancelled = 0"
_ONTIME = "(is_cancelled = 0 AND coalesce(departure_delay_minutes < 15, false))"


def kpi_select(names: dict | None = None) -> str:
    names = {
        "total_flights": "total_flights",
        "cancelled": "cancelled",
        "cancel_rate_pct": "cancel_rate_pct",
        "avg_delay_min": "avg_delay_min",
        "avg_taxi_min": "avg_taxi_min",
        "on_time_pct": "on_time_pct",
        **(names or {}),
    }
    total = "count(*)"
    cancelled = "count(*) FILTER (WHERE is_cancelled = 1)"
    operated = f"count(*) FILTER (WHERE {_OP})"
    on_time = f"count(*) FILTER (WHERE {_ONTIME})"
    dsum = f"sum(departure_delay_minutes) FILTER (WHERE {_OP})"
    dn = f"count(departure_delay_minutes) FILTER (WHERE {_OP})"
    tsum = f"sum(taxi_out_minutes) FILTER (WHERE {_OP})"
    tn = f"count(taxi_out_minutes) FILTER (WHERE {_OP})"
    return (
        f"CAST({total} AS BIGINT) AS {names['total_flights']}, CAST({cancelled} AS BIGINT) AS {names['cancelled']}, "
        f"{pct(cancelled, total)} AS {names['cancel_rate_pct']}, {r2(dsum, dn)} AS {names['avg_delay_min']}, "
        f"{r2(tsum, tn)} AS {names['avg_taxi_min']}, {pct(on_time, operated)} AS {names['on_time_pct']}"
    )


_CLEAN = f"({CLEAN_DEPARTURES_SQL}) c"

HEADLINE_KPIS_SQL = f"""
SELECT {kpi_select({'cancelled': 'cancelled_flights', 'cancel_rate_pct': 'cancellation_rate_pct',
                    'avg_delay_min': 'avg_departure_delay_min', 'avg_taxi_min': 'avg_taxi_out_min'})}
FROM {_CLEAN}
"""


def _trunc_mean(col: str) -> str:
    s = f"sum({col}) FILTER (WHERE {_OP})"
    n = f"count({col}) FILTER (WHERE {_OP})"
    return (
        f"CAST(CASE WHEN {n} = 0 THEN NULL ELSE (CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * (abs({s}) // {n}) END AS INTEGER)"
    )


HEADLINE_KPIS_INTEGER_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_flights,
  CAST(count(*) FILTER (WHERE is_cancelled = 1) AS BIGINT) AS cancelled_flights,
  {pct("count(*) FILTER (WHERE is_cancelled = 1)", "count(*)")} AS cancellation_rate_pct,
  {_trunc_mean('departure_delay_minutes')} AS avg_departure_delay_min,
  {_trunc_mean('taxi_out_minutes')} AS avg_taxi_out_min,
  {pct(f"count(*) FILTER (WHERE {_ONTIME})", f"count(*) FILTER (WHERE {_OP})")} AS on_time_pct
FROM {_CLEAN}
"""

CARRIER_COMPARISON_SQL = f"""
SELECT dc.carrier_name, dc.carrier_type, {kpi_select()}
FROM {_CLEAN}
JOIN (SELECT carrier_code, regexp_replace(carrier_name, '^\\s+|\\s+$', '', 'g') AS carrier_name, carrier_type
      FROM carrier_ref) dc ON dc.carrier_code = c.carrier_code
GROUP BY dc.carrier_name, dc.carrier_type
ORDER BY total_flights DESC, carrier_name
"""

AIRPORT_COMPARISON_SQL = f"""
SELECT a.airport_code, a.airport_name, {kpi_select()}
FROM {_CLEAN} JOIN airport_ref a ON a.airport_code = c.origin_airport
GROUP BY a.airport_code, a.airport_name
ORDER BY total_flights DESC, airport_code
"""

_CLEAN_DATED = f"{_CLEAN} JOIN ({DIM_DATE_SQL}) dd ON dd.date_key = c.flight_date"

SEASONAL_PATTERN_SQL = f"""
SELECT season, CAST(count(*) AS BIGINT) AS flights,
  {r2('sum(departure_delay_minutes)', 'count(departure_delay_minutes)')} AS avg_delay_min,
  {pct(f'count(*) FILTER (WHERE {_ONTIME})', 'count(*)')} AS on_time_pct
FROM {_CLEAN_DATED} WHERE is_cancelled = 0
GROUP BY season ORDER BY avg_delay_min DESC NULLS LAST, season
"""

MONTHLY_TREND_SQL = f"""
SELECT month_num, month_name, CAST(count(*) AS BIGINT) AS flights,
  {r2('sum(departure_delay_minutes)', 'count(departure_delay_minutes)')} AS avg_delay_min
FROM {_CLEAN_DATED} WHERE is_cancelled = 0
GROUP BY month_num, month_name ORDER BY month_num
"""

HOURLY_PATTERN_SQL = f"""
SELECT TRY_CAST(split_part(scheduled_departure_time, ':', 1) AS INTEGER) AS departure_hour,
  CAST(count(*) AS BIGINT) AS flights,
  {r2('sum(departure_delay_minutes)', 'count(departure_delay_minutes)')} AS avg_delay_min
FROM {_CLEAN} WHERE is_cancelled = 0
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ANNUAL_KPIS_SQL = f"""
SELECT year_num, is_partial_year, {kpi_select()}
FROM {_CLEAN_DATED} GROUP BY year_num, is_partial_year ORDER BY year_num
"""

WEEKDAY_PATTERN_SQL = f"""
SELECT day_of_week, day_name, is_weekend, {kpi_select()}
FROM {_CLEAN_DATED} GROUP BY day_of_week, day_name, is_weekend ORDER BY day_of_week
"""

KPIS_BY_SQL = f"""
SELECT carrier_code, origin_airport, year_num, quarter_num, {kpi_select()}
FROM {_CLEAN_DATED} GROUP BY carrier_code, origin_airport, year_num, quarter_num
ORDER BY carrier_code, origin_airport, year_num, quarter_num
"""

ROUTE_KPIS_SQL = f"""
SELECT origin_airport, destination_airport, {kpi_select()}
FROM {_CLEAN} GROUP BY origin_airport, destination_airport
ORDER BY total_flights DESC, origin_airport, destination_airport
"""

DELAY_CAUSES_SQL = f"""
SELECT CAST(sum(carrier_delay_minutes) AS BIGINT) AS carrier_delay_total,
  CAST(sum(late_aircraft_delay_minutes) AS BIGINT) AS late_aircraft_total,
  CAST(sum(nas_delay_minutes) AS BIGINT) AS nas_delay_total,
  CAST(sum(weather_delay_minutes) AS BIGINT) AS weather_delay_total,
  CAST(sum(security_delay_minutes) AS BIGINT) AS security_delay_total
FROM {_CLEAN} WHERE is_cancelled = 0
"""

DELAY_CAUSE_SHARES_SQL = f"""
WITH t AS (
  SELECT CAST(coalesce(sum(carrier_delay_minutes), 0) AS BIGINT) AS carrier,
    CAST(coalesce(sum(late_aircraft_delay_minutes), 0) AS BIGINT) AS late_aircraft,
    CAST(coalesce(sum(nas_delay_minutes), 0) AS BIGINT) AS nas,
    CAST(coalesce(sum(weather_delay_minutes), 0) AS BIGINT) AS weather,
    CAST(coalesce(sum(security_delay_minutes), 0) AS BIGINT) AS security
  FROM {_CLEAN} WHERE is_cancelled = 0
), l AS (
  SELECT 'carrier' AS cause, carrier AS minutes, carrier + late_aircraft + nas + weather + security AS total FROM t
  UNION ALL SELECT 'late_aircraft', late_aircraft, carrier + late_aircraft + nas + weather + security FROM t
  UNION ALL SELECT 'nas', nas, carrier + late_aircraft + nas + weather + security FROM t
  UNION ALL SELECT 'weather', weather, carrier + late_aircraft + nas + weather + security FROM t
  UNION ALL SELECT 'security', security, carrier + late_aircraft + nas + weather + security FROM t
)
SELECT cause, minutes, {pct('minutes', 'total')} AS share_pct FROM l
"""

METHODOLOGY_COMPARISON_SQL = f"""
SELECT 'exclude_cancelled' AS method,
  {pct(f'count(*) FILTER (WHERE {_ONTIME})', f'count(*) FILTER (WHERE {_OP})')} AS on_time_pct,
  {r2(f'sum(departure_delay_minutes) FILTER (WHERE {_OP})', f'count(departure_delay_minutes) FILTER (WHERE {_OP})')} AS avg_delay_min,
  {pct('count(*) FILTER (WHERE is_cancelled = 1)', 'count(*)')} AS cancellation_rate_pct
FROM {_CLEAN}
UNION ALL
SELECT 'cancelled_as_zero_delay',
  {pct(f'count(*) FILTER (WHERE {_ONTIME} OR is_cancelled = 1)', 'count(*)')},
  {r2('sum(CASE WHEN is_cancelled = 1 THEN 0 ELSE departure_delay_minutes END)',
      'count(CASE WHEN is_cancelled = 1 THEN 0 ELSE departure_delay_minutes END)')},
  {pct('count(*) FILTER (WHERE is_cancelled = 1)', 'count(*)')}
FROM {_CLEAN}
"""

DELAY_DISTRIBUTION_SQL = f"""
WITH op AS (SELECT departure_delay_minutes AS d FROM {_CLEAN} WHERE is_cancelled = 0),
bands AS (
  SELECT * FROM (VALUES ('early', NULL, 0), ('0-14', 0, 15), ('15-29', 15, 30), ('30-59', 30, 60),
                        ('60-119', 60, 120), ('120-239', 120, 240), ('240+', 240, NULL)) b(band, lo, hi)
),
counts AS (
  SELECT band, (SELECT count(*) FROM op WHERE d IS NOT NULL AND (lo IS NULL OR d >= lo) AND (hi IS NULL OR d < hi)) AS n
  FROM bands
  UNION ALL SELECT 'unknown', (SELECT count(*) FROM op WHERE d IS NULL)
)
SELECT band, CAST(n AS BIGINT) AS flights, {pct('n', '(SELECT count(*) FROM op)')} AS share_pct FROM counts
"""

ON_TIME_THRESHOLD_SENSITIVITY_SQL = f"""
SELECT carrier_code, t AS threshold_min, CAST(count(*) AS BIGINT) AS operated,
  {pct('count(*) FILTER (WHERE coalesce(departure_delay_minutes < t, false))', 'count(*)')} AS on_time_pct
FROM {_CLEAN} CROSS JOIN (VALUES (0), (5), (10), (15), (30), (60)) th(t)
WHERE is_cancelled = 0
GROUP BY carrier_code, t ORDER BY carrier_code, t
"""

_ATTRIBUTED = (
    "(coalesce(carrier_delay_minutes, 0) + coalesce(late_aircraft_delay_minutes, 0) + coalesce(nas_delay_minutes, 0)"
    " + coalesce(weather_delay_minutes, 0) + coalesce(security_delay_minutes, 0))"
)

CAUSE_ATTRIBUTION_GAP_SQL = f"""
SELECT carrier_code, CAST(count(*) AS BIGINT) AS delayed_flights,
  CAST(count(*) FILTER (WHERE {_ATTRIBUTED} <> departure_delay_minutes) AS BIGINT) AS mismatched,
  CAST(sum(departure_delay_minutes - {_ATTRIBUTED}) AS BIGINT) AS gap_minutes
FROM {_CLEAN} WHERE is_cancelled = 0 AND departure_delay_minutes >= 15
GROUP BY carrier_code ORDER BY carrier_code
"""

LATE_AIRCRAFT_BY_HOUR_SQL = f"""
SELECT departure_hour, flights, late_aircraft_minutes, attributed_minutes,
  {pct('late_aircraft_minutes', 'attributed_minutes')} AS late_aircraft_share_pct
FROM (
  SELECT TRY_CAST(split_part(scheduled_departure_time, ':', 1) AS INTEGER) AS departure_hour,
    CAST(count(*) AS BIGINT) AS flights,
    CAST(sum(coalesce(late_aircraft_delay_minutes, 0)) AS BIGINT) AS late_aircraft_minutes,
    CAST(sum({_ATTRIBUTED}) AS BIGINT) AS attributed_minutes
  FROM {_CLEAN} WHERE is_cancelled = 0 AND scheduled_departure_time IS NOT NULL
  GROUP BY 1
) h ORDER BY departure_hour
"""

MONTHLY_KPIS_BY_CARRIER_SQL = f"""
SELECT carrier_code, year_num, month_num, {kpi_select()}
FROM {_CLEAN_DATED} GROUP BY carrier_code, year_num, month_num
ORDER BY carrier_code, year_num, month_num
"""

SCHEDULE_RELIABILITY_SQL = f"""
SELECT *, last_held IS NULL AS never_holds FROM (
  SELECT origin_airport, destination_airport, CAST(split_part(scheduled_departure_time, ':', 1) AS INTEGER) AS departure_hour,
    count(*) AS scheduled, count(*) FILTER (WHERE {_OP}) AS operated, count(*) FILTER (WHERE {_ONTIME}) AS on_time,
    {pct(f'count(*) FILTER (WHERE {_OP})', 'count(*)')} AS operated_pct,
    {pct(f'count(*) FILTER (WHERE {_ONTIME})', f'count(*) FILTER (WHERE {_OP})')} AS on_time_pct,
    count(DISTINCT flight_date) AS days, max(flight_date) FILTER (WHERE {_ONTIME}) AS last_held
  FROM {_CLEAN} WHERE scheduled_departure_time IS NOT NULL GROUP BY ALL
) slots
"""

AIRPORT_CONGESTION_SQL = f"""
SELECT origin_airport, neighbours, CAST(count(*) AS BIGINT) AS flights,
  {r2('sum(taxi_out_minutes)', 'count(taxi_out_minutes)')} AS avg_taxi_min,
  {r2('sum(departure_delay_minutes)', 'count(departure_delay_minutes)')} AS avg_delay_min
FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY origin_airport ORDER BY moment
    RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) - 1 AS BIGINT) AS neighbours
  FROM (
    SELECT *, flight_date + CAST(scheduled_departure_time AS TIME) AS moment
    FROM ({CLEAN_DEPARTURES_SQL}) c WHERE is_cancelled = 0 AND scheduled_departure_time IS NOT NULL
  ) timed
) counted GROUP BY origin_airport, neighbours
"""

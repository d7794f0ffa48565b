"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from flightmart import jobs
from flightmart.operators import clean_sql
from flightmart.plans import audits_sql, history_sql, kpis_sql, repairs_sql, rotations_sql
from flightmart.sources import load_files_sql

from table_data import data_dir, duck, norm

CASES = {
    "clean_departures": (jobs.clean_departures, clean_sql.CLEAN_DEPARTURES_SQL),
    "parse_flight_dates": (jobs.parse_flight_dates, clean_sql.PARSE_FLIGHT_DATES_SQL),
    "coerce_numerics": (jobs.coerce_numerics, clean_sql.COERCE_NUMERICS_SQL),
    "flag_cancellations": (jobs.flag_cancellations, clean_sql.FLAG_CANCELLATIONS_SQL),
    "normalize_times": (jobs.normalize_times, clean_sql.NORMALIZE_TIMES_SQL),
    "pad_times": (jobs.pad_times, clean_sql.PAD_TIMES_SQL),
    "validate_times": (jobs.validate_times, clean_sql.VALIDATE_TIMES_SQL),
    "detect_header": (jobs.detect_header, audits_sql.DETECT_HEADER_SQL),
    "source_manifest": (jobs.source_manifest, audits_sql.SOURCE_MANIFEST_SQL),
    "etl_report": (jobs.etl_report, audits_sql.ETL_REPORT_SQL),
    "etl_totals": (jobs.etl_totals, audits_sql.ETL_TOTALS_SQL),
    "value_counts": (jobs.value_counts, audits_sql.VALUE_COUNTS_SQL),
    "dataset_profile": (jobs.dataset_profile, audits_sql.DATASET_PROFILE_SQL),
    "null_profile": (jobs.null_profile, audits_sql.NULL_PROFILE_SQL),
    "time_overflow_audit": (jobs.time_overflow_audit, audits_sql.TIME_OVERFLOW_AUDIT_SQL),
    "time_overflow_examples": (jobs.time_overflow_examples, audits_sql.TIME_OVERFLOW_EXAMPLES_SQL),
    "date_format_audit": (jobs.date_format_audit, audits_sql.DATE_FORMAT_AUDIT_SQL),
    "late_rows_audit": (jobs.late_rows_audit, audits_sql.LATE_ROWS_AUDIT_SQL),
    "duplicate_flight_audit": (jobs.duplicate_flight_audit, audits_sql.DUPLICATE_FLIGHT_AUDIT_SQL),
    "reconcile_load": (jobs.reconcile_load, audits_sql.RECONCILE_LOAD_SQL),
    "tail_utilization": (jobs.tail_utilization, audits_sql.TAIL_UTILIZATION_SQL),
    "worst_cancellation_days": (jobs.worst_cancellation_days, audits_sql.WORST_CANCELLATION_DAYS_SQL),
    "carrier_airport_confounding": (jobs.carrier_airport_confounding, audits_sql.CARRIER_AIRPORT_CONFOUNDING_SQL),
    "headline_kpis": (jobs.headline_kpis, kpis_sql.HEADLINE_KPIS_SQL),
    "headline_kpis_integer": (jobs.headline_kpis_integer, kpis_sql.HEADLINE_KPIS_INTEGER_SQL),
    "carrier_comparison": (jobs.carrier_comparison, kpis_sql.CARRIER_COMPARISON_SQL),
    "airport_comparison": (jobs.airport_comparison, kpis_sql.AIRPORT_COMPARISON_SQL),
    "seasonal_pattern": (jobs.seasonal_pattern, kpis_sql.SEASONAL_PATTERN_SQL),
    "monthly_trend": (jobs.monthly_trend, kpis_sql.MONTHLY_TREND_SQL),
    "hourly_pattern": (jobs.hourly_pattern, kpis_sql.HOURLY_PATTERN_SQL),
    "annual_kpis": (jobs.annual_kpis, kpis_sql.ANNUAL_KPIS_SQL),
    "weekday_pattern": (jobs.weekday_pattern, kpis_sql.WEEKDAY_PATTERN_SQL),
    "kpis_by": (jobs.kpis_by, kpis_sql.KPIS_BY_SQL),
    "route_kpis": (jobs.route_kpis, kpis_sql.ROUTE_KPIS_SQL),
    "delay_causes": (jobs.delay_causes, kpis_sql.DELAY_CAUSES_SQL),
    "delay_cause_shares": (jobs.delay_cause_shares, kpis_sql.DELAY_CAUSE_SHARES_SQL),
    "methodology_comparison": (jobs.methodology_comparison, kpis_sql.METHODOLOGY_COMPARISON_SQL),
    "delay_distribution": (jobs.delay_distribution, kpis_sql.DELAY_DISTRIBUTION_SQL),
    "on_time_threshold_sensitivity": (jobs.on_time_threshold_sensitivity, kpis_sql.ON_TIME_THRESHOLD_SENSITIVITY_SQL),
    "cause_attribution_gap": (jobs.cause_attribution_gap, kpis_sql.CAUSE_ATTRIBUTION_GAP_SQL),
    "late_aircraft_by_hour": (jobs.late_aircraft_by_hour, kpis_sql.LATE_AIRCRAFT_BY_HOUR_SQL),
    "monthly_kpis_by_carrier": (jobs.monthly_kpis_by_carrier, kpis_sql.MONTHLY_KPIS_BY_CARRIER_SQL),
    "delay_propagation": (jobs.delay_propagation, rotations_sql.DELAY_PROPAGATION_SQL),
    "delay_chains": (jobs.delay_chains, rotations_sql.DELAY_CHAINS_SQL),
    "schedule_reliability": (jobs.schedule_reliability, kpis_sql.SCHEDULE_RELIABILITY_SQL),
    "flight_revisions": (jobs.flight_revisions, history_sql.FLIGHT_REVISIONS_SQL),
    "turnaround_times": (jobs.turnaround_times, rotations_sql.TURNAROUND_TIMES_SQL),
    "aircraft_days": (jobs.aircraft_days, rotations_sql.AIRCRAFT_DAYS_SQL),
    "airport_congestion": (jobs.airport_congestion, kpis_sql.AIRPORT_CONGESTION_SQL),
    "repair_and_publish": (jobs.repair_and_publish, repairs_sql.REPAIRED_RECORDS_SQL),
    "dim_carrier": (jobs.dim_carrier, audits_sql.DIM_CARRIER_SQL),
    "dim_airport": (jobs.dim_airport, audits_sql.DIM_AIRPORT_SQL),
    "check_column_constraints": (jobs.check_column_constraints, audits_sql.CHECK_COLUMN_CONSTRAINTS_SQL),
    "check_primary_keys": (jobs.check_primary_keys, audits_sql.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, audits_sql.CHECK_FOREIGN_KEYS_SQL),
    "export_load_csv": (jobs.export_load_csv, load_files_sql.EXPORT_LOAD_CSV_SQL),
    "load_staging": (jobs.load_staging, load_files_sql.LOAD_STAGING_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {
    "carrier_comparison", "airport_comparison", "seasonal_pattern", "monthly_trend", "hourly_pattern",
    "value_counts", "worst_cancellation_days", "time_overflow_examples",
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    base = data_dir(folder)
    df = job(spark, base)
    got = df.collect()
    con = duck(base)
    cur = con.execute(sql)
    expected = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    assert norm(got) == norm(expected)
    if name in ORDERED:
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]

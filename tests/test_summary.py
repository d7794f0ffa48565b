"""The stored KPI summary against reports and counts over the flights themselves."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flightmart.operators.clean import clean_departures
from flightmart.operators.dims import dim_date
from flightmart.plans import kpis, summary
from flightmart.sources.tables import Tables

from table_data import data_dir


@pytest.fixture(scope="module")
def flights(spark):
    t = Tables(spark, data_dir("sf0.001"))
    return clean_departures(t.departures, t.export_files).cache()


def test_every_slice_is_answered_from_merged_loads(spark, flights, scratch):
    dates = dim_date(spark)
    loads = [F.col("record_id") % 3 == i for i in (2, 0, 1)]
    for load in loads:
        summary.add_load(flights.filter(load), dates, scratch)
    slices = [r.asDict() for r in summary.kpi_slices(spark, scratch).collect()]
    keys = summary.SLICE_KEYS
    measures = ["total_flights", "cancelled", "cancel_rate_pct", "avg_delay_min", "avg_taxi_min", "on_time_pct"]
    assert len({tuple(s[k] for k in keys) for s in slices}) == len(slices)
    rows = flights.join(dates, F.col("flight_date") == F.col("date_key")).select(
        *keys, "tail_number", F.when(F.col("is_cancelled") == 0, F.col("departure_delay_minutes")).alias("delay")
    ).toPandas()
    for fixed in (c for n in range(5) for c in combinations(keys, n)):
        found = {tuple(s[k] for k in fixed): s for s in slices if {k for k in keys if s[k] is not None} == set(fixed)}
        if fixed:
            expected = {tuple(r[k] for k in fixed): r for r in kpis.kpis_by(flights, dates, list(fixed)).collect()}
            assert found.keys() == expected.keys()
            assert all(found[k][m] == expected[k][m] for k in found for m in measures)
        groups = rows.groupby(list(fixed)) if fixed else [((), rows)]
        for key, group in groups:
            row, delays = found[tuple(key)], sorted(group["delay"].dropna())
            tails = group["tail_number"].nunique()
            assert abs(row["tails"] - tails) <= 0.05 * tails
            if not delays:
                assert row["p90_delay"] is None
                continue
            rank, n = -(-9 * len(delays) // 10), len(delays)
            low = max(0, int(rank - 0.01 * n) - 1)
            assert row["p90_delay"] in delays[low : int(rank + 0.01 * n)]

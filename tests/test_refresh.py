"""Reports on published loads against the same reports on the flights behind them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightmart.operators.clean import clean_departures
from flightmart.operators.dims import dim_carrier, dim_date
from flightmart.plans import kpis
from flightmart.plans.refresh import published_report
from flightmart.sources.published import PublishedTable
from flightmart.sources.tables import Tables

from table_data import data_dir


@pytest.fixture(scope="module")
def flights(spark):
    t = Tables(spark, data_dir("sf0.001"))
    return clean_departures(t.departures, t.export_files).filter("scheduled_departure_time is not null").cache()


def test_two_newest_published_loads_are_compared(spark, flights, scratch):
    table = PublishedTable(spark, scratch)
    dims = dim_carrier(Tables(spark, data_dir("sf0.001")).carrier_ref), dim_date(spark)
    loads = [flights.limit(5), flights.filter("carrier_code <> 'KV'"), flights]
    for load in loads:
        table.publish(table.stage(load))
    table.stage(flights.limit(1))  # never published
    rows = published_report(spark, scratch, *dims).collect()
    found = {(r.report, r.item, r.measure): (r.value, r.previous, r.change) for r in rows}
    assert len(found) == len(rows)
    for place, load in enumerate((loads[2], loads[1])):
        headline = kpis.headline_kpis(load).first().asDict()
        assert {m: found["headline_kpis", "all", m][place] for m in headline} == headline
        for r in kpis.hourly_pattern(load).collect():
            assert found["hourly_pattern", str(r.departure_hour), "flights"][place] == r.flights
        for r in kpis.monthly_trend(load, dims[1]).collect():
            assert found["monthly_trend", r.month_name, "avg_delay_min"][place] == r.avg_delay_min
    name = spark.read.parquet(f"{data_dir('sf0.001')}/carrier_ref.parquet").filter(F.col("carrier_code") == "KV").first()
    value, previous, change = found["carrier_comparison", f"{name.carrier_name.strip()}/{name.carrier_type}", "total_flights"]
    assert value > 0 and previous is None and change is None


def test_first_load_has_nothing_before_it(spark, flights, scratch):
    table = PublishedTable(spark, scratch)
    dims = dim_carrier(Tables(spark, data_dir("sf0.001")).carrier_ref), dim_date(spark)
    with pytest.raises(FileNotFoundError):
        published_report(spark, scratch, *dims)
    table.publish(table.stage(flights))
    assert {r.previous for r in published_report(spark, scratch, *dims).collect()} == {None}

"""Fact-table reports and integrity checks against SQL statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import checks, planning, reports, silver
from oracle import assert_same

REPORTS = [
    "avg_delay_per_airline_all", "best_airline_per_airport", "carrier_delay_ranking", "busiest_origins",
    "carrier_share_per_airport", "taxi_times_per_airport", "weekday_delay_profile", "rolling_weekly_departures",
    "state_traffic", "carrier_network_size", "route_traffic", "late_share_per_carrier", "late_share_per_origin",
    "daily_departures_per_airport", "monthly_carrier_delay", "delay_cause_averages", "on_time_arrivals_per_carrier",
    "departure_delay_histogram", "idle_airports", "carrier_route_overlap",
]
CHECKS = [
    "fact_key_check", "fact_duplicate_rows", "fact_foreign_key_violations", "fact_rule_violations",
    "measure_quality_profile", "fact_surrogate_ids",
]
CASES = {n: (getattr(reports, f"run_{n}"), getattr(reports, f"{n.upper()}_SQL")) for n in REPORTS}
CASES.update({n: (getattr(checks, f"run_{n}"), getattr(checks, f"{n.upper()}_SQL")) for n in CHECKS})
CASES["airport_peak_takeoffs"] = (planning.run_airport_peak_takeoffs, planning.AIRPORT_PEAK_TAKEOFFS_SQL)
CASES["one_stop_connections"] = (planning.run_one_stop_connections, planning.ONE_STOP_CONNECTIONS_SQL)
CASES["redelivery_lag"] = (silver.run_redelivery_lag, silver.REDELIVERY_LAG_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    run, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same(run(spark, root), sql, root)


def test_shares_sum_to_one(spark, data_dir):
    df = reports.run_carrier_share_per_airport(spark, f"{data_dir}/odd")
    sums = [r[1] for r in df.groupBy("origin_airport_id").sum("share").collect()]
    assert sums and all(abs(s - 1.0) < 1e-9 for s in sums)


def test_histogram_bands_cover_every_row(spark, data_dir):
    root = f"{data_dir}/odd"
    hist = reports.run_departure_delay_histogram(spark, root).groupBy("op_unique_carrier").sum("flights")
    totals = spark.read.parquet(f"{root}/flight_facts.parquet").groupBy("op_unique_carrier").count()
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, totals.collect()))


def test_ways_with_one_stop_are_not_sorted(spark):
    # Flights made up for this test: of two equally fast stops, the smaller code counts.
    legs = [("A", "C", 60), ("C", "B", 40), ("A", "É", 50), ("É", "B", 50), ("A", "B", 90), ("A", "D", 2**31 - 1), ("D", "F", 2**31 - 1)]
    facts = spark.createDataFrame(legs, "origin_airport_id string, dest_airport_id string, crs_elapsed_time int")
    found = planning.one_stop_connections(facts)
    assert sorted(map(tuple, found.collect())) == [("A", "B", "C", 100, 90), ("A", "F", "D", 2**32 - 2, None)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()

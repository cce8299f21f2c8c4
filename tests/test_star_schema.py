"""Raw-row plans and reporting models against SQL statements of the same results."""

from __future__ import annotations

import pytest

from contrail.plans import gold, silver
from oracle import assert_same

CASES = {
    "airport_dimension": (silver.run_airport_dimension, silver.AIRPORT_DIMENSION_SQL),
    "typed_flights": (silver.run_typed_flights, silver.TYPED_FLIGHTS_SQL),
    "silver_flights": (silver.run_silver_flights, silver.SILVER_FLIGHTS_SQL),
    "ingest_stage_counts": (silver.run_ingest_stage_counts, silver.INGEST_STAGE_COUNTS_SQL),
    "airport_label_variants": (silver.run_airport_label_variants, silver.AIRPORT_LABEL_VARIANTS_SQL),
    "airport_key_violations": (silver.run_airport_key_violations, silver.AIRPORT_KEY_VIOLATIONS_SQL),
    "raw_redeliveries": (silver.run_raw_redeliveries, silver.RAW_REDELIVERIES_SQL),
    "raw_null_profile": (silver.run_raw_null_profile, silver.RAW_NULL_PROFILE_SQL),
    "raw_source_probe": (silver.run_raw_source_probe, silver.RAW_SOURCE_PROBE_SQL),
    "cancellation_rates": (silver.run_cancellation_rates, silver.CANCELLATION_RATES_SQL),
    "airport_dim_reconciliation": (silver.run_airport_dim_reconciliation, silver.AIRPORT_DIM_RECONCILIATION_SQL),
    "rejected_rule_breakdown": (silver.run_rejected_rule_breakdown, silver.REJECTED_RULE_BREAKDOWN_SQL),
    "top_airports": (gold.run_top_airports, gold.TOP_AIRPORTS_SQL),
    "top_airports_ordered": (gold.run_top_airports_ordered, gold.TOP_AIRPORTS_ORDERED_SQL),
    "top5_airports_flights": (gold.run_top5_airports_flights, gold.TOP5_AIRPORTS_FLIGHTS_SQL),
    "flights_late_binary": (gold.run_flights_late_binary, gold.FLIGHTS_LATE_BINARY_SQL),
    "avg_delay_per_airline": (gold.run_avg_delay_per_airline, gold.AVG_DELAY_PER_AIRLINE_SQL),
    "airline_delay_order": (gold.run_airline_delay_order, gold.AIRLINE_DELAY_ORDER_SQL),
    "least_delay_airline_per_airport": (gold.run_least_delay_airline_per_airport,
                                        gold.LEAST_DELAY_AIRLINE_PER_AIRPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    run, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same(run(spark, root), sql, root)


def test_source_probe_lists_every_column(spark, data_dir):
    out = silver.run_raw_source_probe(spark, f"{data_dir}/sf0.001").collect()
    assert len(out) == 35 and all(r.present for r in out)

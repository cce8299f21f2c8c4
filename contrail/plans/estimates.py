"""Approximate summaries with bounded error: distinct counts, percentiles, heavy routes.

Each is a single aggregation whose per-group state is a fixed-size sketch
(HyperLogLog++ for distinct counts, a quantile summary for percentiles),
merged across tasks, so memory per group does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import tables

CARRIER = "op_unique_carrier"

# Relative standard deviation of the distinct-count sketch (1%, well inside 5%).
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / PERCENTILE_ACCURACY (0.01% of n).
PERCENTILE_ACCURACY = 10_000
# A heavy route carries at least this share of all flights with both ends known.
HEAVY_SHARE = 0.002


def approx_distinct_flight_numbers(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct flight numbers per carrier (exact text comparison)."""
    known = facts.filter(F.col("op_carrier_fl_num").isNotNull())
    return known.groupBy(CARRIER).agg(
        F.approx_count_distinct("op_carrier_fl_num", rsd).cast("double").alias("flight_numbers"))


def approx_delay_percentiles(facts: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per carrier.

    Each result is a delay value that occurs for the carrier, within a rank
    error of ``n / accuracy``.
    """
    known = facts.filter(F.col("dep_delay").isNotNull())
    out = known.groupBy(CARRIER).agg(
        F.percentile_approx("dep_delay", [0.5, 0.9], accuracy).alias("__p"))
    return out.select(CARRIER, F.col("__p")[0].cast("int").alias("p50"), F.col("__p")[1].cast("int").alias("p90"))


def approx_heavy_routes(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights with both ends known.

    Routes are counted with map-side partial aggregation, so the shuffle holds
    one row per route per task; the number of routes is bounded by the square
    of the airport count, not by the flights. The counts are exact, which is
    within any error the report allows.
    """
    legs = facts.filter(F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
    counts = legs.groupBy("origin_airport_id", "dest_airport_id").agg(F.count(F.lit(1)).alias("flights"))
    total = counts.agg(F.sum("flights")).first()[0] or 0
    heavy = counts.filter(F.col("flights") >= F.lit(share * total))
    return heavy.select("origin_airport_id", "dest_airport_id", F.col("flights").cast("double"))


def run_approx_distinct_flight_numbers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_flight_numbers(tables.flight_facts(spark, root))


def run_approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_delay_percentiles(tables.flight_facts(spark, root))


def run_approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_routes(tables.flight_facts(spark, root))

"""The five reporting models over the star schema, and their ordered views.

Dependency order: ``top_airports`` and ``flights_late_binary`` read the fact
and dimension tables; ``top5_airports_flights`` reads ``top_airports``;
``avg_delay_per_airline`` and ``least_delay_airline_per_airport`` read
``top5_airports_flights`` only (so they cover the five busiest airports, not
all flights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.scalars import concat_label, threshold_flag
from contrail.operators.cleaning import stack_roles
from contrail.operators.relational import (
    avg_by_key,
    avg_by_keys,
    best_per_group,
    dimension_lookup,
    semi_join_in,
    top_k,
    with_position,
)
from contrail.plans import tables

TOP_K = 5


def airport_traffic(facts: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code from one scan of the facts.

    Each fact row yields two ``(role, airport)`` rows; one aggregation then
    counts both roles. A count is null (not 0) when the airport has no
    flights in that role. Partial aggregation keeps the shuffle at one row
    per airport per task, so a hub airport does not skew it.
    """
    legs = stack_roles(facts, [{"origin_airport_id": "airport"}, {"dest_airport_id": "airport"}], role_col="role")
    counts = legs.filter(F.col("airport").isNotNull()).groupBy("airport").agg(
        F.count_if(F.col("role") == "origin_airport_id").alias("flight_from"),
        F.count_if(F.col("role") == "dest_airport_id").alias("flight_to"),
    )
    return counts.select("airport", F.nullif("flight_from", F.lit(0)).alias("flight_from"),
                         F.nullif("flight_to", F.lit(0)).alias("flight_to"))


def located(traffic: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows per ``airport`` with its location; unknown airports drop."""
    dim = airports.select(F.col("id"), concat_label("city", "state").alias("location"))
    return dimension_lookup(traffic, dim, "airport", "id")


def top_airports(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and location of every known airport in the facts; no limit."""
    joined = located(airport_traffic(facts), airports)
    return joined.select(
        "airport", "location",
        F.coalesce(F.col("flight_from"), F.lit(0)).cast("bigint").alias("flights_from"),
        F.coalesce(F.col("flight_to"), F.lit(0)).cast("bigint").alias("flights_to"),
    )


def top_airports_ordered(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """``top_airports`` with its presentation order as ``position``.

    The order uses the counts before zero-filling, descending with a missing
    count first, so airports with arrivals only lead; ties go to the smaller
    code.
    """
    joined = located(airport_traffic(facts), airports)
    order = [F.desc_nulls_first("flight_from"), F.desc_nulls_first("flight_to"), F.asc("airport")]
    ranked = with_position(joined, order)
    return ranked.select(
        "airport", "location",
        F.coalesce(F.col("flight_from"), F.lit(0)).cast("bigint").alias("flights_from"),
        F.coalesce(F.col("flight_to"), F.lit(0)).cast("bigint").alias("flights_to"),
        "position",
    )


def busiest(top: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` airports with the most departures; a tie goes to the smaller code."""
    return top_k(top, [F.desc("flights_from"), F.asc("airport")], k).select("airport")


def top5_airports_flights(facts: DataFrame, top: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every fact row leaving one of the ``k`` busiest airports, columns unchanged.

    The picked codes (``k`` rows) are broadcast, so the fact table is
    filtered where it lies, with no shuffle.
    """
    return semi_join_in(facts, busiest(top, k), "origin_airport_id", "airport", bounded=True)


def flights_late_binary(facts: DataFrame) -> DataFrame:
    """Every fact row plus ``is_late``: 1 when ``dep_delay`` is above 0, else 0."""
    return facts.withColumn("is_late", threshold_flag("dep_delay", 0))


def avg_delay_per_airline(top5: DataFrame) -> DataFrame:
    """Mean departure delay per carrier over the given (top-five) flights."""
    return avg_by_key(top5, "op_unique_carrier", "dep_delay", "average_departure_delay") \
        .withColumnRenamed("op_unique_carrier", "airline_code")


def airline_delay_order(top5: DataFrame) -> DataFrame:
    """``avg_delay_per_airline`` ranked worst first, as ``position``."""
    order = [F.desc_nulls_first("average_departure_delay"), F.asc("airline_code")]
    return with_position(avg_delay_per_airline(top5), order)


def least_delay_airline_per_airport(top5: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure airport of the given flights, the carrier with the lowest mean delay.

    A null mean ranks after every number and a tie goes to the smaller
    carrier code, so there is exactly one row per airport.
    """
    return least_delayed(avg_by_keys(top5, ["origin_airport_id", "op_unique_carrier"], "dep_delay", "avg_dep_delay"), airports)


def least_delayed(means: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure airport, the carrier with the lowest of the given mean delays, with the airport's location."""
    best = best_per_group(means, ["origin_airport_id"],
                          [F.asc_nulls_last("avg_dep_delay"), F.asc("op_unique_carrier")])
    dim = airports.select("id", concat_label("city", "state").alias("location"))
    joined = dimension_lookup(best, dim, "origin_airport_id", "id")
    return joined.select(
        F.col("origin_airport_id").alias("airport"), "location",
        F.col("op_unique_carrier").alias("airline"),
        F.col("avg_dep_delay").alias("average_departure_delay"),
    )


# --------------------------------------------------------------------------
# Reports over a directory of tables (fact and dimension as stored)
# --------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.flight_facts(spark, root), tables.airport_dim(spark, root)


def _top5(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    facts, dim = _inputs(spark, root)
    return top5_airports_flights(facts, top_airports(facts, dim)), dim


def run_top_airports(spark: SparkSession, root: str) -> DataFrame:
    return top_airports(*_inputs(spark, root))


def run_top_airports_ordered(spark: SparkSession, root: str) -> DataFrame:
    return top_airports_ordered(*_inputs(spark, root))


def run_top5_airports_flights(spark: SparkSession, root: str) -> DataFrame:
    return _top5(spark, root)[0]


def run_flights_late_binary(spark: SparkSession, root: str) -> DataFrame:
    return flights_late_binary(tables.flight_facts(spark, root))


def run_avg_delay_per_airline(spark: SparkSession, root: str) -> DataFrame:
    return avg_delay_per_airline(_top5(spark, root)[0])


def run_airline_delay_order(spark: SparkSession, root: str) -> DataFrame:
    return airline_delay_order(_top5(spark, root)[0])


def run_least_delay_airline_per_airport(spark: SparkSession, root: str) -> DataFrame:
    return least_delay_airline_per_airport(*_top5(spark, root))


# --------------------------------------------------------------------------
# The same results in SQL
# --------------------------------------------------------------------------

# Both ends of every flight, counted per airport that the dimension knows.
TOP_AIRPORTS_SQL = """
SELECT id AS airport, any_value(city || ', ' || state) AS location,
       count(*) FILTER (departs) AS flights_from, count(*) FILTER (NOT departs) AS flights_to
FROM (SELECT unnest([origin_airport_id, dest_airport_id]) AS id, unnest([true, false]) AS departs FROM flight_facts)
JOIN airport_dim USING (id) GROUP BY id
"""

# Airports without departures come first, then those with most; the same for arrivals.
TOP_AIRPORTS_ORDERED_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY flights_from > 0, flights_from DESC, flights_to > 0, flights_to DESC, airport)
               AS INTEGER) AS position
FROM ({TOP_AIRPORTS_SQL})
"""

TOP5_AIRPORTS_FLIGHTS_SQL = f"""
WITH top AS ({TOP_AIRPORTS_SQL}),
picked AS (SELECT airport FROM top ORDER BY flights_from DESC, airport ASC LIMIT 5)
SELECT * FROM flight_facts WHERE origin_airport_id IN (SELECT airport FROM picked)
"""

FLIGHTS_LATE_BINARY_SQL = """
SELECT *, CAST(CASE WHEN dep_delay > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late FROM flight_facts
"""

AVG_DELAY_PER_AIRLINE_SQL = f"""
SELECT op_unique_carrier AS airline_code, avg(dep_delay) AS average_departure_delay
FROM ({TOP5_AIRPORTS_FLIGHTS_SQL}) GROUP BY op_unique_carrier
"""

AIRLINE_DELAY_ORDER_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY average_departure_delay DESC NULLS FIRST, airline_code ASC) AS INTEGER)
          AS position
FROM ({AVG_DELAY_PER_AIRLINE_SQL})
"""

LEAST_DELAY_AIRLINE_PER_AIRPORT_SQL = f"""
SELECT DISTINCT ON (airport) id AS airport, city || ', ' || state AS location, op_unique_carrier AS airline,
       avg(dep_delay) AS average_departure_delay
FROM ({TOP5_AIRPORTS_FLIGHTS_SQL.replace("SELECT *", "SELECT origin_airport_id, op_unique_carrier, dep_delay")}) AS flights
JOIN airport_dim ON id = origin_airport_id GROUP BY id, city, state, op_unique_carrier
ORDER BY airport, average_departure_delay NULLS LAST, airline
"""

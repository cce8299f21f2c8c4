"""Route-network metrics over the stored flights.

The network's size is set by the airports and routes, not by the number of
flights: the fact table is reduced to distinct directed routes with flight
counts in one aggregation, and the iterative algorithms run on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import bfs_levels, connected_components, pagerank
from contrail.operators.relational import top_k
from contrail.plans import tables

ORIGIN = "origin_airport_id"
DEST = "dest_airport_id"


def route_edges(facts: DataFrame) -> DataFrame:
    """Directed routes with both ends known, weighted by their flight count."""
    legs = facts.filter(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull())
    return legs.groupBy(F.col(ORIGIN).alias("src"), F.col(DEST).alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def airports_in_network(facts: DataFrame) -> DataFrame:
    """Every non-null code that appears as an origin or a destination."""
    ends = facts.select(F.inline(F.array(F.struct(F.col(ORIGIN).alias("node")), F.struct(F.col(DEST).alias("node")))))
    return ends.filter(F.col("node").isNotNull()).distinct()


def route_components(facts: DataFrame) -> DataFrame:
    """Each airport with the smallest code of its group of connected airports."""
    labels = connected_components(route_edges(facts), airports_in_network(facts))
    return labels.select(F.col("node").alias("airport"), "component")


def busiest_origin(facts: DataFrame) -> DataFrame:
    """One row: the origin with the most flights, ties to the smaller code."""
    counts = facts.filter(F.col(ORIGIN).isNotNull()).groupBy(F.col(ORIGIN).alias("node")).agg(
        F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("node")], 1).select("node")


def hops_from_hub(facts: DataFrame) -> DataFrame:
    """Fewest flight legs from the busiest departure airport to each reachable airport."""
    levels = bfs_levels(route_edges(facts), busiest_origin(facts))
    return levels.select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def airport_pagerank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each airport, edges weighted by flight counts."""
    ranks = pagerank(route_edges(facts), airports_in_network(facts), damping=damping)
    return ranks.select(F.col("node").alias("airport"), "score")


def run_route_components(spark: SparkSession, root: str) -> DataFrame:
    return route_components(tables.flight_facts(spark, root))


def run_hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    return hops_from_hub(tables.flight_facts(spark, root))


def run_airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return airport_pagerank(tables.flight_facts(spark, root))


# Reachability in SQL. Recursive unions keep distinct (node, hops) pairs and
# stop at the node count, so cycles end; the least hops per node is the answer.
_EDGES_SQL = """
e AS (SELECT DISTINCT origin_airport_id AS src, dest_airport_id AS dst FROM flight_facts
      WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL),
v AS (SELECT origin_airport_id AS node FROM flight_facts WHERE origin_airport_id IS NOT NULL
      UNION SELECT dest_airport_id FROM flight_facts WHERE dest_airport_id IS NOT NULL),
n AS (SELECT count(*) AS c FROM v)"""

HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE hub AS (
  SELECT origin_airport_id AS node FROM flight_facts WHERE origin_airport_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, origin_airport_id ASC LIMIT 1),
{_EDGES_SQL},
walk(node, hops) AS (
  SELECT node, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node WHERE w.hops < (SELECT c FROM n))
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""

ROUTE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL.strip()},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(start, node) AS (
  SELECT node, node FROM v
  UNION
  SELECT r.start, u.b FROM reach r JOIN u ON u.a = r.node)
SELECT start AS airport, min(node) AS component FROM reach GROUP BY start
"""

"""Reports for planning capacity and connections.

``airport_peak_takeoffs`` finds each airport's busiest hour in the raw landing
rows; ``one_stop_connections`` finds the fastest way with one stop between two
airports in the stored flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.scalars import parse_date, to_int
from contrail.operators.relational import with_position
from contrail.plans import tables
from contrail.plans.silver import completed_flights

PERIOD_MINUTES = 60
#: More than there are airports; the sum of two times, multiplied by it, fits 64 bits.
STOPS = 1 << 30


def airport_peak_takeoffs(raw: DataFrame) -> DataFrame:
    """Per origin, the most takeoffs within 60 minutes and when the earliest such period began.

    A takeoff happens at the scheduled departure plus delay plus taxi time, by
    the wall clock. Deliveries of one flight with the same takeoff minute count
    once. Rows without one of these values, or with a negative taxi time, are
    left out. The window runs over counts per minute, so an airport's share of
    the rows does not matter, only the number of minutes in the data.
    """
    known = completed_flights(raw).dropna(subset=["crs_dep_time", "dep_delay", "taxi_out"])
    clock, taxi = to_int("crs_dep_time"), to_int("taxi_out")
    minute = F.unix_date(parse_date("fl_date")).cast("long") * 1440 + F.floor(clock / 100) * 60 + clock % 100 \
        + to_int("dep_delay") + taxi
    flight = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest"]
    takeoffs = known.filter(taxi >= 0).select(*flight, minute.alias("minute")).distinct()
    within = Window.partitionBy("origin").orderBy("minute").rangeBetween(0, PERIOD_MINUTES - 1)
    periods = takeoffs.groupBy("origin", "minute").agg(F.count("*").alias("n")) \
        .select("origin", F.sum("n").over(within).alias("takeoffs"), "minute")
    busiest = periods.groupBy("origin").agg(F.max(F.struct("takeoffs", (-F.col("minute")).alias("before"))).alias("peak"))
    start = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - make_dt_interval(0, 0, cast(peak.before as int))")
    return busiest.select("origin", F.col("peak.takeoffs").alias("takeoffs"), start.alias("starts_at"))


def one_stop_connections(facts: DataFrame) -> DataFrame:
    """Fastest connection with one stop for every ordered pair of airports, beside the nonstop time.

    A leg takes the least scheduled time of its flights; the time between the
    two flights is left out. Flights are reduced to one row per route first,
    so the join grows with the route network and not with the flights.

    Total time and stop are compared as one number, with airports numbered in the order of
    their codes. So each task keeps one number per pair of airports, instead of sorting all ways.
    """
    a, b = F.col("origin_airport_id"), F.col("dest_airport_id")
    legs = facts.filter((a != b) & (F.col("crs_elapsed_time") >= 0)) \
        .groupBy(a.alias("origin"), b.alias("dest")).agg(F.min("crs_elapsed_time").alias("minutes"))
    first = legs.select("origin", F.col("dest").alias("via"), F.col("minutes").cast("bigint").alias("first"))
    stops = with_position(legs.select(F.col("origin").alias("via")).distinct(), [F.col("via")], "number")
    second = legs.select(F.col("origin").alias("via"), "dest", F.col("minutes").alias("second")).join(stops, "via")
    way = (F.col("first") + F.col("second")) * STOPS + F.col("number")
    best = first.join(second, "via").filter(F.col("origin") != F.col("dest")).groupBy("origin", "dest").agg(F.min(way).alias("way"))
    return best.withColumn("number", (F.col("way") % STOPS).cast("int")).join(stops, "number") \
        .join(legs, ["origin", "dest"], "left").select(
            "origin", "dest", "via", F.shiftright("way", 30).alias("one_stop_minutes"), F.col("minutes").alias("nonstop_minutes"))


def run_airport_peak_takeoffs(spark: SparkSession, root: str) -> DataFrame:
    return airport_peak_takeoffs(tables.flight_rows(spark, root))


def run_one_stop_connections(spark: SparkSession, root: str) -> DataFrame:
    return one_stop_connections(tables.flight_facts(spark, root))


# --------------------------------------------------------------------------
# The same results in SQL
# --------------------------------------------------------------------------

AIRPORT_PEAK_TAKEOFFS_SQL = """
WITH t AS (
  SELECT DISTINCT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest,
         CAST(fl_date AS TIMESTAMP) + to_minutes(CAST(
           CAST(crs_dep_time AS INT) // 100 * 60 + CAST(crs_dep_time AS INT) % 100
           + trunc(CAST(dep_delay AS DOUBLE)) + trunc(CAST(taxi_out AS DOUBLE)) AS BIGINT)) AS minute
  FROM flight_rows
  WHERE CAST(cancelled AS DOUBLE) = 0 AND CAST(diverted AS DOUBLE) = 0 AND crs_dep_time IS NOT NULL
    AND dep_delay IS NOT NULL AND trunc(CAST(taxi_out AS DOUBLE)) >= 0),
p AS (
  SELECT origin, minute, count(*) OVER (PARTITION BY origin ORDER BY minute
                                    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS n
  FROM t)
SELECT origin, max(n) AS takeoffs, arg_max(minute, (n, -epoch(minute))) AS starts_at FROM p GROUP BY origin
"""

ONE_STOP_CONNECTIONS_SQL = """
WITH leg AS (
  SELECT origin_airport_id AS a, dest_airport_id AS b, min(crs_elapsed_time) AS m FROM flight_facts
  WHERE origin_airport_id <> dest_airport_id AND crs_elapsed_time >= 0 GROUP BY ALL),
ranked AS (
  SELECT x.a AS origin, y.b AS dest, x.b AS via, CAST(x.m AS BIGINT) + y.m AS total,
         row_number() OVER (PARTITION BY x.a, y.b ORDER BY CAST(x.m AS BIGINT) + y.m, x.b) AS place
  FROM leg x JOIN leg y ON x.b = y.a WHERE x.a <> y.b)
SELECT origin, dest, via, total AS one_stop_minutes, leg.m AS nonstop_minutes
FROM ranked LEFT JOIN leg ON leg.a = origin AND leg.b = dest WHERE place = 1
"""

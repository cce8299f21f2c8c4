"""Reports on disrupted travel from the raw landing rows: broken connections and rebooking after cancellations.

Times are minutes since 1970 by the wall clock. Both reports first count or reduce flights
per minute, so what they join and sort grows with the minutes in the data, and not with the
flights of a busy hub.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.scalars import parse_date, reads_as, to_int
from contrail.operators.cleaning import fence
from contrail.plans import tables
from contrail.plans.silver import completed_flights

# Minutes from planned arrival to planned departure within which two flights connect.
SHORTEST_CONNECTION, LONGEST_CONNECTION = 30, 180
# Planned departures are joined in stretches of this many minutes; a flight's connections lie in at most two.
STRETCH = LONGEST_CONNECTION - SHORTEST_CONNECTION + 1

FLIGHT = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]


def _planned(clock: str) -> Column:
    """Minute of a planned time ``hhmm``, written without leading zeros, on the flight date."""
    time = to_int(clock)
    return F.unix_date(parse_date("fl_date")).cast("long") * 1440 + F.floor(time / 100) * 60 + time % 100


def missed_connections(raw: DataFrame) -> DataFrame:
    """Per airport and carrier, planned connections between two flights and how many broke.

    A connection is a flight that arrives and one of the same carrier that leaves 30 to 180
    minutes later by plan, but not back to where the first came from. It is missed if the second
    really left less than 30 minutes after the first arrived. Repeated deliveries of a flight
    count once; flights without planned times or delays are left out.

    Connections are counted from the numbers of flights with equal times. Those that lead back
    are counted alike, per airport at the other end, and subtracted.
    """
    known = completed_flights(raw).dropna(subset=["crs_dep_time", "crs_arr_time", "dep_delay", "arr_delay"])
    # The first fence keeps times from being parsed again; behind the second, all four uses below read
    # the same shuffled flights instead of the raw rows.
    next_day = F.when(F.col("arrival") < F.col("departure"), 1440).otherwise(0)
    timed = known.select(*FLIGHT, "crs_arr_time", _planned("crs_dep_time").alias("departure"),
                         _planned("crs_arr_time").alias("arrival"), to_int("dep_delay").alias("dep_delay"), to_int("arr_delay").alias("arr_delay"))
    flights = fence(fence(timed).distinct().withColumn("arrival", F.col("arrival") + next_day))
    arriving = flights.select(F.col("dest").alias("airport"), F.col("origin").alias("other"), "op_unique_carrier",
                              "arrival", (F.col("arrival") + F.col("arr_delay")).alias("arrived"))
    leaving = flights.select(F.col("origin").alias("airport"), F.col("dest").alias("other"), "op_unique_carrier",
                             "departure", (F.col("departure") + F.col("dep_delay")).alias("left"))

    def pairs(keys: list[str], sign: int) -> DataFrame:
        stretch = lambda minute: F.floor(minute / STRETCH)
        first = arriving.groupBy(*keys, "arrival", "arrived").agg(F.count("*").alias("n")).withColumn(
            "stretch", F.explode(F.array_distinct(F.array(stretch(F.col("arrival") + SHORTEST_CONNECTION),
                                                          stretch(F.col("arrival") + LONGEST_CONNECTION)))))
        second = leaving.groupBy(*keys, "departure", "left").agg((F.count("*") * sign).alias("m")) \
            .withColumn("stretch", stretch(F.col("departure")))
        wait, both = F.col("departure") - F.col("arrival"), F.col("n") * F.col("m")
        # Either side has nearly as many rows as there are flights, which file sizes do not tell; so neither is broadcast.
        return first.join(second.hint("merge"), [*keys, "stretch"]).filter(wait.between(SHORTEST_CONNECTION, LONGEST_CONNECTION)) \
            .groupBy("airport", "op_unique_carrier").agg(
                F.sum(both).alias("connections"),
                F.sum(F.when(F.col("left") < F.col("arrived") + SHORTEST_CONNECTION, both).otherwise(0)).alias("missed"))

    hub = ["airport", "op_unique_carrier"]
    return pairs(hub, 1).unionByName(pairs([*hub, "other"], -1)).groupBy(*hub).agg(
        F.sum("connections").alias("connections"), F.sum("missed").alias("missed")).filter("connections > 0")


def cancelled_flight_rebooking(raw: DataFrame) -> DataFrame:
    """For every cancelled flight, the next flight of any carrier that left on its route, and the wait.

    The next flight is the one that really left first at or after the planned departure, however
    much later; of several, the one with the smallest carrier and then flight number (null last).
    Without one, its columns are null. Cancelled flights without a planned departure are left out,
    and repeated deliveries of one count once.
    """
    route = ["origin", "dest"]
    cancelled = raw.filter(reads_as("cancelled", 1)).dropna(subset=["crs_dep_time"]).select(*FLIGHT).distinct() \
        .withColumn("minute", _planned("crs_dep_time"))
    number = F.col("op_carrier_fl_num")
    left = completed_flights(raw).dropna(subset=["crs_dep_time", "dep_delay"]).select(
        *route, (_planned("crs_dep_time") + to_int("dep_delay")).alias("minute"),
        F.struct(F.col("op_unique_carrier").alias("carrier"), number.isNull().alias("unnumbered"), number.alias("number")).alias("flight"))
    first = left.groupBy(*route, "minute").agg(F.min("flight").alias("flight"))

    # One row per route and minute with a departure or a cancelled one, read from the latest to the earliest.
    moments = first.join(cancelled.select(*route, "minute").distinct(), [*route, "minute"], "full")
    later = Window.partitionBy(*route).orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, 0)
    departure = F.when(F.col("flight").isNotNull(), F.struct("flight", F.col("minute").alias("left")))
    following = moments.select(*route, "minute", F.last(departure, ignorenulls=True).over(later).alias("next"))
    return cancelled.join(following, [*route, "minute"], "left").select(
        *FLIGHT, F.col("next.flight.carrier").alias("next_carrier"), F.col("next.flight.number").alias("next_fl_num"),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, cast(next.left as int))").alias("left_at"),
        (F.col("next.left") - F.col("minute")).alias("wait_minutes"))


def run_missed_connections(spark: SparkSession, root: str) -> DataFrame:
    return missed_connections(tables.flight_rows(spark, root))


def run_cancelled_flight_rebooking(spark: SparkSession, root: str) -> DataFrame:
    return cancelled_flight_rebooking(tables.flight_rows(spark, root))


# --------------------------------------------------------------------------
# The same results in SQL
# --------------------------------------------------------------------------

def _at(clock: str) -> str:
    return (f"CAST(fl_date AS TIMESTAMP) + to_minutes(CAST(CAST({clock} AS INT) // 100 * 60 + CAST({clock} AS INT) % 100 AS BIGINT))")


def _delay(column: str) -> str:
    return f"to_minutes(CAST(trunc(CAST({column} AS DOUBLE)) AS BIGINT))"


MISSED_CONNECTIONS_SQL = f"""
WITH f AS (
  SELECT DISTINCT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, crs_arr_time,
         {_at('crs_dep_time')} AS leaves, {_delay('dep_delay')} AS dep, {_delay('arr_delay')} AS arr,
         {_at('crs_arr_time')} + to_days(CAST(CAST(crs_arr_time AS INT) < CAST(crs_dep_time AS INT) AS INT)) AS arrives
  FROM flight_rows
  WHERE CAST(cancelled AS DOUBLE) = 0 AND CAST(diverted AS DOUBLE) = 0 AND crs_dep_time IS NOT NULL
    AND crs_arr_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT a.dest AS airport, a.op_unique_carrier, count(*) AS connections,
       count(*) FILTER (WHERE b.leaves + b.dep < a.arrives + a.arr + INTERVAL {SHORTEST_CONNECTION} MINUTE) AS missed
FROM f a JOIN f b ON a.dest = b.origin AND a.op_unique_carrier = b.op_unique_carrier AND a.origin <> b.dest
 AND b.leaves BETWEEN a.arrives + INTERVAL {SHORTEST_CONNECTION} MINUTE AND a.arrives + INTERVAL {LONGEST_CONNECTION} MINUTE
GROUP BY ALL
"""

CANCELLED_FLIGHT_REBOOKING_SQL = f"""
WITH c AS (
  SELECT DISTINCT {', '.join(FLIGHT)}, {_at('crs_dep_time')} AS planned
  FROM flight_rows WHERE CAST(cancelled AS DOUBLE) = 1 AND crs_dep_time IS NOT NULL),
d AS (
  SELECT origin, dest, op_unique_carrier AS carrier, op_carrier_fl_num AS number,
         {_at('crs_dep_time')} + {_delay('dep_delay')} AS left_at
  FROM flight_rows
  WHERE CAST(cancelled AS DOUBLE) = 0 AND CAST(diverted AS DOUBLE) = 0 AND crs_dep_time IS NOT NULL AND dep_delay IS NOT NULL)
SELECT {', '.join('c.' + name for name in FLIGHT)}, d.carrier AS next_carrier, d.number AS next_fl_num, d.left_at,
       date_diff('minute', planned, d.left_at) AS wait_minutes
FROM c LEFT JOIN d ON c.origin = d.origin AND c.dest = d.dest AND d.left_at >= planned
QUALIFY row_number() OVER (PARTITION BY {', '.join('c.' + name for name in FLIGHT)}
                           ORDER BY d.left_at, d.carrier, d.number NULLS LAST) = 1
"""

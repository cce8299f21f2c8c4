"""Traffic and delay reports over the stored fact table (and the airport dimension).

All of them are aggregations that Spark runs as partial aggregates on each
task followed by one shuffle of at most one row per group per task, so a hub
airport or a dominant carrier does not skew them. Where a report joins the
dimension, the fact side is aggregated first and the join sees one row per
airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.scalars import concat_label
from contrail.operators.cleaning import stack_roles
from contrail.operators.relational import avg_by_keys, best_per_group, rank_in_group, top_k, with_position
from contrail.plans import tables
from contrail.plans.schemas import DELAY_CAUSES

ORIGIN = "origin_airport_id"
DEST = "dest_airport_id"
CARRIER = "op_unique_carrier"


def _late(col: str = "dep_delay"):
    return F.col(col) > 0


def _n():
    return F.count(F.lit(1))


def carrier_delay_summary(facts: DataFrame) -> DataFrame:
    """Per carrier: flights (repeats included) and mean departure delay."""
    out = facts.groupBy(F.col(CARRIER).alias("airline_code")).agg(
        _n().alias("flights"), F.avg(F.col("dep_delay").cast("double")).alias("average_departure_delay"))
    return out.select("airline_code", F.col("flights").cast("bigint"), "average_departure_delay")


def origin_carrier_means(facts: DataFrame) -> DataFrame:
    """Per (origin, carrier) with a non-null origin: flights and mean departure delay."""
    return facts.filter(F.col(ORIGIN).isNotNull()).groupBy(ORIGIN, CARRIER).agg(
        _n().cast("bigint").alias("flights"),
        F.avg(F.col("dep_delay").cast("double")).alias("average_departure_delay"))


def carrier_delay_ranking(facts: DataFrame) -> DataFrame:
    """Every carrier at every departure airport, ranked by mean delay (null last)."""
    ranked = rank_in_group(origin_carrier_means(facts), [ORIGIN],
                           [F.asc_nulls_last("average_departure_delay"), F.asc(CARRIER)], "airline_rank")
    return ranked.select(ORIGIN, CARRIER, "flights", "average_departure_delay", "airline_rank")


def best_airline_per_airport(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """For every known departure airport, the carrier with the lowest mean delay.

    Facts are aggregated per (origin, carrier) before meeting the dimension,
    so the join and the rank see one row per pair.
    """
    known = airports.select(F.col("id"), concat_label("city", "state").alias("location"))
    means = avg_by_keys(facts.filter(F.col(ORIGIN).isNotNull()), [ORIGIN, CARRIER], "dep_delay", "avg_dep_delay")
    located = means.join(known, means[ORIGIN] == known["id"], "inner")
    best = best_per_group(located, [ORIGIN], [F.asc_nulls_last("avg_dep_delay"), F.asc(CARRIER)])
    return best.select(F.col(ORIGIN).alias("airport"), "location", F.col(CARRIER).alias("airline"),
                       F.col("avg_dep_delay").alias("average_departure_delay"))


def busiest_origins(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes with the most departures, ties to the smaller code, with position."""
    counts = facts.filter(F.col(ORIGIN).isNotNull()).groupBy(F.col(ORIGIN).alias("airport")).agg(
        _n().cast("bigint").alias("flights_from"))
    order = [F.desc("flights_from"), F.asc("airport")]
    return with_position(top_k(counts, order, k), order)


def carrier_share_per_airport(facts: DataFrame) -> DataFrame:
    """Each carrier's share of the departures at each departure airport."""
    pairs = facts.filter(F.col(ORIGIN).isNotNull()).groupBy(ORIGIN, CARRIER).agg(_n().cast("bigint").alias("flights"))
    total = F.sum("flights").over(Window.partitionBy(ORIGIN))
    return pairs.withColumn("share", F.col("flights") / total)


def taxi_times_per_airport(facts: DataFrame) -> DataFrame:
    """Mean taxi-out when departing and mean taxi-in when arriving, per airport, in one scan."""
    legs = stack_roles(facts, [
        {ORIGIN: "airport", "taxi_out": "taxi"},
        {DEST: "airport", "taxi_in": "taxi"},
    ], role_col="role")
    out = legs.filter(F.col("airport").isNotNull()).groupBy("airport").agg(
        F.avg(F.when(F.col("role") == ORIGIN, F.col("taxi").cast("double"))).alias("avg_taxi_out"),
        F.avg(F.when(F.col("role") == DEST, F.col("taxi").cast("double"))).alias("avg_taxi_in"))
    return out


def weekday_delay_profile(facts: DataFrame) -> DataFrame:
    """Flights, mean departure delay and late share by ISO weekday (1 = Monday)."""
    weekday = (F.weekday("fl_date") + 1).cast("int").alias("weekday")
    out = facts.groupBy(weekday).agg(
        _n().cast("bigint").alias("flights"),
        F.avg(F.col("dep_delay").cast("double")).alias("avg_dep_delay"),
        F.count_if(_late()).alias("__late"))
    return out.select("weekday", "flights", "avg_dep_delay", (F.col("__late") / F.col("flights")).alias("late_share"))


def daily_departures_per_airport(facts: DataFrame) -> DataFrame:
    """Departures per (flight date, origin); days without flights give no row."""
    return facts.filter(F.col(ORIGIN).isNotNull()).groupBy("fl_date", ORIGIN).agg(_n().cast("bigint").alias("flights"))


def rolling_weekly_departures(facts: DataFrame) -> DataFrame:
    """Per (origin, date): departures that day and over the seven days ending that day.

    The window runs over the daily counts, so each airport's partition holds
    one row per active day however many flights it has.
    """
    daily = daily_departures_per_airport(facts)
    week = (Window.partitionBy(ORIGIN).orderBy(F.unix_date("fl_date")).rangeBetween(-6, 0))
    return daily.select(ORIGIN, "fl_date", "flights", F.sum("flights").over(week).cast("bigint").alias("flights_7d"))


def state_traffic(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and active departure airports per dimension state.

    Flights are counted per origin first; the dimension join and the state
    roll-up then work on one row per airport.
    """
    per_origin = facts.filter(F.col(ORIGIN).isNotNull()).groupBy(ORIGIN).agg(_n().alias("n"))
    joined = per_origin.join(airports.select("id", "state"), per_origin[ORIGIN] == airports["id"], "inner")
    return joined.groupBy("state").agg(F.sum("n").cast("bigint").alias("departures"),
                                       F.count(ORIGIN).cast("bigint").alias("airports"))


def carrier_network_size(facts: DataFrame) -> DataFrame:
    """Per carrier: flights, distinct departure airports and distinct directed routes."""
    routes = facts.groupBy(CARRIER, ORIGIN, DEST).agg(_n().alias("n"))
    origins = routes.filter(F.col(ORIGIN).isNotNull()).select(CARRIER, ORIGIN).distinct() \
        .groupBy(CARRIER).agg(_n().alias("origins"))
    sizes = routes.groupBy(CARRIER).agg(
        F.sum("n").alias("flights"),
        F.count_if(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull()).alias("routes"))
    out = sizes.join(origins, CARRIER, "left")
    return out.select(CARRIER, F.col("flights").cast("bigint"),
                      F.coalesce(F.col("origins"), F.lit(0)).cast("bigint").alias("origins"),
                      F.col("routes").cast("bigint"))


def route_traffic(facts: DataFrame) -> DataFrame:
    """Flights and mean delays per directed route with both ends known."""
    return facts.filter(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull()).groupBy(ORIGIN, DEST).agg(
        _n().cast("bigint").alias("flights"),
        F.avg(F.col("dep_delay").cast("double")).alias("avg_dep_delay"),
        F.avg(F.col("arr_delay").cast("double")).alias("avg_arr_delay"))


def carrier_route_overlap(facts: DataFrame) -> DataFrame:
    """Per pair of carriers, how many directed routes both fly; pairs without a common route are absent."""
    flown = facts.filter(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull()).select(ORIGIN, DEST, CARRIER).distinct()
    first, second = flown.withColumnRenamed(CARRIER, "carrier_a"), flown.withColumnRenamed(CARRIER, "carrier_b")
    return first.join(second, [ORIGIN, DEST]).filter("carrier_a < carrier_b").groupBy("carrier_a", "carrier_b") \
        .agg(_n().cast("bigint").alias("shared_routes"))


def _late_share(df: DataFrame, key: str) -> DataFrame:
    out = df.groupBy(key).agg(_n().cast("bigint").alias("flights"), F.count_if(_late()).cast("bigint").alias("late_flights"))
    return out.withColumn("late_share", F.col("late_flights") / F.col("flights"))


def late_share_per_carrier(facts: DataFrame) -> DataFrame:
    """Share of each carrier's flights that left late (a null delay is not late)."""
    return _late_share(facts, CARRIER)


def late_share_per_origin(facts: DataFrame) -> DataFrame:
    """Share of departures that left late at each departure airport."""
    return _late_share(facts.filter(F.col(ORIGIN).isNotNull()), ORIGIN)


def monthly_carrier_delay(facts: DataFrame) -> DataFrame:
    """Flights and mean departure and arrival delays per calendar month and carrier."""
    return facts.groupBy(F.month("fl_date").cast("int").alias("month"), CARRIER).agg(
        _n().cast("bigint").alias("flights"),
        F.avg(F.col("dep_delay").cast("double")).alias("avg_dep_delay"),
        F.avg(F.col("arr_delay").cast("double")).alias("avg_arr_delay"))


def delay_cause_averages(facts: DataFrame) -> DataFrame:
    """Per carrier: flights arriving 15+ minutes late and mean minutes per delay cause."""
    return facts.groupBy(CARRIER).agg(
        F.count_if(F.col("arr_delay") >= 15).cast("bigint").alias("delayed_flights"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in DELAY_CAUSES])


def on_time_arrivals_per_carrier(facts: DataFrame) -> DataFrame:
    """Per carrier, the share of known arrivals less than 15 minutes late."""
    out = facts.filter(F.col("arr_delay").isNotNull()).groupBy(CARRIER).agg(
        _n().cast("bigint").alias("arrivals"), F.count_if(F.col("arr_delay") < 15).cast("bigint").alias("on_time"))
    return out.withColumn("on_time_share", F.col("on_time") / F.col("arrivals"))


# Departure-delay bands: name, lower bound (inclusive), upper bound (exclusive).
DELAY_BANDS = [
    ("early", None, 0),
    ("on_time", 0, 1),
    ("minor", 1, 15),
    ("moderate", 15, 60),
    ("major", 60, 180),
    ("severe", 180, None),
]


def delay_band(col: str = "dep_delay"):
    """The band name of a departure delay; ``unknown`` when it is null."""
    expr = F.when(F.col(col).isNull(), F.lit("unknown"))
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def departure_delay_histogram(facts: DataFrame) -> DataFrame:
    """Per carrier, the number of flights in each band of departure delay."""
    return facts.groupBy(CARRIER, delay_band().alias("band")).agg(_n().cast("bigint").alias("flights"))


def idle_airports(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Dimension airports that no flight uses as origin or destination."""
    used = stack_roles(facts, [{ORIGIN: "code"}, {DEST: "code"}]).filter(F.col("code").isNotNull()).distinct()
    return airports.join(used, airports["id"] == used["code"], "left_anti").select("id", "city", "state")


# --------------------------------------------------------------------------
# Reports over a directory of tables
# --------------------------------------------------------------------------

def _facts(spark: SparkSession, root: str) -> DataFrame:
    return tables.flight_facts(spark, root)


def run_avg_delay_per_airline_all(spark, root):
    return carrier_delay_summary(_facts(spark, root))


def run_best_airline_per_airport(spark, root):
    return best_airline_per_airport(_facts(spark, root), tables.airport_dim(spark, root))


def run_carrier_delay_ranking(spark, root):
    return carrier_delay_ranking(_facts(spark, root))


def run_busiest_origins(spark, root):
    return busiest_origins(_facts(spark, root))


def run_carrier_share_per_airport(spark, root):
    return carrier_share_per_airport(_facts(spark, root))


def run_taxi_times_per_airport(spark, root):
    return taxi_times_per_airport(_facts(spark, root))


def run_weekday_delay_profile(spark, root):
    return weekday_delay_profile(_facts(spark, root))


def run_rolling_weekly_departures(spark, root):
    return rolling_weekly_departures(_facts(spark, root))


def run_state_traffic(spark, root):
    return state_traffic(_facts(spark, root), tables.airport_dim(spark, root))


def run_carrier_network_size(spark, root):
    return carrier_network_size(_facts(spark, root))


def run_route_traffic(spark, root):
    return route_traffic(_facts(spark, root))


def run_carrier_route_overlap(spark, root):
    return carrier_route_overlap(_facts(spark, root))


def run_late_share_per_carrier(spark, root):
    return late_share_per_carrier(_facts(spark, root))


def run_late_share_per_origin(spark, root):
    return late_share_per_origin(_facts(spark, root))


def run_daily_departures_per_airport(spark, root):
    return daily_departures_per_airport(_facts(spark, root))


def run_monthly_carrier_delay(spark, root):
    return monthly_carrier_delay(_facts(spark, root))


def run_delay_cause_averages(spark, root):
    return delay_cause_averages(_facts(spark, root))


def run_on_time_arrivals_per_carrier(spark, root):
    return on_time_arrivals_per_carrier(_facts(spark, root))


def run_departure_delay_histogram(spark, root):
    return departure_delay_histogram(_facts(spark, root))


def run_idle_airports(spark, root):
    return idle_airports(_facts(spark, root), tables.airport_dim(spark, root))


# --------------------------------------------------------------------------
# The same results in SQL
# --------------------------------------------------------------------------

AVG_DELAY_PER_AIRLINE_ALL_SQL = """
SELECT op_unique_carrier AS airline_code, CAST(count(*) AS BIGINT) AS flights, avg(dep_delay) AS average_departure_delay
FROM flight_facts GROUP BY op_unique_carrier
"""

_ORIGIN_CARRIER_SQL = """
SELECT origin_airport_id, op_unique_carrier, CAST(count(*) AS BIGINT) AS flights, avg(dep_delay) AS average_departure_delay
FROM flight_facts WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""

CARRIER_DELAY_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY origin_airport_id
       ORDER BY average_departure_delay ASC NULLS LAST, op_unique_carrier ASC) AS INTEGER) AS airline_rank
FROM ({_ORIGIN_CARRIER_SQL})
"""

BEST_AIRLINE_PER_AIRPORT_SQL = f"""
WITH r AS ({CARRIER_DELAY_RANKING_SQL})
SELECT r.origin_airport_id AS airport, d.city || ', ' || d.state AS location, r.op_unique_carrier AS airline,
       r.average_departure_delay
FROM r JOIN airport_dim d ON d.id = r.origin_airport_id WHERE r.airline_rank = 1
"""

BUSIEST_ORIGINS_SQL = """
SELECT origin_airport_id AS airport, CAST(count(*) AS BIGINT) AS flights_from,
       CAST(row_number() OVER (ORDER BY count(*) DESC, origin_airport_id ASC) AS INTEGER) AS position
FROM flight_facts WHERE origin_airport_id IS NOT NULL GROUP BY 1
ORDER BY position LIMIT 10
"""

CARRIER_SHARE_PER_AIRPORT_SQL = """
SELECT origin_airport_id, op_unique_carrier, CAST(count(*) AS BIGINT) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_airport_id) AS share
FROM flight_facts WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""

TAXI_TIMES_PER_AIRPORT_SQL = """
WITH o AS (SELECT origin_airport_id AS airport, avg(taxi_out) AS avg_taxi_out FROM flight_facts
           WHERE origin_airport_id IS NOT NULL GROUP BY 1),
i AS (SELECT dest_airport_id AS airport, avg(taxi_in) AS avg_taxi_in FROM flight_facts
      WHERE dest_airport_id IS NOT NULL GROUP BY 1)
SELECT coalesce(o.airport, i.airport) AS airport, avg_taxi_out, avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
"""

WEEKDAY_DELAY_PROFILE_SQL = """
SELECT CAST(isodow(fl_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS flights, avg(dep_delay) AS avg_dep_delay,
       count(*) FILTER (WHERE dep_delay > 0) / count(*) AS late_share
FROM flight_facts GROUP BY 1
"""

DAILY_DEPARTURES_PER_AIRPORT_SQL = """
SELECT fl_date, origin_airport_id, CAST(count(*) AS BIGINT) AS flights
FROM flight_facts WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
"""

ROLLING_WEEKLY_DEPARTURES_SQL = f"""
WITH d AS ({DAILY_DEPARTURES_PER_AIRPORT_SQL})
SELECT a.origin_airport_id, a.fl_date, a.flights, CAST(sum(b.flights) AS BIGINT) AS flights_7d
FROM d a JOIN d b ON a.origin_airport_id = b.origin_airport_id
 AND b.fl_date BETWEEN a.fl_date - INTERVAL 6 DAY AND a.fl_date
GROUP BY 1, 2, 3
"""

STATE_TRAFFIC_SQL = """
SELECT d.state, CAST(count(*) AS BIGINT) AS departures, CAST(count(DISTINCT f.origin_airport_id) AS BIGINT) AS airports
FROM flight_facts f JOIN airport_dim d ON d.id = f.origin_airport_id GROUP BY d.state
"""

CARRIER_NETWORK_SIZE_SQL = """
SELECT op_unique_carrier, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(DISTINCT origin_airport_id) AS BIGINT) AS origins,
       CAST(count(DISTINCT CASE WHEN origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
                           THEN origin_airport_id || '>' || dest_airport_id END) AS BIGINT) AS routes
FROM flight_facts GROUP BY 1
"""

ROUTE_TRAFFIC_SQL = """
SELECT origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM flight_facts WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1, 2
"""

CARRIER_ROUTE_OVERLAP_SQL = """
WITH flown AS (SELECT op_unique_carrier AS carrier, list(DISTINCT (origin_airport_id, dest_airport_id)) AS routes
               FROM flight_facts WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1)
SELECT a.carrier AS carrier_a, b.carrier AS carrier_b, CAST(len(list_intersect(a.routes, b.routes)) AS BIGINT) AS shared_routes
FROM flown a JOIN flown b ON a.carrier < b.carrier WHERE shared_routes > 0
"""

LATE_SHARE_PER_CARRIER_SQL = """
SELECT op_unique_carrier, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE dep_delay > 0) AS BIGINT) AS late_flights,
       count(*) FILTER (WHERE dep_delay > 0) / count(*) AS late_share
FROM flight_facts GROUP BY 1
"""

LATE_SHARE_PER_ORIGIN_SQL = """
SELECT origin_airport_id, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE dep_delay > 0) AS BIGINT) AS late_flights,
       count(*) FILTER (WHERE dep_delay > 0) / count(*) AS late_share
FROM flight_facts WHERE origin_airport_id IS NOT NULL GROUP BY 1
"""

MONTHLY_CARRIER_DELAY_SQL = """
SELECT CAST(month(fl_date) AS INTEGER) AS month, op_unique_carrier, CAST(count(*) AS BIGINT) AS flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM flight_facts GROUP BY 1, 2
"""

DELAY_CAUSE_AVERAGES_SQL = """
SELECT op_unique_carrier, CAST(count(*) FILTER (WHERE arr_delay >= 15) AS BIGINT) AS delayed_flights,
       avg(carrier_delay) AS avg_carrier_delay, avg(weather_delay) AS avg_weather_delay, avg(nas_delay) AS avg_nas_delay,
       avg(security_delay) AS avg_security_delay, avg(late_aircraft_delay) AS avg_late_aircraft_delay
FROM flight_facts GROUP BY 1
"""

ON_TIME_ARRIVALS_PER_CARRIER_SQL = """
SELECT op_unique_carrier, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE arr_delay < 15) AS BIGINT) AS on_time,
       count(*) FILTER (WHERE arr_delay < 15) / count(*) AS on_time_share
FROM flight_facts WHERE arr_delay IS NOT NULL GROUP BY 1
"""

DEPARTURE_DELAY_HISTOGRAM_SQL = """
SELECT op_unique_carrier,
       CASE WHEN dep_delay IS NULL THEN 'unknown' WHEN dep_delay < 0 THEN 'early' WHEN dep_delay = 0 THEN 'on_time'
            WHEN dep_delay < 15 THEN 'minor' WHEN dep_delay < 60 THEN 'moderate' WHEN dep_delay < 180 THEN 'major'
            ELSE 'severe' END AS band,
       CAST(count(*) AS BIGINT) AS flights
FROM flight_facts GROUP BY 1, 2
"""

IDLE_AIRPORTS_SQL = """
SELECT id, city, state FROM airport_dim
WHERE id NOT IN (SELECT origin_airport_id FROM flight_facts WHERE origin_airport_id IS NOT NULL)
  AND id NOT IN (SELECT dest_airport_id FROM flight_facts WHERE dest_airport_id IS NOT NULL)
"""

"""From raw landing rows to the airport dimension and the cleaned fact table.

The cleaning chain, in the order that decides the result:

1. keep completed flights (``cancelled`` and ``diverted`` read as 0);
2. the airport dimension branches off here, from both ends of every
   completed flight, before any other cleaning;
3. type the 18 fact columns (dates parsed, measures truncated to INT);
4. drop rows with a null in any of the 18;
5. collapse rows equal in all 18 to one;
6. split on the non-negative rule into valid rows and a quarantine;
7. number the valid rows 1..N in the order of their 18 columns.

Each ``run_*`` function reads the tables under a directory and returns one
report; the ``*_SQL`` constants state the same results in plain SQL over
tables named ``flight_rows``, ``flight_facts`` and ``airport_dim``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.scalars import first_token, normalize_code, parse_date, parse_guard, reads_as, to_int
from contrail.operators.cleaning import (
    drop_duplicates,
    drop_null_rows,
    fence,
    filter_completed,
    flag_valid,
    keep_valid,
    quarantine_invalid,
    stack_roles,
)
from contrail.operators.integrity import check_primary_key, surrogate_key
from contrail.operators.relational import count_by_key, full_outer_join
from contrail.plans import tables
from contrail.plans.schemas import (
    AIRPORTS_SCHEMA,
    DEST_ROLE,
    MEASURES,
    NON_NEGATIVE,
    ORIGIN_ROLE,
    RAW_COLUMNS,
    REJECTED_SCHEMA,
    RENAMES,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    STATUS_FLAGS,
    TYPED_SCHEMA,
)
from contrail.sources.files import conform_table, source_probe


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def completed_flights(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Raw rows of flights that were neither cancelled nor diverted."""
    return filter_completed(raw, STATUS_FLAGS, strict)


def airport_roles(completed: DataFrame, code: str = "id", label: str = "city", state: str = "state") -> DataFrame:
    """Both ends of every flight as ``(code, label, state)`` rows, read in one scan."""
    origin = dict(zip(ORIGIN_ROLE, [code, label, state]))
    dest = dict(zip(DEST_ROLE, [code, label, state]))
    return stack_roles(completed, [origin, dest])


def airports_table(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Airport dimension: one row per distinct ``(id, city, state)`` of completed flights.

    ``city`` is the city label up to its first comma, which drops the state
    suffix; it is shortened before rows are made distinct. Rows dropped later
    for nulls or failed validation still contribute their airports.
    """
    roles = airport_roles(completed_flights(raw, strict))
    shortened = roles.withColumn("city", first_token("city"))
    return conform_table(shortened.distinct(), AIRPORTS_SCHEMA)


def type_flights(completed: DataFrame, strict: bool = True, keep=()) -> DataFrame:
    """Type completed raw rows to the 18 fact columns (plus ``keep`` columns).

    Dates are parsed as ``yyyy-MM-dd``; the flight number becomes integer
    text; the 13 measures become INT truncated toward zero. With ``strict``
    an unparseable value fails the job; otherwise it becomes null.

    Each value is parsed once, next to its text; behind a fence, one guard
    predicate compares the two for every column. Keeping the parses out of
    the guard keeps the generated code small enough to be compiled to
    machine code, which makes strict typing nearly as fast as lenient.
    """
    parsed = {
        "fl_date": parse_date("fl_date", strict=False),
        "op_carrier_fl_num": normalize_code("op_carrier_fl_num", strict=False),
        **{c: to_int(c, strict=False) for c in MEASURES},
    }
    renamed = {v: k for k, v in RENAMES.items()}
    sources = [F.col(renamed.get(c, c)).alias(c) if c not in parsed else parsed[c].alias(c) for c in SILVER_COLUMNS]
    texts = [F.col(c).alias(f"__text_{c}") for c in parsed] if strict else []
    typed = fence(completed.select(*sources, *keep, *texts))
    if not strict:
        return typed
    guard = parse_guard([(c, F.col(f"__text_{c}"), F.col(c)) for c in parsed])
    return typed.filter(guard).select(*SILVER_COLUMNS, *keep)


def typed_flights(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Completed flights typed to the 18 columns, repeats and nulls kept."""
    return conform_table(type_flights(completed_flights(raw, strict), strict), TYPED_SCHEMA)


def split_clean(raw: DataFrame, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejected)``: distinct non-null typed rows split by the rule.

    The two halves are disjoint and together hold every distinct non-null
    completed row. ``rejected`` keeps its ``is_valid`` flag (always false).
    """
    typed = type_flights(completed_flights(raw, strict), strict)
    distinct = drop_duplicates(drop_null_rows(typed, SILVER_COLUMNS), SILVER_COLUMNS)
    flagged = flag_valid(distinct, NON_NEGATIVE)
    return keep_valid(flagged), conform_table(quarantine_invalid(flagged), REJECTED_SCHEMA)


def not_stored_yet(flights: DataFrame, stored: DataFrame) -> DataFrame:
    """Flights that ``stored`` lacks, compared in all 18 columns.

    Only stored flights of the same dates are read: the dates, at most one per
    calendar day, become a filter that the Parquet scan skips other files by.
    """
    days = [row[0] for row in flights.select("fl_date").distinct().collect()]
    same_days = stored.filter(F.col("fl_date").isin(days)).select(*SILVER_COLUMNS)
    return flights.join(same_days, SILVER_COLUMNS, "left_anti")


def assign_ids(valid: DataFrame) -> DataFrame:
    """Dense ids 1..N ascending by the 18 columns (a total order on distinct rows)."""
    return conform_table(surrogate_key(valid, SILVER_COLUMNS, "id"), SILVER_SCHEMA)


def silver_table(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The cleaned fact table with dense, repeatable ids."""
    valid, _ = split_clean(raw, strict)
    return assign_ids(valid)


def rejected_flights(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct non-null completed rows that break the non-negative rule."""
    return split_clean(raw, strict)[1]


def rejection_breakdown(raw: DataFrame) -> DataFrame:
    """Per non-negative measure, how many quarantined flights have it below 0.

    A flight breaking the rule in two measures counts under both; the share
    is of all quarantined flights. One pass over the quarantine.
    """
    rejected = rejected_flights(raw)
    agg = rejected.agg(F.count(F.lit(1)).alias("__all"),
                       *[F.count_if(F.col(c) < 0).alias(f"__n{i}") for i, c in enumerate(NON_NEGATIVE)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("rejected_rows"),
                              F.try_divide(F.col(f"__n{i}"), F.col("__all")).alias("share"))
                     for i, c in enumerate(NON_NEGATIVE)])
    return agg.select(F.inline(rows))


def stage_counts(raw: DataFrame) -> DataFrame:
    """Row counts at each cleaning stage, for data-quality monitoring.

    Three scans: status counts over the raw rows (no shuffle); one
    aggregation grouping the non-null typed rows by all 18 columns, which
    yields the non-null, distinct, valid and rejected counts together; and
    the airport dimension.
    """
    completed_expr = F.coalesce(reads_as("cancelled", 0) & reads_as("diverted", 0), F.lit(False))
    head = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(completed_expr).alias("completed"))

    typed = type_flights(completed_flights(raw))
    groups = drop_null_rows(typed, SILVER_COLUMNS).groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    rule = flag_valid(groups, NON_NEGATIVE)
    body = rule.agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )
    airports = airports_table(raw).agg(F.count(F.lit(1)).alias("airports"))

    def as_rows(one_row: DataFrame, stages: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(s).alias("stage"),
                                   F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows")) for s in stages])
        return one_row.select(F.inline(pairs))

    return (as_rows(head, ["raw", "completed"])
            .unionByName(as_rows(body, ["non_null", "distinct", "valid", "rejected"]))
            .unionByName(as_rows(airports, ["airports"])))


def label_variants(raw: DataFrame) -> DataFrame:
    """Airports whose raw city labels or states differ between rows.

    ``labels`` counts distinct ``(label, state)`` pairs; ``cities`` counts
    distinct ``(city, state)`` pairs after the label is cut at its first
    comma. Distinct triples are formed first, so the per-airport step sees a
    handful of rows even for the busiest hub.
    """
    roles = airport_roles(completed_flights(raw), "airport", "label", "state")
    triples = roles.distinct()
    per_airport = triples.groupBy("airport").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_distinct(F.struct(first_token("label").alias("city"), F.col("state"))).alias("cities"),
    )
    return per_airport.filter(F.col("labels") > 1).select(
        "airport", F.col("labels").cast("bigint"), F.col("cities").cast("bigint"))


def dimension_key_violations(raw: DataFrame) -> DataFrame:
    """Airport codes of the raw-built dimension that are null or carry two locations."""
    return check_primary_key(airports_table(raw), ["id"]).select("id", F.col("rows").cast("bigint"))


def redeliveries(raw: DataFrame) -> DataFrame:
    """Flights delivered more than once, grouped by their 18 typed values."""
    typed = type_flights(completed_flights(raw), keep=("source_file", "loaded_at"))
    # Two aggregation steps instead of a distinct count: the first collapses
    # rows per (flight, file), the second counts files per flight.
    per_file = drop_null_rows(typed, SILVER_COLUMNS).groupBy(*SILVER_COLUMNS, "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("lo"),
        F.max("loaded_at").alias("hi"),
    )
    groups = per_file.groupBy(*SILVER_COLUMNS).agg(
        F.sum("n").alias("copies"),
        F.count("source_file").alias("files"),
        F.min("lo").alias("first_loaded_at"),
        F.max("hi").alias("last_loaded_at"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        *SILVER_COLUMNS, F.col("copies").cast("bigint"), F.col("files").cast("bigint"),
        "first_loaded_at", "last_loaded_at")


def redelivery_lag(raw: DataFrame) -> DataFrame:
    """Per source file: rows of flights that had landed before, and the median hours since their first landing.

    Rows that land together are counted before flights are compared, so a flight delivered
    very often is a few rows; a file without re-deliveries has 0 and a null median.
    """
    typed = drop_null_rows(type_flights(completed_flights(raw), keep=("source_file", "loaded_at")), SILVER_COLUMNS)
    landings = typed.groupBy(*SILVER_COLUMNS, "source_file", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min("loaded_at").over(Window.partitionBy(*SILVER_COLUMNS))
    # Landing times have no zone; their difference, unlike a cast to an instant, does not depend on the session's.
    wait = lambda unit: F.extract(F.lit(unit), F.col("loaded_at") - F.col("first")).cast("double")
    late = landings.withColumn("first", first).filter(F.col("loaded_at") > F.col("first")) \
        .withColumn("hours", (((wait("DAY") * 24 + wait("HOUR")) * 60 + wait("MINUTE")) * 60 + wait("SECOND")) / 3600)
    lags = late.groupBy("source_file").agg(F.sum("copies").alias("redelivered_rows"),
                                           F.percentile("hours", 0.5, F.col("copies")).alias("median_lag_hours"))
    return raw.select("source_file").distinct().join(lags, "source_file", "left").select(
        "source_file", F.coalesce("redelivered_rows", F.lit(0)).cast("bigint").alias("redelivered_rows"),
        "median_lag_hours")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, the number of null values and the total row count, in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("null_rows"),
                               F.col("__rows").cast("bigint").alias("rows")) for i, c in enumerate(cols)])
    return agg.select(F.inline(pairs))


def probe_report(raw: DataFrame, required=RAW_COLUMNS) -> DataFrame:
    """Check the source (columns present, one row readable) and list the checked names."""
    source_probe(raw, required)
    spark = raw.sparkSession
    present = set(raw.columns)
    return spark.createDataFrame([(c, c in present) for c in required], "column_name string, present boolean")


def status_rates(raw: DataFrame) -> DataFrame:
    """Per carrier: delivered rows, cancelled and diverted counts, cancelled share."""
    out = raw.groupBy("op_unique_carrier").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(reads_as("cancelled", 1, strict=False)).alias("cancelled"),
        F.count_if(reads_as("diverted", 1, strict=False)).alias("diverted"),
    )
    return out.select(
        "op_unique_carrier", F.col("scheduled").cast("bigint"), F.col("cancelled").cast("bigint"),
        F.col("diverted").cast("bigint"), (F.col("cancelled") / F.col("scheduled")).alias("cancelled_share"))


def reconcile_dimension(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Differences between a stored airport dimension and the one the raw rows imply.

    A code is reported unless some raw-built row equals its stored row in city
    and state (null equal to null). ``status`` says whether the code is only
    in the raw rows, only in the stored dimension, or in both but different.
    """
    built = airports_table(raw)
    counts = count_by_key(built, "id", "raw_rows")
    equal = built.join(
        dim.select(F.col("id").alias("d_id"), F.col("city").alias("d_city"), F.col("state").alias("d_state")),
        (F.col("id") == F.col("d_id")) & F.col("city").eqNullSafe(F.col("d_city"))
        & F.col("state").eqNullSafe(F.col("d_state")), "left_semi").select("id").distinct()
    stored = dim.select("id", F.col("city").alias("dim_city"), F.col("state").alias("dim_state"),
                        F.lit(True).alias("__in_dim"))
    both = full_outer_join(counts, stored, "id").join(equal, "id", "left_anti")
    status = (F.when(F.col("__in_dim").isNull(), F.lit("missing_in_dim"))
              .when(F.col("raw_rows").isNull(), F.lit("missing_in_raw"))
              .otherwise(F.lit("differs")))
    return both.select("id", status.alias("status"), "dim_city", "dim_state",
                       F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"))


# --------------------------------------------------------------------------
# Reports over a directory of tables
# --------------------------------------------------------------------------

def run_airport_dimension(spark: SparkSession, root: str) -> DataFrame:
    return airports_table(tables.flight_rows(spark, root))


def run_typed_flights(spark: SparkSession, root: str) -> DataFrame:
    return typed_flights(tables.flight_rows(spark, root))


def run_silver_flights(spark: SparkSession, root: str) -> DataFrame:
    return silver_table(tables.flight_rows(spark, root))


def run_ingest_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return stage_counts(tables.flight_rows(spark, root))


def run_airport_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return label_variants(tables.flight_rows(spark, root))


def run_airport_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return dimension_key_violations(tables.flight_rows(spark, root))


def run_raw_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return redeliveries(tables.flight_rows(spark, root))


def run_redelivery_lag(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_lag(tables.flight_rows(spark, root))


def run_raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(tables.flight_rows(spark, root))


def run_raw_source_probe(spark: SparkSession, root: str) -> DataFrame:
    return probe_report(tables.flight_rows(spark, root))


def run_rejected_rule_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rejection_breakdown(tables.flight_rows(spark, root))


def run_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    return status_rates(tables.flight_rows(spark, root))


def run_airport_dim_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_dimension(tables.flight_rows(spark, root), tables.airport_dim(spark, root))


# --------------------------------------------------------------------------
# The same results in SQL, over tables flight_rows, flight_facts, airport_dim
# --------------------------------------------------------------------------

_COMPLETED_SQL = "TRY_CAST(cancelled AS DOUBLE) = 0 AND TRY_CAST(diverted AS DOUBLE) = 0"

_TYPED_COLUMNS_SQL = ",\n       ".join(
    ["CAST(strptime(fl_date, '%Y-%m-%d') AS DATE) AS fl_date",
     "op_unique_carrier",
     "CAST(CAST(trunc(CAST(op_carrier_fl_num AS DOUBLE)) AS BIGINT) AS VARCHAR) AS op_carrier_fl_num",
     "origin AS origin_airport_id",
     "dest AS dest_airport_id"]
    + [f"CAST(trunc(CAST({c} AS DOUBLE)) AS INTEGER) AS {c}" for c in MEASURES]
)

_ALL_SILVER_SQL = ", ".join(SILVER_COLUMNS)
_NO_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in SILVER_COLUMNS)
_VALID_SQL = " AND ".join(f"{c} >= 0" for c in NON_NEGATIVE)

TYPED_FLIGHTS_SQL = f"""
SELECT {_TYPED_COLUMNS_SQL}
FROM flight_rows
WHERE {_COMPLETED_SQL}
"""

AIRPORT_DIMENSION_SQL = f"""
SELECT DISTINCT id, split_part(city, ',', 1) AS city, state FROM (
  SELECT origin AS id, origin_city_name AS city, origin_state_nm AS state FROM flight_rows WHERE {_COMPLETED_SQL}
  UNION ALL
  SELECT dest, dest_city_name, dest_state_nm FROM flight_rows WHERE {_COMPLETED_SQL}
)
"""

_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({TYPED_FLIGHTS_SQL}) WHERE {_NO_NULL_SQL}"

SILVER_FLIGHTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ALL_SILVER_SQL}) AS BIGINT) AS id, *
FROM ({_DISTINCT_SQL}) WHERE {_VALID_SQL}
"""

REJECTED_FLIGHTS_SQL = f"""
SELECT *, false AS is_valid FROM ({_DISTINCT_SQL}) WHERE NOT ({_VALID_SQL})
"""

INGEST_STAGE_COUNTS_SQL = f"""
WITH t AS ({TYPED_FLIGHTS_SQL}),
nn AS (SELECT * FROM t WHERE {_NO_NULL_SQL}),
d AS (SELECT DISTINCT * FROM nn)
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM flight_rows
UNION ALL SELECT 'completed', count(*) FROM t
UNION ALL SELECT 'non_null', count(*) FROM nn
UNION ALL SELECT 'distinct', count(*) FROM d
UNION ALL SELECT 'valid', count(*) FROM d WHERE {_VALID_SQL}
UNION ALL SELECT 'rejected', count(*) FROM d WHERE NOT ({_VALID_SQL})
UNION ALL SELECT 'airports', count(*) FROM ({AIRPORT_DIMENSION_SQL})
"""

_ROLES_SQL = f"""
  SELECT origin AS airport, origin_city_name AS label, origin_state_nm AS state FROM flight_rows WHERE {_COMPLETED_SQL}
  UNION ALL
  SELECT dest, dest_city_name, dest_state_nm FROM flight_rows WHERE {_COMPLETED_SQL}
"""

AIRPORT_LABEL_VARIANTS_SQL = f"""
WITH r AS (SELECT DISTINCT airport, label, state FROM ({_ROLES_SQL})),
l AS (SELECT airport, count(*) AS labels FROM r GROUP BY airport),
c AS (SELECT airport, count(*) AS cities FROM (SELECT DISTINCT airport, split_part(label, ',', 1) AS city, state FROM r)
      GROUP BY airport)
SELECT l.airport, CAST(labels AS BIGINT) AS labels, CAST(cities AS BIGINT) AS cities
FROM l JOIN c ON l.airport IS NOT DISTINCT FROM c.airport WHERE labels > 1
"""

AIRPORT_KEY_VIOLATIONS_SQL = f"""
SELECT id, CAST(count(*) AS BIGINT) AS rows FROM ({AIRPORT_DIMENSION_SQL})
GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

RAW_REDELIVERIES_SQL = f"""
SELECT {_ALL_SILVER_SQL}, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT {_TYPED_COLUMNS_SQL}, source_file, loaded_at FROM flight_rows WHERE {_COMPLETED_SQL})
WHERE {_NO_NULL_SQL}
GROUP BY ALL HAVING count(*) >= 2
"""

REDELIVERY_LAG_SQL = f"""
WITH landed AS (SELECT source_file, loaded_at, min(loaded_at) OVER (PARTITION BY {_ALL_SILVER_SQL}) AS first
                FROM (SELECT {_TYPED_COLUMNS_SQL}, source_file, loaded_at FROM flight_rows WHERE {_COMPLETED_SQL})
                WHERE {_NO_NULL_SQL}),
late AS (SELECT source_file, (epoch_us(loaded_at) - epoch_us(first)) / 3.6e9 AS hours FROM landed WHERE loaded_at > first)
SELECT source_file, CAST(count(hours) AS BIGINT) AS redelivered_rows, median(hours) AS median_lag_hours
FROM (SELECT DISTINCT source_file FROM flight_rows) LEFT JOIN late USING (source_file) GROUP BY source_file
"""

RAW_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) AS BIGINT) AS rows FROM flight_rows"
    for c in RAW_COLUMNS + ["source_file", "loaded_at"]
)

CANCELLATION_RATES_SQL = """
SELECT op_unique_carrier, CAST(count(*) AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE TRY_CAST(cancelled AS DOUBLE) = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE TRY_CAST(diverted AS DOUBLE) = 1) AS BIGINT) AS diverted,
       count(*) FILTER (WHERE TRY_CAST(cancelled AS DOUBLE) = 1) / count(*) AS cancelled_share
FROM flight_rows GROUP BY op_unique_carrier
"""

AIRPORT_DIM_RECONCILIATION_SQL = f"""
WITH r AS ({AIRPORT_DIMENSION_SQL}),
rc AS (SELECT id, count(*) AS raw_rows FROM r GROUP BY id),
eq AS (SELECT DISTINCT r.id FROM r JOIN airport_dim d ON r.id = d.id
       AND r.city IS NOT DISTINCT FROM d.city AND r.state IS NOT DISTINCT FROM d.state)
SELECT coalesce(rc.id, d.id) AS id,
       CASE WHEN d.id IS NULL THEN 'missing_in_dim' WHEN rc.id IS NULL THEN 'missing_in_raw' ELSE 'differs' END AS status,
       d.city AS dim_city, d.state AS dim_state, CAST(coalesce(rc.raw_rows, 0) AS BIGINT) AS raw_rows
FROM rc FULL OUTER JOIN airport_dim d ON rc.id = d.id
WHERE coalesce(rc.id, d.id) NOT IN (SELECT id FROM eq)
"""

REJECTED_RULE_BREAKDOWN_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS rejected_rows, "
    f"count(*) FILTER (WHERE {c} < 0) / count(*) AS share FROM ({REJECTED_FLIGHTS_SQL})"
    for c in NON_NEGATIVE
)

RAW_SOURCE_PROBE_SQL = (
    "SELECT c.column_name, c.column_name IN (SELECT column_name FROM (DESCRIBE flight_rows)) AS present "
    "FROM (SELECT unnest([" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]) AS column_name) c"
)

"""Integrity reports over the stored fact table and airport dimension.

These are the checks a publishing job runs on staged tables before it
replaces anything: primary keys, references, the non-negative rule,
duplicates, a per-column quality profile, and repeatable surrogate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import non_negative_rule
from contrail.operators.integrity import check_foreign_key, check_primary_key, check_rule, surrogate_key
from contrail.plans import tables
from contrail.plans.schemas import MEASURES, NON_NEGATIVE, RULE_NAME, SILVER_COLUMNS

ROLES = ["origin_airport_id", "dest_airport_id"]


def fact_key_check(facts: DataFrame) -> DataFrame:
    """Ids that are null or appear more than once, with their row count."""
    return check_primary_key(facts, ["id"]).select("id", F.col("rows").cast("bigint"))


def fact_duplicate_rows(facts: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``id``: smallest id and group size."""
    groups = facts.groupBy(*SILVER_COLUMNS).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("first_id", F.col("copies").cast("bigint"))


def fact_foreign_key_violations(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per (fact row, role) whose non-null airport code is not in the dimension.

    Both roles are unpivoted from one scan, so the fact table is read once
    and meets the dimension in one anti join.
    """
    legs = facts.select("id", F.inline(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("airport")) for r in ROLES])))
    return check_foreign_key(legs, "airport", airports, "id").select("id", "role", "airport")


def fact_rule_violations(facts: DataFrame) -> DataFrame:
    """Rows breaking the non-negative rule; a null measure passes, as in SQL checks."""
    return check_rule(facts, {RULE_NAME: non_negative_rule(NON_NEGATIVE)})


def measure_quality_profile(facts: DataFrame) -> DataFrame:
    """Per measure column: null rows, negative rows, and whether it must be non-negative."""
    agg = facts.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(MEASURES)],
                    *[F.count_if(F.col(c) < 0).alias(f"__g{i}") for i, c in enumerate(MEASURES)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("null_rows"),
                              F.col(f"__g{i}").cast("bigint").alias("negative_rows"),
                              F.lit(c in NON_NEGATIVE).alias("must_be_non_negative"))
                     for i, c in enumerate(MEASURES)])
    return agg.select(F.inline(rows))


def fact_surrogate_ids(facts: DataFrame) -> DataFrame:
    """A dense id 1..N from each row's own values, ties broken by the stored id.

    Ascending by the 18 columns with nulls first, then by ``id``; the result
    does not depend on how the input is split or ordered.
    """
    renumbered = surrogate_key(facts.select("id", *SILVER_COLUMNS).withColumnRenamed("id", "stored_id"),
                               [*SILVER_COLUMNS, "stored_id"], name="new_id")
    return renumbered.select(F.col("stored_id").alias("id"), "new_id")


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return tables.flight_facts(spark, root)


def run_fact_key_check(spark, root):
    return fact_key_check(_facts(spark, root))


def run_fact_duplicate_rows(spark, root):
    return fact_duplicate_rows(_facts(spark, root))


def run_fact_foreign_key_violations(spark, root):
    return fact_foreign_key_violations(_facts(spark, root), tables.airport_dim(spark, root))


def run_fact_rule_violations(spark, root):
    return fact_rule_violations(_facts(spark, root))


def run_measure_quality_profile(spark, root):
    return measure_quality_profile(_facts(spark, root))


def run_fact_surrogate_ids(spark, root):
    return fact_surrogate_ids(_facts(spark, root))


# --------------------------------------------------------------------------
# The same results in SQL
# --------------------------------------------------------------------------

_ALL_SILVER_SQL = ", ".join(SILVER_COLUMNS)

FACT_KEY_CHECK_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS rows FROM flight_facts GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

FACT_DUPLICATE_ROWS_SQL = f"""
SELECT min(id) AS first_id, CAST(count(*) AS BIGINT) AS copies FROM flight_facts
GROUP BY {_ALL_SILVER_SQL} HAVING count(*) >= 2
"""

FACT_FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT id, 'origin_airport_id' AS role, origin_airport_id AS airport FROM flight_facts
WHERE origin_airport_id IS NOT NULL AND origin_airport_id NOT IN (SELECT id FROM airport_dim)
UNION ALL
SELECT id, 'dest_airport_id', dest_airport_id FROM flight_facts
WHERE dest_airport_id IS NOT NULL AND dest_airport_id NOT IN (SELECT id FROM airport_dim)
"""

FACT_RULE_VIOLATIONS_SQL = f"""
SELECT '{RULE_NAME}' AS rule,
       CAST(count(*) FILTER (WHERE {' OR '.join(f'{c} < 0' for c in NON_NEGATIVE)}) AS BIGINT) AS violations
FROM flight_facts
"""

MEASURE_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS negative_rows, {str(c in NON_NEGATIVE).lower()} "
    f"AS must_be_non_negative FROM flight_facts"
    for c in MEASURES
)

FACT_SURROGATE_IDS_SQL = f"""
SELECT id, CAST(row_number() OVER (ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in SILVER_COLUMNS)}, id ASC)
                AS BIGINT) AS new_id
FROM flight_facts
"""

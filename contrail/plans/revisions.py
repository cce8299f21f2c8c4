"""Correction history: every version of each delivered flight, and when it was valid.

A flight may be delivered again with other values. This keeps each version with all its raw
values, and the current version of every flight as a table of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans import tables
from contrail.plans.jobs import default_target
from contrail.plans.schemas import RAW_COLUMNS
from contrail.sources.files import full_refresh

#: What tells one flight from another; the other raw columns are its state.
IDENTITY = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]
STATE = [c for c in RAW_COLUMNS if c not in IDENTITY]
HISTORY = ["version", "valid_from", "valid_to", "changed"]

VERSIONS_TABLE = "flight_versions"
CURRENT_TABLE = "current_flights"
#: A flight with more than this part of all rows is too much for one task.
OFTEN = 1000


def _repeated_often(raw: DataFrame) -> list[int]:
    """Hashes of the flights that hold more than a thousandth of all rows each, and perhaps of a few others.

    Each task keeps a sketch of fixed size, so nothing is shuffled; flights are compared in full later.
    """
    found = raw.select(F.xxhash64(*IDENTITY).alias("flight")).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k(flight, {OFTEN}, {10 * OFTEN})").alias("top")).first()
    return [flight["item"] for flight in found["top"] or [] if flight["count"] * OFTEN > found["rows"]]


def flight_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a flight: the 35 raw columns and ``version``, ``valid_from``, ``valid_to``, ``changed``.

    A version begins when a delivery's state differs from that of the delivery before, even if the
    flight had that state earlier. Of deliveries that landed together, only the one with the greatest
    state counts (compared column by column, null least). ``valid_to`` is null for the current version,
    and ``changed`` for the first. Nulls are equal to each other, in the identifying columns as well.

    Rows are shuffled once, by flight. Only those of flights that are repeated very often are reduced inside
    every task before, so such a flight reaches the window as one row per landing and task.
    """
    landed = raw.select(*IDENTITY, "loaded_at", F.struct(*STATE).alias("state"))
    latest = lambda rows: rows.groupBy(*IDENTITY, "loaded_at").agg(F.max("state").alias("state"))
    often = _repeated_often(raw)
    if often:
        repeated = F.xxhash64(*IDENTITY).isin(often)
        landed = landed.filter(~repeated).unionByName(latest(landed.filter(repeated)))
    landings = latest(landed.repartition(*IDENTITY))
    in_order = Window.partitionBy(*IDENTITY).orderBy("loaded_at")
    before = landings.withColumns({"before": F.lag("state").over(in_order), "version": F.row_number().over(in_order)})
    begins = before.filter((F.col("version") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    differing = F.concat_ws(",", *(F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in STATE))
    return begins.select(
        *(c if c in IDENTITY else f"state.{c}" for c in RAW_COLUMNS), F.row_number().over(in_order).alias("version"),
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"),
        F.when(F.col("version") > 1, differing).alias("changed"))


def store_revisions(raw: DataFrame, target: str) -> Mapping[str, DataFrame]:
    """Store all versions and the current ones under ``target``, published together."""
    return full_refresh(raw.sparkSession, target, [
        lambda _: {VERSIONS_TABLE: flight_versions(raw)},
        lambda done: {CURRENT_TABLE: done[VERSIONS_TABLE].filter("valid_to is null").drop("valid_to")}])


def run_flight_revisions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the history of all delivered flights and return when each version was valid and what it changed."""
    stored = store_revisions(tables.flight_rows(spark, root), target or default_target(spark, "flight_revisions"))
    return stored[VERSIONS_TABLE].select(*IDENTITY, *HISTORY)


_STATE_SQL = "struct_pack(" + ", ".join(f"{c} := {c}" for c in STATE) + ")"
_CHANGED_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in STATE)
_FLIGHT_SQL = f"PARTITION BY {', '.join(IDENTITY)} ORDER BY loaded_at"

FLIGHT_REVISIONS_SQL = f"""
WITH landing AS (
  SELECT * FROM flight_rows QUALIFY row_number() OVER (
    PARTITION BY {', '.join(IDENTITY)}, loaded_at ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in STATE)}) = 1),
compared AS (
  SELECT *, lag({_STATE_SQL}) OVER ({_FLIGHT_SQL}) AS before, row_number() OVER ({_FLIGHT_SQL}) AS place FROM landing),
begun AS (
  SELECT *, CASE WHEN place > 1 THEN concat_ws(',', {_CHANGED_SQL}) END AS changed FROM compared)
SELECT {', '.join(IDENTITY)}, CAST(row_number() OVER ({_FLIGHT_SQL}) AS INT) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER ({_FLIGHT_SQL}) AS valid_to, changed
FROM begun WHERE place = 1 OR changed <> ''
"""

"""The optimized plans equal plain compositions of the generic operators.

The airport dimension is rebuilt from two role projections and a union, and
airport traffic from two counts, a full outer join, a coalesced-key lookup,
zero filling and a multi-key sort, as a straightforward reading of their
definitions; both must give the same rows as the single-scan versions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions.scalars import concat_label, fill_zero
from contrail.operators.relational import (
    count_by_key,
    full_outer_join,
    join_on_coalesced_key,
    sort_multi_key,
)
from contrail.plans import gold, tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traffic_from_outer_join(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    facts, dim = tables.flight_facts(spark, root), tables.airport_dim(spark, root)
    dep = count_by_key(facts.filter(F.col("origin_airport_id").isNotNull()), "origin_airport_id", "flight_from", "o")
    arr = count_by_key(facts.filter(F.col("dest_airport_id").isNotNull()), "dest_airport_id", "flight_to", "d")
    both = dep.join(arr, dep["o"] == arr["d"], "full")
    located = join_on_coalesced_key(both, dim, ["o", "d"], "id")
    shaped = located.select(F.col("id").alias("airport"), concat_label("city", "state").alias("location"),
                            "flight_from", "flight_to")
    ordered = sort_multi_key(shaped, [F.desc_nulls_first("flight_from"), F.desc_nulls_first("flight_to"),
                                      F.asc("airport")])
    filled = fill_zero(ordered, ["flight_from", "flight_to"])
    plain = [(r.airport, r.location, r.flight_from, r.flight_to) for r in filled.collect()]
    fast = [(r.airport, r.location, r.flights_from, r.flights_to)
            for r in gold.top_airports_ordered(facts, dim).orderBy("position").collect()]
    assert plain == fast


def test_full_outer_join_keeps_one_sided_keys(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2)], "k string, x int")
    right = spark.createDataFrame([("B", 3), ("C", 4)], "k string, y int")
    got = sorted(tuple(r) for r in full_outer_join(left, right, "k").collect())
    assert got == [("A", 1, None), ("B", 2, 3), ("C", None, 4)]

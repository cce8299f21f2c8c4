"""Route-network iterations, approximate summaries and the classifier.

Exact answers for comparison come from SQL, or from a dense linear solve
over the (small) route network collected in the test.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.graph import pagerank
from contrail.plans import estimates, learning, network
from oracle import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_and_hops_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(network.run_route_components(spark, root), network.ROUTE_COMPONENTS_SQL, root)
    assert_same(network.run_hops_from_hub(spark, root), network.HOPS_FROM_HUB_SQL, root)


def exact_pagerank(nodes, edges, d=0.85):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t, w in edges:
        m[index[t], index[s]] += w
        out[index[s]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    a = np.eye(n) - d * m
    x = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {node: x[index[node]] for node in nodes}


def test_pagerank_on_built_graph(spark):
    # A small graph with a self-loop, a dangling node and an isolated pair.
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "A", 1), ("B", "D", 5), ("E", "F", 1)]
    nodes = sorted({x for e in edges for x in e[:2]})
    w = spark.createDataFrame(edges, "src string, dst string, weight long")
    v = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.score for r in pagerank(w, v).collect()}
    exact = exact_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - exact[k]) <= 1e-4 * exact[k] for k in nodes)


def test_airport_pagerank_matches_fixed_point(spark, data_dir):
    root = f"{data_dir}/odd"
    _, edges = duck_rows("""SELECT origin_airport_id, dest_airport_id, count(*) FROM flight_facts
        WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1, 2""", root)
    _, nodes = duck_rows("""SELECT origin_airport_id FROM flight_facts WHERE origin_airport_id IS NOT NULL
        UNION SELECT dest_airport_id FROM flight_facts WHERE dest_airport_id IS NOT NULL""", root)
    exact = exact_pagerank(sorted(n[0] for n in nodes), edges)
    got = {r.airport: r.score for r in network.run_airport_pagerank(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 1e-4 * exact[k] for k in exact)


def test_distinct_flight_numbers_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _, rows = duck_rows("""SELECT op_unique_carrier, count(DISTINCT op_carrier_fl_num) FROM flight_facts
        WHERE op_carrier_fl_num IS NOT NULL GROUP BY 1""", root)
    exact = dict(rows)
    got = {r.op_unique_carrier: r.flight_numbers for r in estimates.run_approx_distinct_flight_numbers(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_percentiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _, rows = duck_rows("SELECT op_unique_carrier, dep_delay FROM flight_facts WHERE dep_delay IS NOT NULL", root)
    values: dict[str, list[int]] = {}
    for carrier, delay in rows:
        values.setdefault(carrier, []).append(delay)
    got = estimates.run_approx_delay_percentiles(spark, root).collect()
    assert {r.op_unique_carrier for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.op_unique_carrier])
        n = len(ordered)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            first = ordered.index(value) + 1
            last = n - ordered[::-1].index(value)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_heavy_routes_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    _, rows = duck_rows("""SELECT origin_airport_id, dest_airport_id, count(*) FROM flight_facts
        WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1, 2""", root)
    counts = {(a, b): c for a, b, c in rows}
    n = sum(counts.values())
    got = {(r.origin_airport_id, r.dest_airport_id): r.flights for r in estimates.run_approx_heavy_routes(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.002 * n} <= set(got)
    assert all(counts[k] >= 0.0015 * n and abs(v - counts[k]) <= 0.0002 * n for k, v in got.items())


def test_classifier_learns_a_carrier_that_is_always_late(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.01/flight_facts.parquet")
    # Delays made up for this test: one carrier is always late, all others never.
    late = facts.groupBy("op_unique_carrier").count().orderBy(F.desc("count")).first()[0]
    facts = facts.withColumn("dep_delay", F.when(F.col("op_unique_carrier") == late, 5).otherwise(-5))
    out = {r.split: r for r in learning.late_departure_classifier(facts).collect()}
    total = out["train"].flights + out["test"].flights
    assert total == facts.count() and 0.15 * total < out["test"].flights < 0.25 * total
    assert all(r.area_under_roc > 0.99 and r.accuracy > 0.99 > r.baseline_accuracy for r in out.values())


def test_arrival_forecast_halves_the_error_of_the_departure_delay(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        facts = spark.read.parquet(f"{data_dir}/{folder}/flight_facts.parquet")
        found = learning.arrival_delay_forecast(facts)
        later = facts.filter(F.col("fl_date") > F.lit(facts.agg(F.date_sub(F.max("fl_date"), 30)).first()[0]))
        assert found.count() == later.count() and found.filter("forecast is null").isEmpty()
        ours, theirs = found.select("id", "forecast").join(later, "id").agg(
            F.avg(F.abs(F.col("forecast") - F.col("arr_delay"))).alias("ours"),
            F.avg(F.abs(F.col("dep_delay") - F.col("arr_delay"))).alias("theirs")).first()
        assert ours <= theirs / 2
    with pytest.raises(ValueError):
        learning.arrival_delay_forecast(later)


def test_components_and_levels_on_built_graph(spark):
    from collections import deque

    from contrail.operators.graph import bfs_levels, connected_components

    # A made-up graph: a cycle, a self-loop, a one-way chain and isolated nodes.
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "D"), ("E", "F"), ("F", "G"), ("H", "E")]
    nodes = sorted({x for e in edges for x in e} | {"Z", "Y"})
    e_df = spark.createDataFrame(edges, "src string, dst string")
    n_df = spark.createDataFrame([(x,) for x in nodes], "node string")

    undirected = {n: set() for n in nodes}
    for a, b in edges:
        undirected[a].add(b)
        undirected[b].add(a)

    def component(start):
        seen, todo = {start}, [start]
        while todo:
            for nxt in undirected[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return min(seen)

    got = {r.node: r.component for r in connected_components(e_df, n_df).collect()}
    assert got == {n: component(n) for n in nodes}

    hops, queue = {"E": 0}, deque(["E"])
    while queue:
        cur = queue.popleft()
        for a, b in edges:
            if a == cur and b not in hops:
                hops[b] = hops[cur] + 1
                queue.append(b)
    start = spark.createDataFrame([("E",)], "node string")
    assert {r.node: r.hops for r in bfs_levels(e_df, start).collect()} == hops

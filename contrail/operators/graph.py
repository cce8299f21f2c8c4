"""Iterative graph algorithms over edge DataFrames.

Each iteration is one join of the current per-node state with the edges and
one aggregation; the state is cached every round and reliably checkpointed
every few rounds, so lineage stays short and a lost executor costs a few
rounds, not the whole computation. The number of rounds is the graph's diameter (components,
hops) or what convergence needs (PageRank); nothing is collected except one
number per round to decide whether to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_small as pin
from contrail.session import pin as store
from contrail.session import unpin


def _keep(df: DataFrame, round_no: int, every: int) -> DataFrame:
    """Cache a round's state; every ``every`` rounds, checkpoint it reliably instead."""
    return pin(df) if round_no % every == 0 else df.persist()


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct node ids appearing on either end of an edge."""
    ends = edges.select(F.inline(F.array(F.struct(F.col(src).alias("node")), F.struct(F.col(dst).alias("node")))))
    return ends.distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    Each round, every node takes the smallest label among itself and its
    neighbours, and then the label that the node of that name has. The second
    step lets labels travel further every round, so a long chain needs few
    rounds. Every round is stored; it ends only when no label changes.
    Returns ``(node, component)``.
    """
    links = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).filter(F.col("a") != F.col("b"))
    both = store(links.select(F.inline(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct())
    nodes = nodes if nodes is not None else both.select(F.col("a").alias("node")).distinct()
    labels = store(nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("changed")))
    while not labels.filter("changed").isEmpty():
        own = labels.select("node", "label", F.col("label").alias("old"))
        offered = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        lowest = own.unionByName(offered, allowMissingColumns=True).groupBy("node") \
            .agg(F.min("label").alias("low"), F.max("old").alias("old"))
        further = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        updated = store(lowest.join(further, "low").select(
            "node", F.col("next").alias("label"), (F.col("next") != F.col("old")).alias("changed")))
        unpin(labels)
        labels = updated
    unpin(both)
    return labels.select("node", F.col("label").alias("component"))


def bfs_levels(edges: DataFrame, start: DataFrame, checkpoint_every: int = 5) -> DataFrame:
    """Fewest directed edges from a start node to every reachable node.

    ``start`` holds one row with column ``node``. Returns ``(node, hops)``,
    the start included with 0. Each round expands the frontier by one edge
    and keeps only nodes not reached before.
    """
    links = pin(edges.select(F.col("src"), F.col("dst")).distinct())
    reached = pin(start.select("node", F.lit(0).alias("hops")))
    frontier = reached
    for level in count(1):
        step = frontier.join(links, frontier["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        fresh = step.join(reached, "node", "left_anti").withColumn("hops", F.lit(level)).persist()
        if fresh.isEmpty():
            break
        reached = _keep(reached.unionByName(fresh), level, checkpoint_every)
        frontier = fresh
    return reached


def pagerank(weighted: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             checkpoint_every: int = 5) -> DataFrame:
    """Stationary PageRank with weighted edges and redistributed dangling mass.

    ``weighted`` holds ``(src, dst, weight)``; ``nodes`` holds ``node``.
    score(v) = (1 - d) / N + d * (sum over u of score(u) * w(u, v) / out(u)
    + dangling / N), where dangling is the score on nodes without outgoing
    weight. Iterates until the L1 change falls below ``tol``. Each round's
    ranks are cached and reliably checkpointed every ``checkpoint_every``
    rounds, so lineage never spans more than that many rounds. Returns
    ``(node, score)``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    out = weighted.groupBy("src").agg(F.sum("weight").alias("out"))
    transition = pin(weighted.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    # Each node carries whether it has outgoing weight, so one join per round
    # yields both the change and the dangling mass.
    flagged = pin(nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("__d")), "node", "left")
                  .select("node", F.coalesce(F.col("__d"), F.lit(True)).alias("dangling")))
    ranks = pin(flagged.withColumn("score", F.lit(1.0 / n)))
    dangling = ranks.filter(F.col("dangling")).agg(F.sum("score")).first()[0] or 0.0
    for round_no in count(1):
        flow = transition.join(ranks, transition["src"] == ranks["node"]) \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = flagged.join(flow, "node", "left").select(
            "node", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"))
        updated = pin(updated) if round_no % checkpoint_every == 0 else updated.persist()
        stats = updated.alias("n").join(ranks.alias("o"), "node").agg(
            F.sum(F.abs(F.col("n.score") - F.col("o.score"))).alias("delta"),
            F.sum(F.when(F.col("n.dangling"), F.col("n.score"))).alias("dangling")).first()
        ranks.unpersist()
        ranks = updated
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", "score")

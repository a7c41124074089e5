"""Zone graphs built from trips: flow rank and connected clusters.

Trips are first aggregated into weighted edges (one row per zone pair), so
the iterative parts run on a table bounded by the number of zone pairs, not
by the number of trips. Each round is a join of edges with the current
per-node values followed by a grouped sum; the plan is cut every few rounds
with a reliable checkpoint so it stays short and survives lost executors.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import BROADCAST_ROW_LIMIT
from tripflow.sources.workspace import cut_lineage

log = logging.getLogger("tripflow")


def flow_edges(trips: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """``src, dst, weight``: trips per ordered zone pair (self-loops included)."""
    return trips.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """``node``: every id appearing at either end of an edge."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def flow_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_rounds: int = 400, rounds_per_block: int = 4) -> DataFrame:
    """``node, rank``: stationary visit probabilities of a random walk with restarts.

    The walk follows an out-edge with probability proportional to its weight
    (``damping``), else restarts at a uniformly random node; a node without
    out-edges always restarts uniformly. With both kinds of restart uniform,
    the rank vector is proportional to the solution ``x`` of
    ``x = damping * P^T x + 1/V``, which needs no global sum per round: ``x``
    is iterated to a fixed point and normalised once at the end.

    Each round is one join of the transitions with the (broadcast, when
    small) current values and one grouped sum; every node carries a
    zero-probability self-row so it keeps its row without a second join.
    The error usually shrinks by one dominant factor per round, so after each
    block the last three rounds estimate that factor and, when two blocks
    agree on it, the values jump ahead to its limit (an extrapolation; the
    fixed point is unchanged). A jump that does not reduce the change turns
    extrapolation off, leaving plain rounds, which always converge. Rounds stop
    when one plain round changes no value by more than ``tolerance``
    relative, which bounds the remaining error by ``tolerance * damping /
    (1 - damping)``.
    """
    nodes = cut_lineage(graph_nodes(edges))
    v = nodes.count()
    if v == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    moves = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
    stays = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    transitions = cut_lineage(moves.union(stays))
    base = 1.0 / v

    def step(x: DataFrame) -> DataFrame:
        current = _maybe_broadcast(x.select(F.col("node").alias("src"), "x"), v)
        return transitions.join(current, "src").groupBy(F.col("dst").alias("node")).agg(
            (F.lit(damping) * F.sum(F.col("p") * F.col("x")) + F.lit(base)).alias("x"))

    x = nodes.select("node", F.lit(base).alias("x"))
    rounds = 0
    last_ratio, last_change, jumped, extrapolate = None, None, False, True
    while rounds < max_rounds:
        for _ in range(rounds_per_block - 2):
            x = step(x)
        first = cut_lineage(x)
        second = cut_lineage(step(first))
        third = cut_lineage(step(second))
        rounds += rounds_per_block
        stats = (first.withColumnRenamed("x", "a")
                 .join(second.withColumnRenamed("x", "b"), "node")
                 .join(third.withColumnRenamed("x", "c"), "node")
                 .agg(F.sum(F.abs(F.col("b") - F.col("a"))).alias("d1"),
                      F.sum(F.abs(F.col("c") - F.col("b"))).alias("d2"),
                      F.max(F.abs(F.col("c") - F.col("b")) / F.col("c")).alias("change"))
                 .first())
        log.info("flow rank: %d rounds, largest relative change %.3g", rounds, stats.change)
        if stats.change < tolerance:
            x = third
            break
        if jumped and last_change is not None and stats.change >= last_change:
            extrapolate = False
        ratio = stats.d2 / stats.d1 if stats.d1 else 0.0
        stable = last_ratio is not None and abs(ratio - last_ratio) <= 0.01 * ratio
        jumped = extrapolate and stable and 0.0 < ratio < 0.99
        if jumped:
            jump = ratio / (1.0 - ratio)
            x = third.join(second.withColumnRenamed("x", "b"), "node").select(
                "node", (F.col("x") + F.lit(jump) * (F.col("x") - F.col("b"))).alias("x"))
        else:
            x = third
        last_ratio, last_change = ratio, stats.change
    else:
        raise RuntimeError(f"flow rank did not converge in {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node, ignoring direction.

    Labels start as the node ids and each round takes the smallest label
    among a node and its neighbours; it stops when no label changes, after as
    many rounds as the longest shortest path.
    """
    nodes = graph_nodes(edges)
    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    undirected = cut_lineage(
        links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    for round_no in count(1):
        offered = undirected.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("offered"))
        updated = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
            (F.col("offered") < F.col("label")).alias("_moved"))
        updated = cut_lineage(updated)
        moved = updated.filter(F.col("_moved")).count()
        labels = updated.select("node", "label")
        log.info("components: round %d, %d labels changed", round_no, moved)
        if moved == 0:
            break
    return labels.select("node", F.col("label").alias("component"))

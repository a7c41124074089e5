import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_matches_sql
from tripflow.operators.graph import connected_components, flow_edges, flow_rank
from tripflow.plans import graphs
from tripflow.plans.inputs import valid_trips


def dense_rank(edges: pd.DataFrame, damping=0.85, rounds=2000) -> dict:
    """Brute-force power iteration of the walk with restarts, on a dense matrix."""
    nodes = sorted(set(edges.src) | set(edges.dst))
    index = {n: i for i, n in enumerate(nodes)}
    v = len(nodes)
    w = np.zeros((v, v))
    for row in edges.itertuples():
        w[index[row.src], index[row.dst]] += row.weight
    out = w.sum(axis=1)
    r = np.full(v, 1.0 / v)
    for _ in range(rounds):
        moved = np.zeros(v)
        has_out = out > 0
        moved += (r[has_out, None] * w[has_out] / out[has_out, None]).sum(axis=0)
        dangling = r[~has_out].sum()
        r = (1 - damping) / v + damping * (moved + dangling / v)
    return {n: r[index[n]] for n in nodes}


def test_flow_rank_matches_dense_iteration_with_dangling_nodes(spark):
    # Made-up graph: node 4 has no out-edges, node 5 only a self-loop, 1 and 2 a heavy pair.
    edges = pd.DataFrame({
        "src": [1, 1, 2, 2, 3, 5, 1],
        "dst": [2, 3, 1, 4, 4, 5, 1],
        "weight": [10, 1, 7, 2, 5, 3, 1],
    })
    got = {r.node: r.rank for r in flow_rank(spark.createDataFrame(edges)).collect()}
    want = dense_rank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-12
    for n in want:
        assert abs(got[n] - want[n]) <= 1e-6 * want[n]


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_zone_flow_rank_matches_dense_iteration(spark, scale, request):
    tables = request.getfixturevalue(scale)
    edges = flow_edges(valid_trips(spark, tables)).toPandas()
    want = dense_rank(edges)
    got = {r.zone_id: r.rank for r in graphs.zone_flow_rank(spark, tables).collect()}
    assert set(got) == set(want)
    for n in want:
        assert abs(got[n] - want[n]) <= 1e-6 * want[n]


def test_components_of_small_graph(spark):
    # Made-up graph: {1,2,3} linked through 2, {7,9} linked one way, 5 only by a self-loop.
    edges = spark.createDataFrame(
        pd.DataFrame({"src": [1, 3, 9, 5], "dst": [2, 2, 7, 5], "weight": [1, 1, 1, 4]}))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7, 5: 5}


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_zone_components_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(graphs.zone_components(spark, tables), tables, graphs.ZONE_COMPONENTS_SQL)


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "src long, dst long")
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_flow_rank_reports_missing_convergence(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 5), (3, 1, 2), (3, 2, 1)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError, match="converge"):
        flow_rank(edges, max_rounds=4)

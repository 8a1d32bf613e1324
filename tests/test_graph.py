import random

import numpy as np
import pytest

from tests.helpers import assert_rows
from tonemill.operators.graph import (
    component_roots,
    minimum_spanning_forest,
    drop_redundant_edges,
    with_components,
)
from tonemill.plans.limits import TASK_ROWS


def kruskal(nodes, edges):
    """Return the minimum spanning forest edges and the connected components as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    forest_edges = []
    for height, a, b in sorted((height, a, b) for a, b, height in edges):
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
            forest_edges.append((a, b, height))
    return forest_edges, set(component_by_node.values())


@pytest.fixture(params=[10_000, 60], ids=["one task", "contracted"])
def graph(request, set_limit):
    """Build a test graph.

    It has a long path, a star, a random subgraph with tied heights, a duplicate edge, a self-loop and isolated nodes.
    """
    set_limit(TASK_ROWS, request.param)
    rng = random.Random(0)
    edges = [(i, i + 1, float(i)) for i in range(200)] + [
        (300, i, 1.0) for i in range(301, 420)
    ]
    edges += [
        (*sorted(rng.sample(range(500, 650), 2)), float(rng.randrange(4)))
        for _ in range(400)
    ]
    edges += [edges[0], (700, 700, 0.0)]
    rng.shuffle(edges)
    return range(710), edges


def test_connected_components(spark, graph):
    nodes, edges = graph
    nodes_by_component = {}
    labeled = with_components(
        spark.range(len(nodes)),
        "id",
        spark.createDataFrame(edges, ["a", "b", "height"]),
    )
    for node, component in labeled.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == kruskal(nodes, edges)[1]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_minimum_spanning_forest(spark, graph):
    nodes, edges = graph
    assert_rows(
        minimum_spanning_forest(spark.createDataFrame(edges, ["a", "b", "height"])),
        kruskal(nodes, edges)[0],
    )


@pytest.mark.parametrize(
    "limit, most",
    [(20, 6_000), (300, 297)],
    ids=["nodes exceed a task", "nodes fit a task"],
)
def test_drop_redundant_edges_preserves_connectivity(spark, set_limit, limit, most):
    set_limit(TASK_ROWS, limit)
    set_limit("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    endpoint_exprs = (
        f"id % 3 + 3 * pmod(xxhash64(id, '{endpoint}'), 100) AS {endpoint}"
        for endpoint in "ab"
    )
    edges = spark.range(6_000, numPartitions=1).selectExpr(*endpoint_exprs)
    a, b = np.array(drop_redundant_edges(edges).collect()).T
    assert component_roots(a, b, 300).tolist() == [node % 3 for node in range(300)]
    assert len(a) <= most and drop_redundant_edges(edges.filter("a < 0")).isEmpty()

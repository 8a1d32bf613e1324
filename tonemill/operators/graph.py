"""Connected components and minimum spanning forests of edge tables with endpoints ``a`` and ``b``.

Both algorithms iteratively contract the graph until the remaining edges fit within the per-task row limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, struct

from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import TASK_ROWS
from tonemill.plans.scratch import materialize, ensure_materialized


def component_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each node ``0..n-1``, return the smallest node in its connected component."""
    roots = np.arange(n)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


def _encode_endpoints(
    edges: pa.Table | pa.RecordBatch, a_column: str, b_column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, indices = np.unique(
        np.concatenate([edges[a_column].to_numpy(), edges[b_column].to_numpy()]),
        return_inverse=True,
    )
    return nodes, *indices.reshape(2, -1)


def _local_components(edges: pa.Table) -> pa.Table:
    nodes, a, b = _encode_endpoints(edges, "a", "b")
    return pa.table(
        {"node": nodes, "component": nodes[component_roots(a, b, len(nodes))]}
    )


def _assign_local_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each batch of edges, map every node to the node with the lowest hash (``ticket``) in its component."""
    for edges in batches:
        nodes, a, b = _encode_endpoints(edges, "a", "b")
        hashes = np.empty(len(nodes), np.int64)
        hashes[a], hashes[b] = (
            edges["ticket_a"].to_numpy(),
            edges["ticket_b"].to_numpy(),
        )
        order = np.argsort(hashes)
        ranks = np.argsort(order)
        leaders = order[component_roots(ranks[a], ranks[b], len(nodes))[ranks]]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leaders], "ticket": hashes[leaders]}
        )


def _relabel_nodes(
    df: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the node ids in ``columns`` with their ``component``. Unmatched nodes keep their own id."""
    for column in columns:
        joined_df = lookup_join(
            df,
            labels.selectExpr(f"node AS {column}", "component AS _label"),
            column,
            "left",
        )
        df = joined_df.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return df


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from the smallest node of each connected component to each of its other nodes."""
    nodes, a, b = _encode_endpoints(pa.Table.from_batches(batches), "a", "b")
    roots = nodes[component_roots(a, b, len(nodes))]
    return pa.record_batch([roots, nodes], schema=batches[0].schema).filter(
        roots != nodes
    )


def drop_redundant_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edges within each partition while preserving connectivity."""
    max_rows = TASK_ROWS.of(edges)

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * max_rows:
                buffer = [_to_star_edges(buffer)]
                if len(buffer[0]) > max_rows:
                    yield buffer.pop()
        if buffer:
            yield _to_star_edges(buffer)

    return edges.select("a", "b").mapInArrow(compact_partition, "a bigint, b bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each endpoint as ``node``, with an arbitrary representative of its component as ``component``.

    Each iteration maps every node to the locally connected node with the lowest pseudorandom hash.
    This removes a constant fraction of the nodes in expectation, even on a long path graph.
    """
    contractions = []
    edges = ensure_materialized(edges.select("a", "b"))
    while edges.count() > TASK_ROWS.of(edges):
        hashed_edges = edges.selectExpr(
            "*",
            *(
                f"xxhash64({endpoint}, {len(contractions)}) AS ticket_{endpoint}"
                for endpoint in "ab"
            ),
        )
        leaders = hashed_edges.mapInArrow(
            _assign_local_leaders, "node bigint, leader bigint, ticket bigint"
        )
        contractions.append(
            materialize(
                leaders.groupBy("node").agg(expr("min_by(leader, ticket) AS component"))
            )
        )
        edges = materialize(
            _relabel_nodes(edges, contractions[-1], "ab").filter("a != b").distinct()
        )

    labels = materialize(
        edges.groupBy().applyInArrow(_local_components, "node bigint, component bigint")
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, labels, ["component"]))
    return labels


def with_components(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_column``. An isolated node forms its own component."""
    return _relabel_nodes(
        df.withColumn("component", col(node_column)),
        connected_components(edges),
        ["component"],
    )


def _local_spanning_forest(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by(
        [("height", "ascending"), ("a", "ascending"), ("b", "ascending")]
    )
    trees, left, right = _encode_endpoints(edges, "tree_a", "tree_b")
    in_forest = np.zeros(len(edges), bool)
    while len(crossing_idx := np.flatnonzero(left != right)):
        min_edge_idx = np.full(len(trees), len(edges))
        np.minimum.at(min_edge_idx, left[crossing_idx], crossing_idx)
        np.minimum.at(min_edge_idx, right[crossing_idx], crossing_idx)
        selected_idx = min_edge_idx[min_edge_idx < len(edges)]
        in_forest[selected_idx] = True
        roots = component_roots(left[selected_idx], right[selected_idx], len(trees))
        left, right = roots[left], roots[right]
    return edges.filter(in_forest)


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``edges`` in the minimum spanning forest, weighted by ``height`` with ties broken by ``a``, ``b``.

    Uses Boruvka's algorithm: in each iteration every tree selects its minimum-weight outgoing edge,
    which at least halves the number of trees.
    """
    extra_columns = [
        column for column in edges.columns if column not in ("height", "a", "b")
    ]
    min_edge = F.min(
        struct("height", "a", "b", "tree_a", "tree_b", *extra_columns)
    ).alias("edge")
    forest_parts = []
    remaining_edges = ensure_materialized(
        edges.filter("a != b").selectExpr("*", "a AS tree_a", "b AS tree_b")
    )
    while remaining_edges.count() > TASK_ROWS.of(edges):
        by_tree = remaining_edges.selectExpr(
            "*", "explode(array(tree_a, tree_b)) AS tree"
        ).groupBy("tree")
        forest_parts.append(
            materialize(by_tree.agg(min_edge).select("edge.*").distinct())
        )
        labels = connected_components(
            forest_parts[-1].selectExpr("tree_a AS a", "tree_b AS b")
        )
        crossing_edges = _relabel_nodes(
            remaining_edges, labels, ["tree_a", "tree_b"]
        ).filter("tree_a != tree_b")
        by_tree_pair = crossing_edges.groupBy(
            least("tree_a", "tree_b"), greatest("tree_a", "tree_b")
        )
        remaining_edges = materialize(by_tree_pair.agg(min_edge).select("edge.*"))
    forest_parts.append(
        remaining_edges.groupBy().applyInArrow(
            _local_spanning_forest, remaining_edges.schema
        )
    )
    return reduce(DataFrame.unionByName, forest_parts).select(*edges.columns)

"""Exact k-nearest-neighbor search over low-dimensional dense unit vectors.

Distinct vectors are partitioned into Voronoi cells around sampled pivots (Lu, Shen, Chen and Ooi,
2012), and large cells are split recursively. Each query vector gets a lower bound on its neighbors'
cosine similarity from its own block, and is then routed only to cells that could meet that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, xxhash64

from tonemill.functions.numbers import round_for_comparison
from tonemill.functions.vectors import from_matrix, to_matrix
from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import BLOCK_ROWS, CELL_PIVOTS
from tonemill.plans.ranking import top_k
from tonemill.plans.scratch import materialize, materialize_and_count
from tonemill.plans.sizing import compute_parallelism
from tonemill.plans.tiling import group_for_compute, assign_blocks

_CELL_ASSIGNMENT_SCHEMA = "vector array<double>, id bigint, cell bigint"
_CELL_QUERIES_SCHEMA = "cell bigint, visitor_ids array<bigint>, floors array<double>, visitors array<double>"
_QUERY_COLUMNS = ("visitor_ids", "floors", "visitors")
# Cosines within this tolerance may tie after rounding, so tasks emit all of them.
_TIE_TOLERANCE = 2e-9


def rank_neighbors(
    matches: DataFrame, duplicate_map: DataFrame, k: int, min_cosine: float
) -> DataFrame:
    """Expand matches between canonical documents into each document's top ``k`` neighbors at or above ``min_cosine``.

    ``matches`` has the columns ``original``, ``other`` and ``cosine``. ``duplicate_map`` maps every ``id`` to
    its canonical document (``original``) and the ``scale`` factor for its cosines. Only the top ``k + 1``
    duplicates of a canonical document can be neighbors, however many it has. Ties are broken by the smaller id.
    """
    top_duplicates = top_k(
        duplicate_map,
        k + 1,
        [round_for_comparison("scale").desc(), "id"],
        by=["original"],
    )
    candidates = lookup_join(
        matches,
        top_duplicates.selectExpr("original AS other", "id AS neighbor_id", "scale"),
        "other",
    )
    scaled = candidates.selectExpr(
        "original", "neighbor_id", "cosine * scale AS cosine"
    )
    top_candidates = top_k(
        scaled,
        k + 1,
        [round_for_comparison("cosine").desc(), "neighbor_id"],
        by=["original"],
    )
    neighbor_lists = top_candidates.groupBy("original").agg(
        expr("sort_array(collect_list(struct(rank, neighbor_id, cosine))) AS best")
    )
    neighbors_sql = f"slice(filter(best, entry -> entry.neighbor_id != id), 1, {k})"
    return (
        lookup_join(duplicate_map, neighbor_lists, "original")
        .selectExpr("id", "scale", f"posexplode({neighbors_sql}) AS (position, entry)")
        .selectExpr(
            "id",
            "position + 1 AS rank",
            "entry.neighbor_id",
            "entry.cosine * scale AS cosine",
        )
        .filter(round_for_comparison("cosine") >= min_cosine)
    )


def _kth_largest(cosines: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(cosines, -k)[:, -k]
        if cosines.shape[1] >= k
        else np.full(len(cosines), -1.0)
    )


def _map_arrays(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, passing its array columns as NumPy arrays."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield func(*(array.values.to_numpy() for array in row))

    return df.mapInArrow(map_batches, schema)


def _packed(groups: GroupedData, ids: str, vectors: str) -> DataFrame:
    """Aggregate each group into one row with an ``ids`` array and a flattened ``vectors`` array."""
    packed = groups.agg(expr("sort_array(collect_list(struct(id, vector))) AS members"))
    return packed.selectExpr(
        "* EXCEPT (members)",
        f"members.id AS {ids}",
        f"flatten(members.vector) AS {vectors}",
    )


def _place(
    ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, pivots: np.ndarray
) -> pa.RecordBatch:
    """Assign each vector to the cell of its nearest pivot."""
    vectors = vectors.reshape(len(ids), -1)
    nearest = (vectors @ pivots.reshape(len(cells), -1).T).argmax(axis=1)
    return pa.record_batch(
        {"vector": from_matrix(vectors), "id": ids, "cell": cells[nearest]}
    )


def _route_queries(
    ids: np.ndarray,
    floors: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
    pivots: np.ndarray,
) -> pa.RecordBatch:
    """Route each query vector to the ``cells`` that could contain a match meeting its lower bound in ``floors``."""
    vectors, pivots = vectors.reshape(len(ids), -1), pivots.reshape(len(cells), -1)
    cosines = vectors @ pivots.T
    nearest_pivots, inverse_indices = np.unique(
        cosines.argmax(axis=1), return_inverse=True
    )
    # Hyperplane pruning: a cell lies entirely beyond the bisector of its pivot and the query's nearest pivot.
    pivot_distances = np.array(
        [
            np.linalg.norm(pivots - pivots[pivot_idx], axis=1)
            for pivot_idx in nearest_pivots
        ]
    )[inverse_indices]
    is_candidate = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= np.sqrt(2 - 2 * floors)[:, None] * pivot_distances + _TIE_TOLERANCE
    )
    candidate_cells = np.flatnonzero(is_candidate.any(axis=0))
    query_masks = [is_candidate[:, cell] for cell in candidate_cells]
    return pa.record_batch(
        {
            "cell": cells[candidate_cells],
            "visitor_ids": [ids[mask] for mask in query_masks],
            "floors": [floors[mask] for mask in query_masks],
            "visitors": [vectors[mask].ravel() for mask in query_masks],
        }
    )


def _route_block_to_top_cells(
    block: pa.Table, pivots: np.ndarray, k: int, min_cosine: float
) -> pa.Table:
    """Compute a cosine lower bound for each vector in ``block`` and route it to the top-level cells it must search."""
    ids = block["id"].to_numpy()
    vectors = to_matrix(block["vector"])
    floors = (
        np.maximum(_kth_largest(vectors @ vectors.T, k), min_cosine) - _TIE_TOLERANCE
    )
    return pa.table(
        _route_queries(ids, floors, vectors, np.arange(len(pivots)), pivots)
    )


def _top_k_in_block(
    ids: np.ndarray,
    floors: np.ndarray,
    vectors: np.ndarray,
    resident_ids: np.ndarray,
    residents: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches among a block's indexed vectors (``residents``), including ties."""
    cosines = vectors.reshape(len(ids), -1) @ residents.reshape(len(resident_ids), -1).T
    query_idx, match_idx = np.nonzero(
        cosines
        >= np.maximum(floors, _kth_largest(cosines, k) - _TIE_TOLERANCE)[:, None]
    )
    return pa.record_batch(
        {
            "original": ids[query_idx],
            "other": resident_ids[match_idx],
            "cosine": np.minimum(cosines[query_idx, match_idx], 1),
        }
    )


def _split_cells(blocked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each cell into about two subcells per block. Return the reassigned vectors and each cell's ``pivots``."""
    sample = top_k(
        blocked, CELL_PIVOTS.of(blocked), [xxhash64("id", "cell"), "id"], by=["cell"]
    )
    level = materialize(
        _packed(sample.filter("rank < 2 * blocks").groupBy("cell"), "parts", "pivots")
    )
    blocks = lookup_join(
        _packed(group_for_compute(blocked, "cell", "block"), "ids", "vectors"),
        level,
        "cell",
    )
    reassigned = materialize(
        _map_arrays(
            blocks.select("ids", "vectors", "parts", "pivots"),
            _place,
            _CELL_ASSIGNMENT_SCHEMA,
        )
    )
    return assign_blocks(reassigned, ["cell"], "id"), level


def _join_blocks_with_queries(
    blocked: DataFrame,
    pivots: np.ndarray,
    k: int,
    min_cosine: float,
    levels: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join each block with the queries routed to its cell. A large cell's blocks are spread across many tasks."""
    blocks = group_for_compute(blocked, "cell", "block")
    queries = blocks.applyInArrow(
        lambda block: _route_block_to_top_cells(block, pivots, k, min_cosine),
        _CELL_QUERIES_SCHEMA,
    )
    for level in levels:
        queries = _map_arrays(
            lookup_join(queries, level, "cell").select(
                *_QUERY_COLUMNS, "parts", "pivots"
            ),
            _route_queries,
            _CELL_QUERIES_SCHEMA,
        )
    queries = lookup_join(queries, blocked.select("cell", "blocks").distinct(), "cell")
    queries = queries.withColumn("block", expr("explode(sequence(0, blocks - 1))"))
    repartitioned = queries.repartition(
        compute_parallelism(blocked.sparkSession), "cell", "block"
    )
    return repartitioned.join(
        _packed(blocks, "resident_ids", "residents").hint("merge"), ["cell", "block"]
    )


def nearest_vectors(vectors: DataFrame, k: int, min_cosine: float) -> DataFrame:
    """Return the ``k`` nearest neighbors of each ``id`` by unit ``vector``, with a cosine of at least ``min_cosine``.

    Zero vectors are excluded both as queries and as neighbors.
    """
    nonzero = vectors.filter("exists(vector, x -> x != 0)").select("id", "vector")
    distinct, n_distinct = materialize_and_count(
        nonzero.groupBy("vector").agg(expr("min(id) AS id"))
    )
    duplicate_map = materialize(
        lookup_join(
            nonzero, distinct.withColumnRenamed("id", "original"), "vector"
        ).drop("vector")
    )

    target_cells = 2 * n_distinct // BLOCK_ROWS.of(vectors) + 1
    max_fanout = max(2, CELL_PIVOTS.of(vectors))
    pivots = np.array(
        [
            row.vector
            for row in distinct.orderBy(xxhash64("id")).take(
                min(target_cells, max_fanout)
            )
        ]
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _place(
                batch["id"].to_numpy(),
                to_matrix(batch["vector"]),
                np.arange(len(pivots)),
                pivots,
            )

    blocked = assign_blocks(
        materialize(distinct.mapInArrow(assign_cells, _CELL_ASSIGNMENT_SCHEMA)),
        ["cell"],
        "id",
    )
    levels = []
    while max_fanout ** (len(levels) + 1) < target_cells:
        blocked, level = _split_cells(blocked)
        levels.append(level)
    block_queries = _join_blocks_with_queries(
        blocked, pivots, k + 1, min_cosine, levels
    ).select(*_QUERY_COLUMNS, "resident_ids", "residents")
    matches = _map_arrays(
        block_queries,
        partial(_top_k_in_block, k=k + 1),
        "original bigint, other bigint, cosine double",
    )
    return rank_neighbors(
        matches, duplicate_map.withColumn("scale", lit(1.0)), k, min_cosine
    )

"""Chunked distance computations for tasks with too many locations to fit in one distance matrix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.functions.vectors import k_smallest_mask, to_matrix
from tonemill.operators.clustering.matrix import (
    Links,
    round_heights,
    fast_pairwise_distances,
)
from tonemill.operators.graph import component_roots
from tonemill.plans.limits import BLOCK_ROWS, TASK_ROWS

# Sized so that the distance matrix between two chunks fits in the CPU cache.
_CHUNK_ROWS = 400
# A block's coordinate budget per row of ``TASK_ROWS``. Short vectors count as ``_MIN_COORDINATES`` long.
_COORDINATES_PER_ROW = 16
_MIN_COORDINATES = 64


def block_rows(rows: DataFrame, dimensions: int) -> int:
    """Return the rows per block. Above two dimensions each vector is shuffled once per block, so blocks are large."""
    high_dim_rows = (
        _COORDINATES_PER_ROW * TASK_ROWS.of(rows) // max(dimensions, _MIN_COORDINATES)
    )
    return max(BLOCK_ROWS.of(rows), high_dim_rows if dimensions > 2 else 0)


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    ]


class ClusterMembers:
    """The member locations of a set of clusters, sorted by cluster id."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("cluster")
        self.places = to_matrix(self.rows["features"])
        self.weights = self.rows["weight"].to_numpy().astype(float)
        self.names, self.starts, self.cluster_of = np.unique(
            self.rows["cluster"].to_numpy(), return_index=True, return_inverse=True
        )
        self.sizes = np.add.reduceat(self.weights, self.starts)

    def heights_to(
        self, other: ClusterMembers, linkage: str, rounded: bool
    ) -> np.ndarray:
        """Return the linkage distance (maximum or mean) from each of these clusters to each cluster in ``other``."""
        if (len(self.rows), len(other.rows)) == (len(self.names), len(other.names)):
            return fast_pairwise_distances(self.places, other.places, rounded)
        combine = np.maximum if linkage == "complete" else np.add
        heights = np.zeros((len(self.names), len(other.names)))
        for row_chunk, column_chunk in product(
            _chunk_slices(len(self.rows)), _chunk_slices(len(other.rows))
        ):
            distances = fast_pairwise_distances(
                self.places[row_chunk], other.places[column_chunk], rounded
            )
            if linkage != "complete":
                distances *= np.outer(
                    self.weights[row_chunk], other.weights[column_chunk]
                )
            (rows, row_starts), (columns, column_starts) = self._clusters_in(
                row_chunk
            ), other._clusters_in(column_chunk)
            submatrix = heights[rows, columns]
            combine(
                submatrix,
                combine.reduceat(
                    combine.reduceat(distances, column_starts, axis=1), row_starts
                ),
                out=submatrix,
            )
        return (
            heights
            if linkage == "complete"
            else heights / np.outer(self.sizes, other.sizes)
        )

    def parts(self) -> list[tuple[slice, ClusterMembers]]:
        """Split at cluster boundaries into ``(cluster slice, members)`` pairs of about ``_CHUNK_ROWS`` locations."""
        chunk_starts = np.flatnonzero(np.diff(self.starts // _CHUNK_ROWS, prepend=-1))
        row_bounds = np.append(self.starts, len(self.rows))
        cluster_ranges = pairwise([*chunk_starts, len(self.names)])
        return [
            (
                slice(start, end),
                ClusterMembers(self.rows[row_bounds[start] : row_bounds[end]]),
            )
            for start, end in cluster_ranges
        ]

    def _clusters_in(self, chunk: slice) -> tuple[slice, np.ndarray]:
        cluster_indices = self.cluster_of[chunk]
        cluster_slice = slice(cluster_indices[0], cluster_indices[-1] + 1)
        return cluster_slice, np.maximum(self.starts[cluster_slice] - chunk.start, 0)


class _NearestNeighbors:
    """Tracks each cluster's ``k`` nearest neighbors. Candidates arrive in id order, so ties keep the lower id."""

    def __init__(self, cluster_ids: np.ndarray, k: int):
        self._names = cluster_ids
        self._others = np.zeros((len(cluster_ids), k), np.int64)
        self._heights = np.full((len(cluster_ids), k), np.inf)

    def offer(
        self, cluster_slice: slice, candidate_ids: np.ndarray, distances: np.ndarray
    ) -> None:
        neighbors = self._others[cluster_slice]
        heights = self._heights[cluster_slice]
        k = self._heights.shape[1]
        is_nearer = distances < heights[:, -1:]
        if np.count_nonzero(is_nearer) > 2 * heights.size:
            is_nearer &= k_smallest_mask(distances, k)
        rows, columns = np.divmod(np.flatnonzero(is_nearer), len(candidate_ids))
        slots = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
        shape = len(heights), slots.max(initial=k) + 1
        all_neighbors = np.zeros(shape, np.int64)
        all_heights = np.full(shape, np.inf)
        all_neighbors[:, :k], all_heights[:, :k] = neighbors, heights
        all_neighbors[rows, slots], all_heights[rows, slots] = (
            candidate_ids[columns],
            distances[rows, columns],
        )
        top_k = np.argsort(all_heights, axis=1, kind="stable")[:, :k]
        neighbors[:], heights[:] = np.take_along_axis(
            all_neighbors, top_k, 1
        ), np.take_along_axis(all_heights, top_k, 1)

    def lists(self) -> pa.Table:
        is_valid = np.isfinite(self._heights)
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        neighbors, heights = (
            pa.ListArray.from_arrays(offsets, values[is_valid])
            for values in (self._others, self._heights)
        )
        return pa.table(
            {"cluster": self._names, "others": neighbors, "heights": heights}
        )


def compute_knn_lists(
    left: ClusterMembers, right: ClusterMembers, linkage: str, rounded: bool, k: int
) -> list[pa.Table]:
    """Find each ``cluster``'s ``k`` nearest neighbors (``others``) in the opposite set, with their ``heights``.

    Returns one table per set, or a single table if ``left`` and ``right`` are the same object.
    """
    trackers = [
        _NearestNeighbors(side.names, k)
        for side in ([left] if left is right else [left, right])
    ]
    chunk_pairs = (
        combinations_with_replacement(left.parts(), 2)
        if left is right
        else product(left.parts(), right.parts())
    )
    for (rows, left_chunk), (columns, right_chunk) in chunk_pairs:
        distances = round_heights(
            left_chunk.heights_to(right_chunk, linkage, rounded), rounded
        )
        if left_chunk is right_chunk:
            distances = np.minimum(distances, distances.T)
            np.fill_diagonal(distances, np.inf)
        else:
            trackers[-1].offer(columns, left_chunk.names, distances.T)
        trackers[0].offer(rows, right_chunk.names, distances)
    return [tracker.lists() for tracker in trackers]


def _iter_tree_distance_chunks(
    vectors: np.ndarray, tree_ids: np.ndarray, rounded: bool
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield ``(row slice, column offset, distances)`` for each pair of chunks, left to right within each row chunk."""
    for row_chunk, column_chunk in combinations_with_replacement(
        _chunk_slices(len(vectors)), 2
    ):
        distances = round_heights(
            fast_pairwise_distances(vectors[row_chunk], vectors[column_chunk], rounded),
            rounded,
        )
        np.putmask(
            distances, tree_ids[row_chunk, None] == tree_ids[column_chunk], np.inf
        )
        if row_chunk == column_chunk:
            distances = np.minimum(distances, distances.T)
        else:
            yield column_chunk, row_chunk.start, distances.T
        yield row_chunk, column_chunk.start, distances


def boruvka_spanning_links(vectors: np.ndarray, rounded: bool) -> Links:
    """Compute ``spanning_links`` without a full matrix by recomputing distances in each Borůvka iteration."""
    tree_ids = rows = np.arange(len(vectors))
    link_batches = []
    while tree_ids.any():
        nearest = np.where(tree_ids == 0, tree_ids.argmax(), 0)
        height = np.full(len(rows), np.inf)
        for chunk, column_offset, distances in _iter_tree_distance_chunks(
            vectors, tree_ids, rounded
        ):
            min_distances = distances.min(axis=1)
            improved = np.flatnonzero(min_distances < height[chunk])
            nearest[chunk][improved], height[chunk][improved] = (
                column_offset + distances[improved].argmin(axis=1),
                min_distances[improved],
            )
        a = np.minimum(rows, nearest)
        b = np.maximum(rows, nearest)
        order = np.lexsort((b, a, height, tree_ids))
        min_edges = order[np.diff(tree_ids[order], prepend=-1) > 0]
        unique_edges = min_edges[
            np.unique(a[min_edges] * len(rows) + b[min_edges], return_index=True)[1]
        ]
        link_batches.append(
            Links(a[unique_edges], b[unique_edges], height[unique_edges])
        )
        tree_ids = component_roots(
            tree_ids[a[unique_edges]], tree_ids[b[unique_edges]], len(rows)
        )[tree_ids]
    return Links.joined(link_batches)

"""NumPy routines that run within a single task on distance matrices of bounded size.

A *stack* is one or more square matrices of equal width, concatenated vertically so that many small groups
can be clustered with the same vectorized operations. Padding cells are set to infinity.

Rows are sorted by cluster id, so the first minimum in a row is also the one selected by the tie-breaking
rule: smallest lower id first, then smallest higher id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonemill.functions.numbers import COMPARISON_DECIMALS
from tonemill.operators.graph import component_roots

_CACHE_CELLS = 1 << 16
# At or above this many dimensions, a matrix product is much faster than elementwise differences.
_HIGH_DIMENSION_THRESHOLD = 8
# With a matrix product, squared distances below this fraction of the summed squared norms lose too much precision.
_CANCELLATION_THRESHOLD = 1 / 64


class Links(NamedTuple):
    """Cluster merges, each joining the clusters that contain rows ``a < b``."""

    a: np.ndarray
    b: np.ndarray
    height: np.ndarray

    @classmethod
    def joined(cls, link_batches: list[Links]) -> Links:
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *link_batches)))

    def named(self, ids: np.ndarray) -> pa.Table:
        """Return the links as an Arrow table, with row indices mapped to ``ids``."""
        return pa.table({"a": ids[self.a], "b": ids[self.b], "height": self.height})

    def in_merge_order(self, width: int) -> Links:
        """Return the links sorted in merge order within each matrix of a stack."""
        order = np.lexsort((self.b, self.a, self.height, self.a // width))
        return Links(self.a[order], self.b[order], self.height[order])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between two sets of row vectors, or between corresponding sets in two batches.

    Uses differences rather than dot products so that equal distances tie exactly.
    """
    result = np.zeros((*left.shape[:-1], right.shape[-2]))
    left, right = (
        np.ascontiguousarray(np.moveaxis(side, -1, 0)) for side in (left, right)
    )
    chunk_size = max(1, _CACHE_CELLS // right[0].size)
    for start in range(0, left.shape[-1], chunk_size):
        result_chunk = result[..., start : start + chunk_size, :]
        for left_coords, right_coords in zip(left, right):
            diffs = (
                left_coords[..., start : start + chunk_size, None]
                - right_coords[..., None, :]
            )
            result_chunk += np.square(diffs, out=diffs)
    return np.sqrt(result, out=result)


def fast_pairwise_distances(
    left: np.ndarray, right: np.ndarray, rounded: bool
) -> np.ndarray:
    """Compute ``pairwise_distances`` for two sets, using a matrix product for high-dimensional input if ``rounded``.

    Close pairs are still computed from differences, so all results are accurate to about 13 digits.
    """
    if not rounded or left.shape[1] < _HIGH_DIMENSION_THRESHOLD:
        return pairwise_distances(left, right)
    shifted_left = left - left[0]
    shifted_right = right - left[0]
    squared_norms = np.add.outer(
        np.square(shifted_left).sum(axis=1), np.square(shifted_right).sum(axis=1)
    )
    squared_distances = -2 * shifted_left @ shifted_right.T
    squared_distances += squared_norms
    squared_norms *= _CANCELLATION_THRESHOLD
    a, b = np.nonzero(~(squared_distances > squared_norms))
    if 3 * len(a) > squared_distances.size:
        return pairwise_distances(left, right)
    squared_distances[a, b] = sum(
        np.square(left_coords[a] - right_coords[b])
        for left_coords, right_coords in zip(left.T, right.T)
    )
    return np.sqrt(squared_distances, out=squared_distances)


def round_heights(heights: np.ndarray, rounded: bool) -> np.ndarray:
    """Round heights to the precision used to detect ties, if ``rounded`` is set."""
    return heights.round(COMPARISON_DECIMALS) if rounded else heights


def _stack_layout(stack: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stack as an array of square matrices, its row indices, and the start row of each row's matrix."""
    rows = np.arange(len(stack))
    width = stack.shape[1]
    return stack.reshape(-1, width, width), rows, rows - rows % width


def spanning_links(stack: np.ndarray) -> Links:
    """Compute the minimum spanning tree of each matrix with Borůvka's algorithm. Overwrites ``stack``."""
    matrices, rows, offsets = _stack_layout(stack)
    tree_ids = rows
    link_batches = []
    while True:
        trees_by_matrix = tree_ids.reshape(len(matrices), -1)
        np.putmask(
            matrices, trees_by_matrix[:, :, None] == trees_by_matrix[:, None, :], np.inf
        )
        columns = stack.argmin(axis=1)
        a = np.minimum(rows, offsets + columns)
        b = np.maximum(rows, offsets + columns)
        height = stack[rows, columns]
        order = np.lexsort((b, a, height, tree_ids))
        min_edges = order[
            (np.diff(tree_ids[order], prepend=-1) > 0) & np.isfinite(height[order])
        ]
        if not len(min_edges):
            return Links.joined(link_batches)
        unique_edges = min_edges[
            np.unique(a[min_edges] * len(rows) + b[min_edges], return_index=True)[1]
        ]
        link_batches.append(
            Links(a[unique_edges], b[unique_edges], height[unique_edges])
        )
        tree_ids = component_roots(
            tree_ids[a[unique_edges]], tree_ids[b[unique_edges]], len(rows)
        )[tree_ids]


def agglomerate(
    stack: np.ndarray,
    sizes: np.ndarray,
    linkage: str,
    rounded: bool,
    reach: np.ndarray | None = None,
    max_height: float = np.inf,
) -> tuple[Links, np.ndarray]:
    """Merge clusters by complete or average linkage. Overwrites ``stack``.

    A merged cluster is never closer to a third cluster than the nearer of its parts, so all reciprocal
    nearest neighbors can merge at once (Müllner, 2011). ``reach`` is a lower bound on each cluster's
    distance to anything outside its matrix; merges at or beyond that distance are skipped.

    Returns the links, children before parents, and a mask of the clusters that may still merge.
    """
    matrices, rows, offsets = _stack_layout(stack)
    stack[rows, rows - offsets] = np.inf
    sizes = sizes.astype(float)
    reach = np.full(len(rows), np.inf) if reach is None else reach.copy()
    is_active = sizes > 0
    nearest = rows.copy()
    nearest_distance = np.zeros(len(rows))

    def combine_distances(
        first: np.ndarray, second: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        return (
            np.maximum(first, second)
            if linkage == "complete"
            else weight * first + (1 - weight) * second
        )

    link_batches = []
    stale_rows = rows[is_active]
    while True:
        candidates = round_heights(stack[stale_rows], rounded)
        columns = candidates.argmin(axis=1)
        nearest[stale_rows], nearest_distance[stale_rows] = (
            offsets[stale_rows] + columns,
            candidates[np.arange(len(stale_rows)), columns],
        )
        can_merge = (
            is_active & (nearest_distance < reach) & (nearest_distance <= max_height)
        )
        low = rows[
            can_merge
            & can_merge[nearest]
            & (nearest[nearest] == rows)
            & (rows < nearest)
        ]
        if not len(low):
            if len(stale_rows) == is_active.sum():
                min_next_height = np.minimum(nearest_distance, reach)
                return Links.joined(link_batches), is_active & np.isfinite(
                    min_next_height
                ) & (min_next_height <= max_height)
            # Rounding can rank a new cluster just ahead of a cached nearest neighbor, so rescan all active rows.
            stale_rows = rows[is_active]
            continue

        high = nearest[low]
        link_batches.append(Links(low, high, nearest_distance[low]))
        weight = sizes[low] / (sizes[low] + sizes[high])
        low_column, high_column = (
            np.s_[side // stack.shape[1], :, side - offsets[side]]
            for side in (low, high)
        )
        stack[low] = combine_distances(stack[low], stack[high], weight[:, None])
        matrices[low_column] = merged = combine_distances(
            matrices[low_column], matrices[high_column], weight[:, None]
        )
        # The distance between two new clusters is computed twice, in different summation orders; keep it symmetric.
        stack[low] = matrices[low_column] = np.maximum(stack[low], merged)
        matrices[high_column] = np.inf
        reach[low] = combine_distances(reach[low], reach[high], weight)
        sizes[low] += sizes[high]
        is_active[high] = False
        is_changed = ~is_active
        is_changed[low] = True
        stale_rows = rows[is_active & is_changed[nearest]]


def compute_merge_order(stack: np.ndarray, linkage: str, rounded: bool) -> Links:
    """Return all merges for the points of each matrix, in merge order."""
    rounded = rounded or linkage == "average"
    deduplicated = round_heights(stack, rounded and linkage == "single").copy()
    matrices, rows, offsets = _stack_layout(deduplicated)
    # Duplicate points would merge one per iteration, so merge them up front.
    canonical = offsets + (
        stack < 0.5 * 10.0**-COMPARISON_DECIMALS if rounded else stack == 0
    ).argmax(axis=1)
    duplicates = rows[
        (canonical != rows)
        & (canonical[canonical] == canonical)
        & np.isfinite(stack[:, 0])
    ]
    deduplicated[duplicates] = matrices[
        duplicates // stack.shape[1], :, duplicates - offsets[duplicates]
    ] = np.inf
    if linkage == "single":
        links = spanning_links(deduplicated)
    else:
        sizes = np.isfinite(stack[:, 0]) + np.bincount(
            canonical[duplicates], minlength=len(rows)
        )
        sizes[duplicates] = 0
        links, _ = agglomerate(deduplicated, sizes, linkage, rounded)
    return Links.joined(
        [Links(canonical[duplicates], duplicates, np.zeros(len(duplicates))), links]
    ).in_merge_order(stack.shape[1])


def assign_merge_node_ids(
    a: np.ndarray, b: np.ndarray, new_node_ids: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Replay links with union-find over the ``(node, size, name)`` rows of ``clusters``.

    Each link takes the next id in ``new_node_ids``. Returns one ``(left_node, right_node, size, name)`` row per link.
    """
    state = clusters.tolist()
    parents = list(range(len(state)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    merges = []
    for root_a, root_b, node_id in zip(
        map(find_root, a.tolist()), map(find_root, b.tolist()), new_node_ids.tolist()
    ):
        left, right = sorted((state[root_a], state[root_b]))
        size = left[1] + right[1]
        cluster_id = min(left[2], right[2])
        merges.append((left[0], right[0], size, cluster_id))
        parents[root_b], state[root_a] = root_a, [node_id, size, cluster_id]
    return np.array(merges, np.int64).reshape(-1, 4)

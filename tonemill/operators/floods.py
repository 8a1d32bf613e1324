"""Nearest-neighbour search within large groups of near-duplicates.

Almost every pair in such a group is similar, so an index cannot prune candidates. Similarities are
computed by block matrix multiplication within tasks, which emit only each document's top-k pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonemill.functions.numbers import COMPARISON_DECIMALS
from tonemill.functions.vectors import k_smallest_mask
from tonemill.plans.joins import lookup_join
from tonemill.plans.scratch import materialize
from tonemill.plans.tiling import group_by_tile, assign_blocks

_TERM_CHUNK_SIZE = 1_024


def _pairwise_dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute all dot products between two blocks of sparse vectors, using dense chunks of their common terms."""
    blocks = [block.combine_chunks() for block in (left, right)]
    block_terms = [pc.list_flatten(block["term_id"]).to_numpy() for block in blocks]
    common_terms = np.intersect1d(*block_terms)

    def to_dense(
        block: pa.Table, term_ids: np.ndarray, chunk_terms: np.ndarray
    ) -> np.ndarray:
        in_chunk = np.isin(term_ids, chunk_terms)
        matrix = np.zeros((len(block), len(chunk_terms)))
        row_idx = pc.list_parent_indices(block["weight"]).to_numpy()
        weights = pc.list_flatten(block["weight"]).to_numpy()
        matrix[row_idx[in_chunk], np.searchsorted(chunk_terms, term_ids[in_chunk])] = (
            weights[in_chunk]
        )
        return matrix

    products = np.zeros((len(left), len(right)))
    for chunk_terms in np.split(
        common_terms, range(_TERM_CHUNK_SIZE, len(common_terms), _TERM_CHUNK_SIZE)
    ):
        left_dense, right_dense = (
            to_dense(block, term_ids, chunk_terms)
            for block, term_ids in zip(blocks, block_terms)
        )
        products += left_dense @ right_dense.T
    return products


def _top_k_pairs_in_tile(tile: pa.Table, k: int, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("id")
    block_ids = tile["block"].to_numpy()
    low_block = tile.filter(block_ids == block_ids.min())
    high_block = tile.filter(block_ids == block_ids.max())
    a, b = np.broadcast_arrays(
        low_block["id"].to_numpy()[:, None], high_block["id"].to_numpy()
    )
    cosines = np.where(
        a == b, -1, np.minimum(_pairwise_dot_products(low_block, high_block), 1)
    )
    negated_cosines = -cosines.round(COMPARISON_DECIMALS)
    mask = (
        k_smallest_mask(negated_cosines, k) | k_smallest_mask(negated_cosines.T, k).T
    ) & (negated_cosines <= -min_cosine)
    if block_ids.min() == block_ids.max():
        mask &= a < b
    return pa.table(
        {
            "a": np.minimum(a[mask], b[mask]),
            "b": np.maximum(a[mask], b[mask]),
            "cosine": cosines[mask],
        }
    )


def top_k_pairs_within_components(
    vectors: DataFrame, k: int, min_cosine: float
) -> DataFrame:
    """Return candidate pairs ``a < b`` with their ``cosine``, including each vector's top ``k`` in its ``component``.

    ``vectors`` has ``id``, ``component`` and the arrays ``term_id`` and ``weight``. Ties are broken by ascending id.
    """
    vectors = vectors.select("id", "component", "term_id", "weight")
    non_singletons = (
        vectors.groupBy("component").count().filter("count > 1").select("component")
    )
    blocked_df = assign_blocks(
        materialize(lookup_join(vectors, non_singletons, "component", "semi")),
        ["component"],
        "id",
    )
    return group_by_tile(blocked_df, ["component"]).applyInArrow(
        lambda tile: _top_k_pairs_in_tile(tile, k, min_cosine),
        "a bigint, b bigint, cosine double",
    )

"""Exact cosine similarity join on sparse vectors, in which each task emits only the similar pairs.

Vectors are hash-partitioned into bounded blocks, each materialized once with an inverted index of its
rare terms. Spark pairs the blocks without a shuffle, and the task that generates a candidate pair also
has the vectors to verify it. The many pairs that share a term by chance are thus never written to disk.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tonemill.functions.numbers import round_for_comparison
from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import BLOCK_ROWS, TASK_ROWS
from tonemill.plans.scratch import materialize

_TOLERANCE = 1e-7
# Weight products are quantized (rounding up) to this many bits, so they can be packed and sorted with their pair id.
_PRODUCT_BITS = 20
# Per-chunk limits on posting matches and vector entries. Each vector counts as at least _MIN_ENTRIES entries.
_MAX_MATCHES_PER_CHUNK = 1 << 17
_MAX_ENTRIES_PER_CHUNK = 1 << 12
_MIN_ENTRIES = 64


class _Block(NamedTuple):
    """Sparse vectors in CSR layout (row offsets in ``starts``), with an inverted index of their rare terms."""

    ids: np.ndarray
    components: np.ndarray
    starts: np.ndarray
    vocabulary: np.ndarray
    #: Vocabulary index and weight of each entry.
    terms: np.ndarray
    weights: np.ndarray
    #: Sort key (``term + (1 - rest) / 2``, ascending) and entry index of each posting.
    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def index(cls, vectors: pa.Table, cutoff: float) -> _Block:
        term_ids, weights, suffix_norms = (
            pc.list_flatten(vectors[name]).to_numpy()
            for name in ("term_id", "weight", "rest")
        )
        vocabulary, terms = np.unique(term_ids, return_inverse=True)
        keys = terms + (1 - np.minimum(suffix_norms, 1)) / 2
        indexed_entries = np.flatnonzero(suffix_norms >= cutoff)
        entries = indexed_entries[np.argsort(keys[indexed_entries])].astype(np.int32)
        starts = np.append(
            0, np.cumsum(pc.list_value_length(vectors["term_id"]).to_numpy())
        )
        ids = vectors["id"].to_numpy()
        components = vectors["component"].to_numpy()
        return cls(
            ids,
            components,
            starts,
            vocabulary,
            terms.astype(np.int32),
            weights,
            keys[entries],
            entries,
        )

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> _Block:
        stream = pa.BufferReader(packed.as_buffer())
        return cls(*(np.lib.format.read_array(stream) for _ in cls._fields))

    def pack(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def rows(self) -> np.ndarray:
        """Return the row (vector) index of each entry."""
        return np.repeat(np.arange(len(self.ids)), np.diff(self.starts))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _chunk_bounds(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` bounds of consecutive chunks whose costs sum to about 1."""
    return pairwise(
        [*np.flatnonzero(np.diff(np.floor(np.cumsum(costs)), prepend=-1)), len(costs)]
    )


def _find_posting_ranges(
    left: _Block, right: _Block, terms: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and count of the matching postings in ``right`` for each entry in ``left``.

    ``terms`` maps each left entry to its index in the right block's vocabulary.
    """
    suffix_norms = 1 - 2 * (left.keys - np.floor(left.keys)) + _TOLERANCE
    probe_terms = terms[left.entries]
    starts = np.searchsorted(right.keys, np.arange(len(right.vocabulary) + 1))[
        probe_terms
    ]
    stops = np.searchsorted(
        right.keys, probe_terms + (1 - cutoff / suffix_norms) / 2 + _TOLERANCE
    )
    offsets, counts = np.zeros((2, len(terms)), np.int64)
    offsets[left.entries], counts[left.entries] = starts, stops - starts
    return offsets, counts


def _filter_candidate_pairs(
    pairs: np.ndarray, products: np.ndarray, min_partial_dot: float
) -> np.ndarray:
    """Return the distinct ``pairs`` whose summed ``products`` may reach ``min_partial_dot``."""
    scale = 1 << (_PRODUCT_BITS - 1)
    packed = np.sort(pairs << _PRODUCT_BITS | (products * scale).astype(np.int64) + 1)
    pairs = packed >> _PRODUCT_BITS
    run_ends = np.flatnonzero(np.append(pairs[1:] != pairs[:-1], True))
    partial_dots = np.diff(np.cumsum(packed & (2 * scale - 1))[run_ends], prepend=0)
    return pairs[run_ends[partial_dots >= (min_partial_dot - _TOLERANCE) * scale]]


def _join_blocks(
    left: _Block, right: _Block, cutoff: float, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left ids, right ids and cosines of similar pairs. Pass the same block twice for a self-join."""
    oov_index = len(right.vocabulary)
    positions = np.searchsorted(right.vocabulary, left.vocabulary)
    terms = np.where(
        right.vocabulary.take(positions, mode="clip") == left.vocabulary,
        positions,
        oov_index,
    )[left.terms]
    offsets, counts = _find_posting_ranges(left, right, terms, cutoff)
    rows = left.rows()
    posting_rows = right.rows()[right.entries]
    posting_weights = right.weights[right.entries]
    lengths = np.diff(right.starts)
    term_to_column = np.zeros(oov_index + 1, np.int64)

    sizes = np.maximum(np.diff(left.starts), _MIN_ENTRIES)
    for low, high in _chunk_bounds(
        sizes / _MAX_ENTRIES_PER_CHUNK
        + np.bincount(rows, counts) / _MAX_MATCHES_PER_CHUNK
    ):
        chunk = slice(left.starts[low], left.starts[high])
        if not len(matches := _concat_ranges(offsets[chunk], counts[chunk])):
            continue
        pairs = (
            np.repeat(rows[chunk] * len(right.ids), counts[chunk])
            + posting_rows[matches]
        )
        products = (
            np.repeat(left.weights[chunk], counts[chunk]) * posting_weights[matches]
        )
        left_idx, right_idx = np.divmod(
            _filter_candidate_pairs(pairs, products, min_cosine - cutoff),
            len(right.ids),
        )
        mask = (left.components[left_idx] != right.components[right_idx]) & (
            (left_idx < right_idx) | (left is not right)
        )
        left_idx = left_idx[mask]
        right_idx = right_idx[mask]

        # The chunk is small enough to densify. Column 0 is shared by all terms absent from the chunk.
        term_to_column[terms[chunk]] = np.arange(chunk.stop - chunk.start) + 1
        dense = np.zeros((high - low, chunk.stop - chunk.start + 1))
        dense[rows[chunk] - low, term_to_column[terms[chunk]]] = left.weights[chunk]
        for start, stop in _chunk_bounds(lengths[right_idx] / _MAX_MATCHES_PER_CHUNK):
            a, b = left_idx[start:stop], right_idx[start:stop]
            entries = _concat_ranges(right.starts[b], lengths[b])
            flat_idx = np.repeat(
                (a - low) * dense.shape[1], lengths[b]
            ) + term_to_column.take(right.terms[entries])
            cosines = np.bincount(
                np.repeat(np.arange(len(b)), lengths[b]),
                dense.take(flat_idx) * right.weights[entries],
            )
            if (is_similar := cosines >= min_cosine - _TOLERANCE).any():
                yield left.ids[a[is_similar]], right.ids[b[is_similar]], np.minimum(
                    cosines[is_similar], 1
                )
        term_to_column[terms[chunk]] = 0


def _build_blocks(vectors: DataFrame, cutoff: float) -> DataFrame:
    """Build one row per block. Each large component gets dedicated blocks, keyed by ``flood``; the rest share blocks."""
    block_rows = BLOCK_ROWS.of(vectors)
    block_entries = 2 * TASK_ROWS.of(vectors)
    # A component's id is that of one member, and only the other members are counted. If there are none, nothing is read.
    member_counts = (
        vectors.filter("component IS DISTINCT FROM id").groupBy("component").count()
    )
    large_components = member_counts.filter(f"count >= {block_rows}").selectExpr(
        "component", "component AS flood"
    )
    tagged_df = lookup_join(vectors, large_components, "component", "left").withColumn(
        "part", struct("flood")
    )
    # Split even a small corpus into enough blocks for the block pairs to use all cores.
    target_blocks = math.isqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism)
    blocks_sql = f"greatest(ceil(sum(size(term_id)) / {block_entries}), least(ceil(count(*) / {block_rows}), {target_blocks})) AS blocks"
    block_counts = materialize(tagged_df.groupBy("part").agg(expr(blocks_sql)))
    assigned_df = lookup_join(tagged_df, block_counts, "part").selectExpr(
        *vectors.columns, "flood", "pmod(xxhash64(id), blocks) AS block"
    )

    def pack_block(block: pa.Table) -> pa.Table:
        return block.select(["flood", "block"])[:1].append_column(
            "packed", [[_Block.index(block, cutoff).pack()]]
        )

    n_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 1
    by_block = assigned_df.repartition(n_blocks, "flood", "block").groupBy(
        "flood", "block"
    )
    return materialize(
        by_block.applyInArrow(pack_block, "flood bigint, block bigint, packed binary")
    )


def similar_pairs_across_components(
    vectors: DataFrame, cutoff: float, min_cosine: float
) -> DataFrame:
    """Return every pair ``a < b`` from different components whose ``cosine`` is at least ``min_cosine``.

    ``vectors`` must have ``id``, ``component`` and the non-empty arrays ``term_id``, ``weight`` and ``rest``
    (suffix norms). Two vectors are matched on the terms where the product of their suffix norms is at least
    ``cutoff``. The remaining terms contribute less than ``cutoff`` to the cosine.
    """

    def join_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_left, packed_right in zip(*batch.columns):
                left = _Block.unpack(packed_left)
                right = _Block.unpack(packed_right) if packed_right.is_valid else left
                for a, b, cosines in _join_blocks(left, right, cutoff, min_cosine):
                    yield pa.record_batch(
                        {
                            "a": np.minimum(a, b),
                            "b": np.maximum(a, b),
                            "cosine": cosines,
                        }
                    )

    blocks = _build_blocks(vectors, cutoff)
    left_df, right_df = (
        blocks.selectExpr(f"struct(flood, block) AS {side}", f"packed AS packed_{side}")
        for side in "ab"
    )
    tiles = left_df.join(
        right_df.hint("shuffle_replicate_nl"),
        expr("a <= b AND coalesce(a.flood != b.flood, true)"),
    )
    block_pairs = tiles.selectExpr("packed_a", "if(a = b, NULL, packed_b) AS packed_b")
    return block_pairs.mapInArrow(
        join_block_pairs, "a bigint, b bigint, cosine double"
    ).filter(round_for_comparison("cosine") >= min_cosine)

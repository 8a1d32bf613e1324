"""Shingle sets, MinHash signatures, and an inverted-index similarity join over the texts within one task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tonemill.llm.arrays import (
    count_per_row,
    distinct_per_row,
    splitmix64,
    random_odd_constants,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
    to_list_array,
    to_struct,
)
from tonemill.llm.texts import TextBatch

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle has one shingle,
    and a text with no words has none. ``miss_rate`` bounds the false negative rate: the probability that a pair
    exactly at the threshold has too few signature matches to become a candidate. That probability falls steeply
    above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.min_matches < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot serve a threshold of {self.threshold}"
            )

    @property
    def min_matches(self) -> int:
        """Minimum number of signature coordinates that must match for a pair to be a candidate."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and their row offsets."""
        words = TextBatch.of(strings).ascii_lower().words()
        padding = self.shingle_words - 1
        starts = counts_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        factors = random_odd_constants(self.shingle_words, seed=1)
        shingles = sum(
            padded[i : i + starts[-1]] * factor for i, factor in enumerate(factors)
        )
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return distinct_per_row(
            splitmix64(shingles[concat_ranges(starts[:-1], counts)]),
            counts_to_offsets(counts),
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set, containing its minimum shingle hash under each permutation."""
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_rows]
        permuted = np.empty_like(shingles)
        signatures = np.zeros((len(offsets) - 1, self.coordinates), np.uint64)
        for coordinate, factor in enumerate(
            random_odd_constants(self.coordinates, seed=2)
        ):
            signatures[nonempty_rows, coordinate] = np.minimum.reduceat(
                np.multiply(shingles, factor, out=permuted), starts
            )
        return signatures

    def sketch(self, strings: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct for each text. Equal shingle sets have equal 128-bit digests."""
        shingles, offsets = self.shingle_sets(strings)
        digests = np.column_stack(
            [
                reduce_rows(np.add, hashes, offsets)
                for hashes in (shingles, splitmix64(shingles))
            ]
        )
        signatures = self.signatures(shingles, offsets).view(np.int64)
        return to_struct(
            n_shingles=np.diff(offsets),
            digest=pa.array([digest.tobytes() for digest in digests], pa.binary()),
            signature=to_list_array(
                signatures.ravel(), np.arange(len(offsets)) * self.coordinates
            ),
        )


class InvertedIndexJoin:
    """Finds near-duplicate pairs among a bounded number of sets, using posting lists of their signature coordinates."""

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        signatures: np.ndarray,
        threshold: Fraction,
    ):
        self._signatures = signatures
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        num_coordinates = signatures.shape[1]
        posting_keys = (
            signatures + np.arange(num_coordinates, dtype=np.uint64)
        ).ravel()
        _, list_ids, self._lengths = np.unique(
            posting_keys, return_inverse=True, return_counts=True
        )
        self._lists, self._starts = list_ids.reshape(
            signatures.shape
        ), counts_to_offsets(self._lengths)
        self._members = np.argsort(list_ids) // num_coordinates

        # Drop shingles that occur in only one set, since they cannot contribute to an intersection.
        _, shingle_ids, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self._shared = shingle_ids[is_shared]
        self._shared_counts = count_per_row(is_shared, offsets)
        self._shared_starts = counts_to_offsets(self._shared_counts)
        self._marks = np.zeros(len(doc_freqs), bool)

    def spanning_links(
        self, probes: range, min_candidate_id: int, min_matches: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the near-duplicate edges from ``probes`` to later sets, from ``min_candidate_id`` on."""
        components = np.arange(len(self._sizes))
        for probe in probes:
            is_eligible = components != components[probe]
            is_eligible[: max(probe, min_candidate_id)] = False
            # Prune by upper bound: the intersection cannot exceed either set's count of shared shingles.
            is_eligible &= self._reaches(
                np.minimum(self._shared_counts, self._shared_counts[probe]),
                probe,
                slice(None),
            )
            pending = self._candidates(probe, is_eligible, min_matches)
            batch_size = 4
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = batch_size * 8
                for neighbor in batch[
                    self._reaches(self._overlaps(probe, batch), probe, batch)
                ].tolist():
                    if components[neighbor] != components[probe]:
                        components[components == components[neighbor]] = components[
                            probe
                        ]
                        yield probe, neighbor
                pending = pending[components[pending] != components[probe]]

    def _candidates(
        self, probe: int, is_eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the eligible sets with at least ``min_matches`` collisions with ``probe``, most collisions first.

        Uses prefix filtering: any such set is in one of the posting lists left after skipping the
        ``min_matches - 1`` longest. Only those lists are merged; collisions in the skipped ones are counted by
        comparing signatures.
        """
        if not is_eligible.any():
            return np.zeros(0, np.int64)
        list_ids = self._lists[probe]
        prefix = list_ids[
            np.argsort(self._lengths[list_ids])[: len(list_ids) - min_matches + 1]
        ]
        in_prefix = np.zeros(len(is_eligible), bool)
        in_prefix[
            self._members[concat_ranges(self._starts[prefix], self._lengths[prefix])]
        ] = True
        candidates = np.flatnonzero(in_prefix & is_eligible)
        collisions = (self._signatures[candidates] == self._signatures[probe]).sum(
            axis=1
        )
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_matches)]
        ]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shared[
            self._shared_starts[probe] : self._shared_starts[probe + 1]
        ]
        counts = self._shared_counts[candidates]
        self._marks[probe_shingles] = True
        is_common = self._marks[
            self._shared[concat_ranges(self._shared_starts[candidates], counts)]
        ]
        self._marks[probe_shingles] = False
        return count_per_row(is_common, counts_to_offsets(counts))

    def _reaches(
        self, intersection_sizes: np.ndarray, probe: int, candidates: np.ndarray | slice
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - intersection_sizes
        return (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

If every segmentation's log-probability is perturbed by Gumbel noise, the top k are a sample without
replacement (Kool, van Hoof and Welling, 2019). A* search finds them without enumerating the rest: each
agenda entry is a set of paths with a common prefix, keyed by the largest perturbed value in the set,
which is itself Gumbel-distributed. Because this heuristic is exact, the search expands the best entry
directly into a complete path and queues an entry for the alternatives at each step. Path sampling is
vectorized across all texts in a batch.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tonemill.llm.arrays import counts_to_offsets, to_list_array
from tonemill.llm.piece_lattice import Lattice, PieceModel
from tonemill.llm.texts import map_text_batches
from tonemill.plans.grouped import build_schema

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


@dataclass(frozen=True, order=True)
class _SearchEntry:
    """The set of paths that follow ``prefix`` to ``node`` and continue along an edge not in ``taken``."""

    negated_key: float
    prefix: np.ndarray = field(compare=False)
    node: int = field(compare=False, default=0)
    taken: tuple[int, ...] = field(compare=False, default=())


class _SegmentationSearch:
    """A* search state for a single text, which begins at byte offset ``start`` in the lattice's batch."""

    def __init__(
        self, lattice: Lattice, start: int, rng: np.random.Generator, samples: int
    ):
        self._lattice = lattice
        self._start = start
        self._samples = samples
        self.random = rng
        self._agenda = [_SearchEntry(-rng.gumbel(), np.zeros(0, np.int64))]
        self.paths: list[np.ndarray] = []
        self.log_probs: list[float] = []

    def advance(self, positions: np.ndarray, sampled_path: np.ndarray) -> None:
        """Select the best remaining path, if any, given a newly ``sampled_path`` and its edges' byte ``positions``."""
        if not self._agenda:
            return
        entry = heapq.heappop(self._agenda)
        head = np.concatenate(
            [
                entry.prefix,
                np.array(self._finish_unit(entry.node, entry.taken), np.int64),
            ]
        )
        head_end = self._start + int(self._lattice.lengths[head].sum())
        path = np.concatenate([head, sampled_path[positions.searchsorted(head_end) :]])
        prefix_log_probs = np.concatenate(
            [[0.0], self._lattice.log_chances[path].cumsum()]
        )
        self.paths.append(path)
        self.log_probs.append(prefix_log_probs[-1])
        self._add_passed(entry, path, prefix_log_probs)

    def _open_edges(self, node: int, excluded: tuple[int, ...]) -> list[int]:
        return [
            edge
            for edge in range(*self._lattice.first_edges[node : node + 2].tolist())
            if edge not in excluded
        ]

    def _finish_unit(self, node: int, excluded: tuple[int, ...]) -> list[int]:
        edges = []
        while node:
            candidates = self._open_edges(node, excluded)
            edges.append(
                candidates[
                    (
                        self._lattice.log_chances[candidates]
                        + self.random.gumbel(size=len(candidates))
                    ).argmax()
                ]
            )
            node = self._lattice.targets[edges[-1]]
        return edges

    def _add_passed(
        self, entry: _SearchEntry, path: np.ndarray, prefix_log_probs: np.ndarray
    ) -> None:
        """Partition the entry's other paths by where they diverge from ``path``; queue only subsets that may be needed."""
        prefix_len = len(entry.prefix)
        log_masses = (
            prefix_log_probs[prefix_len:-1]
            + self._lattice.log_others[path[prefix_len:]]
        )
        if entry.taken:
            remaining_edges = self._open_edges(
                entry.node, (*entry.taken, path[prefix_len])
            )
            log_masses[0] = prefix_log_probs[prefix_len] + np.logaddexp.reduce(
                self._lattice.log_chances[remaining_edges]
            )
        keys = log_masses - np.log(self.random.standard_exponential(len(log_masses)))
        for _ in range(min(self._samples + 1 - len(self.paths), len(keys))):
            best = int(keys.argmax())
            if keys[best] == -np.inf:
                break
            edge = int(path[prefix_len + best])
            excluded = (edge,) if best else (*entry.taken, edge)
            # Truncated Gumbel: condition the key to be below that of the path just selected.
            negated_key = np.logaddexp(entry.negated_key, -keys[best])
            heapq.heappush(
                self._agenda,
                _SearchEntry(
                    negated_key,
                    path[: prefix_len + best],
                    self._lattice.sources[edge],
                    excluded,
                ),
            )
            keys[best] = -np.inf

    @property
    def threshold(self) -> float:
        """The largest perturbed log-probability among the unsampled paths."""
        return -self._agenda[0].negated_key if self._agenda else -np.inf


def _log_inclusion_probs(margins: np.ndarray) -> np.ndarray:
    """Return the log-probability that each Gumbel-perturbed path exceeds the threshold, given ``log_prob - threshold``."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
    )


@dataclass(frozen=True)
class PieceSampler:
    """Samples up to ``samples`` distinct segmentations per text. A higher ``alpha`` favours more probable ones."""

    model: PieceModel
    samples: int = 3
    alpha: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if self.samples < 1:
            raise ValueError("At least one sample must be drawn")

    def encode(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return one row per input row and ``sample`` (numbered from 0), with the row's ``key``. Does not shuffle.

        ``ids`` is a segmentation of the full text, and ``log_prob`` its log-probability among all segmentations.
        Dividing by the inclusion probability, ``exp(log_inclusion)``, gives unbiased estimates of sums over them.
        ``round_trip`` is true if the ids decode to the original text; it is false when normalization changes the
        text or a character is out of vocabulary. The noise depends only on ``seed`` and the key, so duplicate rows
        and retried tasks produce the same samples; null is a valid key. A text with fewer than ``samples``
        segmentations yields all of them, and a null or empty text yields one empty sample. Other columns are dropped.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=self.model.content)
            for batch in batches:
                row_indices, columns = self.sample(
                    batch["text"], batch["seed"].to_numpy().view(np.uint64), processor
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), **columns}
                )

        seed = xxhash64(lit(self.seed), key).alias("seed")
        rows = docs.select(col(key).alias("key"), seed, "text")
        return map_text_batches(
            rows, encode_batches, build_schema(rows, ["key"], _SAMPLE_SCHEMA)
        ).withColumnRenamed("key", key)

    def sample(
        self, strings: pa.Array, seeds: np.ndarray, processor: SentencePieceProcessor
    ) -> tuple[np.ndarray, dict]:
        """Sample segmentations for one batch and return each sample's input row index and the output columns."""
        texts = self.model.normalized(strings, processor)
        lattice = Lattice(self.model, texts, self.alpha)
        searches = [
            _SegmentationSearch(
                lattice, start, np.random.default_rng(seed), self.samples
            )
            for start, seed in zip(texts.offsets.tolist(), seeds.tolist())
        ]
        for _ in range(self.samples):
            draws = [
                search.random.random(size, np.float32)
                for search, size in zip(searches, texts.sizes.tolist())
            ]
            positions, edges = lattice.descend(np.concatenate(draws))
            bounds = np.searchsorted(positions, texts.offsets).tolist()
            for search, low, high in zip(searches, bounds, bounds[1:]):
                search.advance(positions[low:high], edges[low:high])

        counts = [len(search.paths) for search in searches]
        row_indices = np.repeat(np.arange(len(searches)), counts)
        paths = [path for search in searches for path in search.paths]
        ids = lattice.pieces[np.concatenate(paths)]
        offsets = counts_to_offsets([len(path) for path in paths])
        log_probs = np.concatenate([search.log_probs for search in searches])
        return row_indices, {
            "sample": (
                np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices]
            ).astype(np.int32),
            "ids": to_list_array(ids, offsets),
            "log_prob": log_probs,
            "log_inclusion": _log_inclusion_probs(
                log_probs
                - np.array([search.threshold for search in searches])[row_indices]
            ),
            "round_trip": pc.equal(
                self.model.decode(ids, offsets),
                strings.fill_null("").cast(pa.binary()).take(row_indices),
            ),
        }


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null elements and control pieces are skipped, invalid UTF-8 bytes become replacement
    characters, and an out-of-range id fails the job.
    """

    def decode(id_lists):
        return model.decode(
            id_lists.flatten(),
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )

    return when(
        isnotnull(ids), make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))
    )

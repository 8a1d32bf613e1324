"""Benchmark decontamination using spaced seeds.

A seed hashes the terms selected by a mask and skips those in its gaps, so it tolerates substitutions in
the gaps. Documents are joined to benchmark items on their seeds, and each hit is verified by comparing the
surrounding terms. A size-bounded Bloom filter drops nearly all non-matching seeds before the join.
An item shorter than every mask gets a single seed covering all its terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    to_json,
    xxhash64,
    zeroifnull,
)

from tonemill.llm.arrays import random_odd_constants, to_list_array
from tonemill.llm.frames import doc_key, temp_column_name, join_doc_results
from tonemill.llm.texts import lowercase_terms, map_text_batches
from tonemill.plans.grouped import build_schema
from tonemill.plans.joins import lookup_join
from tonemill.plans.projection import evaluate_once
from tonemill.plans.scratch import materialize, materialize_and_count

_SEEDS_AT_ONCE = 50_000
_FILTER_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (36, 18, 0)


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed masks and the overlap criterion they must detect.

    Two texts overlap if ``window`` consecutive terms of each differ in at most ``substitutions`` positions.
    The masks are validated to guarantee a seed hit for every such overlap.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.lead + self.window > 62:
            raise ValueError("The window is too long for the shortest mask")
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {substituted}")

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of terms between the start of a window and a seed inside it."""
        return self.window - self.shortest

    def of(
        self,
        texts: DataFrame,
        seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
        lengths: Sequence[int] = (),
        whole: bool = False,
    ) -> DataFrame:
        """Explode ``text`` into one row per ``seed``, with its ``position``, ``context`` and the text's ``n_terms``.

        ``seed_filter``, if given, returns the indices of the seeds to keep. Each value in ``lengths`` adds a
        contiguous mask of that length. If ``whole`` is set, such a mask only applies to texts with exactly that
        many terms.
        """
        passthrough_cols = [column for column in texts.columns if column != "text"]

        def explode_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, seed_cols in self._seeds(
                    batch["text"], seed_filter, lengths, whole
                ):
                    yield pa.record_batch(
                        {
                            **{
                                name: batch[name].take(rows)
                                for name in passthrough_cols
                            },
                            **seed_cols,
                        }
                    )

        schema = build_schema(
            texts,
            passthrough_cols,
            "seed bigint, position bigint, context array<int>, n_terms bigint",
        )
        return map_text_batches(texts, explode_seeds, schema)

    def _seeds(
        self, strings: pa.Array, seed_filter, lengths, whole
    ) -> Iterator[tuple[np.ndarray, dict]]:
        terms = lowercase_terms(strings)
        context_span = np.arange(-self.lead, self.window)
        for mask_id, mask in [
            *enumerate(self.masks),
            *((len(self.masks) + n, "1" * n) for n in lengths),
        ]:
            num_seeds, factors = max(
                len(terms.hashes) - len(mask) + 1, 0
            ), random_odd_constants(len(mask), seed=16 + mask_id)
            seeds = sum(
                terms.hashes[i : i + num_seeds] * factors[i]
                for i, bit in enumerate(mask)
                if bit == "1"
            )
            selected = seed_filter(seeds) if seed_filter else np.arange(num_seeds)
            for chunk_start in range(0, len(selected), _SEEDS_AT_ONCE):
                starts = selected[chunk_start : chunk_start + _SEEDS_AT_ONCE]
                rows = np.searchsorted(terms.offsets, starts, side="right") - 1
                is_valid = starts + len(mask) <= terms.offsets[rows + 1]
                if whole and mask_id >= len(self.masks):
                    is_valid &= terms.counts[rows] == len(mask)
                starts, rows = starts[is_valid], rows[is_valid]
                positions = starts[:, None] + context_span
                out_of_bounds = (positions < terms.offsets[rows, None]) | (
                    positions >= terms.offsets[rows + 1, None]
                )
                hashes = terms.hashes.take(positions.ravel(), mode="clip").astype(
                    np.int32
                )
                columns = {
                    "seed": seeds[starts].view(np.int64),
                    "position": starts - terms.offsets[rows],
                    "context": to_list_array(
                        pa.array(hashes, mask=out_of_bounds.ravel()),
                        np.arange(len(rows) + 1) * len(context_span),
                    ),
                    "n_terms": terms.counts[rows],
                }
                yield rows, columns


class _BloomFilter:
    """Bloom filter of benchmark seeds, capped at 32 MiB. Overfilling adds false positives, never false negatives."""

    def __init__(self, seeds: DataFrame, num_seeds: int):
        self._last_bit = (
            min(
                1 << (_FILTER_BITS_PER_SEED * max(num_seeds, 1) - 1).bit_length(),
                _MOST_FILTER_BITS,
            )
            - 1
        )
        bit_exprs = ", ".join(
            f"shiftrightunsigned(seed, {shift}) & {self._last_bit}"
            for shift in _FILTER_SHIFTS
        )
        nonzero_words = (
            seeds.selectExpr(f"explode(array({bit_exprs})) AS bit")
            .groupBy(expr("int(shiftright(bit, 6)) AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
            .toArrow()
        )
        self._words = np.zeros((self._last_bit + 1) >> 6, np.int64)
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may occur in the benchmark."""
        candidates = np.flatnonzero(self._is_set(seeds, _FILTER_SHIFTS[0]))
        for shift in _FILTER_SHIFTS[1:]:
            candidates = candidates[self._is_set(seeds[candidates], shift)]
        return candidates

    def _is_set(self, seeds: np.ndarray, shift: int) -> np.ndarray:
        bit_indices = (seeds >> shift & self._last_bit).view(np.int64)
        return self._words[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1


def _extract_benchmark_seeds(benchmark: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Extract each item's seeds. Seeds with identical verification inputs share a ``context_key``, even across items."""
    return materialize(
        config.of(
            benchmark.select("item_id", "text"),
            lengths=range(1, config.shortest),
            whole=True,
        ).withColumn(
            "needed", least("n_terms", lit(config.window - config.substitutions))
        )
        # Hash the context as JSON, because hashing an array skips its null elements.
        .withColumn("context_key", xxhash64("seed", "needed", to_json("context")))
    )


def _find_verified_hits(
    docs: DataFrame, item_seeds: DataFrame, config: SpacedSeeds
) -> DataFrame:
    contexts = item_seeds.selectExpr(
        "seed", "context_key", "context AS item_context", "needed"
    )
    seed_lookup, num_seeds = materialize_and_count(contexts.distinct())
    [lengths] = (
        item_seeds.filter(col("n_terms") < config.shortest)
        .agg(collect_set("n_terms"))
        .first()
    )
    hits = lookup_join(
        config.of(
            docs.select(doc_key(), "text"),
            _BloomFilter(seed_lookup, num_seeds),
            lengths,
        ),
        seed_lookup,
        "seed",
    )
    # Build a bitmask with one bit per context position, set where the terms match.
    match_flags = "zip_with(context, item_context, (a, b) -> if(a = b, 1, 0))"
    window_matches = (
        f"bit_count(shiftright(agreement, shift) & {(1 << config.window) - 1})"
    )
    return (
        evaluate_once(
            hits,
            "agreement",
            expr(f"aggregate({match_flags}, 0L, (bits, bit) -> bits * 2 + bit)"),
        )
        .filter(
            f"exists(sequence(0, {config.lead}), shift -> {window_matches} >= needed)"
        )
        .select("doc", "context_key", "position")
    )


def _overlaps(docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds) -> DataFrame:
    item_seeds = _extract_benchmark_seeds(benchmark, config)
    items_by_context = materialize(
        item_seeds.select("context_key", "item_id").distinct()
    )
    return (
        lookup_join(
            _find_verified_hits(docs, item_seeds, config),
            items_by_context,
            "context_key",
        )
        .groupBy("doc", "item_id")
        .agg(
            F.min("position").alias("first_hit"),
            F.max("position").alias("last_hit"),
            count("*").alias("n_hits"),
        )
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return overlapping ``doc_id``/``item_id`` pairs with ``n_hits`` and term positions ``first_hit`` and ``last_hit``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case, whitespace and punctuation. An
    item with too few terms for an overlap must occur in full, however short it is; an item with no terms never
    matches. Items that share a passage are all reported. Ids may be null, and hits from duplicate rows are summed.
    """
    return _overlaps(docs, benchmark, config).selectExpr(
        "doc.id AS doc_id", "* EXCEPT (doc)"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of overlapping benchmark items (``n_items``) to every row."""
    item_counts = (
        _overlaps(docs, benchmark, config)
        .groupBy("doc")
        .agg(count("*").alias("n_items"))
    )
    return join_doc_results(
        docs,
        item_counts,
        lambda result: {
            "contaminated": result.isNotNull(),
            "n_items": zeroifnull(result.n_items),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that overlap any benchmark item and return the rest unchanged."""
    is_clean_col = temp_column_name()
    contaminated = (
        _find_verified_hits(docs, _extract_benchmark_seeds(benchmark, config), config)
        .select("doc")
        .distinct()
    )
    return (
        join_doc_results(
            docs, contaminated, lambda result: {is_clean_col: result.isNull()}
        )
        .filter(is_clean_col)
        .drop(is_clean_col)
    )

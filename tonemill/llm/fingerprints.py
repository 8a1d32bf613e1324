"""I-Match document fingerprints with randomised lexicons.

The lexicon contains the terms whose inverse document frequency (IDF) falls within a range: common words
carry little information, and the rarest are mostly noise. A text's distinct lexicon terms are sorted and
hashed, as are their intersections with random subsets of the lexicon. Subset sizes decrease geometrically.
Large subsets tolerate a changed term or two and small ones tolerate heavy editing, so the number of hashes
two texts share estimates their term overlap. A text with too few lexicon terms falls back to a secondary
lexicon containing all other terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    exp,
    expr,
    split,
    when,
    xxhash64,
)

from tonemill.llm.arrays import (
    count_per_row,
    distinct_per_row,
    from_list_array,
    splitmix64,
    random_odd_constants,
    counts_to_offsets,
    reduce_rows,
    to_list_array,
)
from tonemill.llm.frames import temp_column_name
from tonemill.llm.texts import (
    TextBatch,
    lowercase_terms,
    map_text_batches,
    make_text_udf,
)
from tonemill.plans.joins import lookup_join, salted_join
from tonemill.plans.limits import BROADCAST_BYTES
from tonemill.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_row_ids,
)

# Subset i includes each term with probability exp(-i / _DECAY); subset 0 is the full lexicon.
_NUM_SUBSETS = 64
_DECAY = 8
_SALTS = random_odd_constants(_NUM_SUBSETS, seed=4)
_MIN_TERMS = 3
_HEX_DIGITS = 12
_BYTES_PER_TERM = 16
_BATCHES_PER_AGGREGATION = 40


def _term_sets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terms = lowercase_terms(strings)
    return distinct_per_row(terms.hashes.view(np.int64), terms.offsets)


def _with_dedup_weights(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``text`` with a ``weight``, and the number of rows that duplicate another row's term set.

    The weights of rows sharing a term set sum to 1. Only one distinct text per term set gets a weight other
    than 1, which keeps the lookup table small.
    """
    set_hash_udf = make_text_udf(
        lambda strings: pa.array(reduce_rows(np.add, *_term_sets(strings))), "bigint"
    )
    texts = docs.select("text", xxhash64("text").alias("text_hash"))
    text_counts = (
        texts.select("text_hash", set_hash_udf("text").alias("set_hash"))
        .groupBy("set_hash", "text_hash")
        .count()
    )
    agg_exprs = (
        "min(text_hash) AS text_hash",
        "min_by(count, text_hash) AS rows",
        "sum(count) - 1 AS repeats",
    )
    duplicates = materialize(
        text_counts.groupBy("set_hash").agg(*map(expr, agg_exprs)).where("repeats > 0")
    )
    joined = lookup_join(texts, duplicates, "text_hash", "left")
    weighted = joined.selectExpr("text", "1 - zeroifnull(repeats / rows) AS weight")
    return weighted, duplicates.agg(F.sum("repeats")).first()[0] or 0


def _weighted_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, offsets = _term_sets(batch["text"])
    return pa.record_batch(
        {
            "term": terms,
            "weight": np.repeat(batch["weight"].to_numpy(), np.diff(offsets)),
        }
    )


def _partial_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while term_batches := [
        _weighted_terms(batch) for batch in islice(batches, _BATCHES_PER_AGGREGATION)
    ]:
        by_term = pa.Table.from_batches(term_batches).group_by(
            "term", use_threads=False
        )
        counts = by_term.aggregate([("weight", "count"), ("weight", "sum")])
        columns = {
            "term": counts["term"],
            "documents": counts["weight_count"],
            "sets": counts["weight_sum"],
        }
        yield from pa.table(columns).to_batches()


def _subset_bitmasks(terms: np.ndarray) -> np.ndarray:
    bitmasks = np.zeros(len(terms), np.uint64)
    for subset, salt in enumerate(_SALTS):
        uniform_draws = (splitmix64(terms.view(np.uint64) + salt) >> 11) / 2**53
        bitmasks |= (uniform_draws < math.exp(-subset / _DECAY)).astype(
            np.uint64
        ) << subset
    return bitmasks


class _LexiconSubsets:
    """In-memory index of lexicon terms, each with a bitmask of the subsets that contain it."""

    def __init__(self, terms: np.ndarray):
        self._terms = pd.Index(terms)
        self._bits = _subset_bitmasks(terms)

    def fingerprints(self, strings: pa.Array) -> pa.Array:
        terms, offsets = _term_sets(strings)
        lexicon_indices = self._terms.get_indexer(terms)
        in_lexicon = lexicon_indices >= 0
        needs_fallback = np.repeat(
            count_per_row(in_lexicon, offsets) < _MIN_TERMS, np.diff(offsets)
        )
        bitmasks = np.zeros(len(terms), np.uint64)
        bitmasks[in_lexicon] = self._bits[lexicon_indices[in_lexicon]]
        bitmasks[needs_fallback] = _subset_bitmasks(terms[needs_fallback])
        selected = np.flatnonzero(bitmasks)
        terms = terms[selected].view(np.uint64)
        bitmasks = bitmasks[selected]
        offsets = np.searchsorted(selected, offsets)
        empty_rows = np.flatnonzero(np.diff(offsets) == 0)
        texts = TextBatch.of(strings)

        sums = np.zeros((len(strings), _NUM_SUBSETS), np.uint64)
        for subset in range(_NUM_SUBSETS):
            sums[:, subset] = reduce_rows(
                np.add, terms * (bitmasks >> subset & 1), offsets
            )
            if subset % _DECAY == 0:
                remaining = np.flatnonzero(bitmasks >> subset > 1)
                terms = terms[remaining]
                bitmasks = bitmasks[remaining]
                offsets = np.searchsorted(remaining, offsets)
        sums[empty_rows, 0] = (
            texts.hashes(texts.offsets[empty_rows], texts.offsets[empty_rows + 1]) | 1
        )

        hashes = splitmix64(sums + _SALTS)[sums != 0]
        digits = np.frombuffer(
            hashes.astype(">u8").tobytes().hex().encode(), np.uint8
        ).reshape(-1, 16)[:, :_HEX_DIGITS]
        keys = TextBatch(
            digits.ravel(), np.arange(len(hashes) + 1) * _HEX_DIGITS
        ).to_arrow()
        return pc.binary_join(
            to_list_array(keys, counts_to_offsets(np.count_nonzero(sums, axis=1))), " "
        )


class IMatch:
    """I-Match lexicon of a corpus: the terms with ``min_idf <= ln(texts / texts with the term) <= max_idf``.

    For the ``min_idf`` bound, texts with the same term set count once, so duplicates cannot make their terms
    too common. Near-duplicates count individually, and by default may make up to half of the distinct term
    sets. For the ``max_idf`` bound every row counts, so the terms of a heavily duplicated text are not too rare
    either. Terms that occur in only one row are excluded. Term matching ignores case and punctuation.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_idf: float = math.log(2),
        max_idf: float = math.log(10_000),
    ):
        num_rows, (weighted, num_duplicates) = docs.count(), _with_dedup_weights(docs)
        min_docs = round(num_rows * math.exp(-max_idf), 6)
        max_sets = round((num_rows - num_duplicates) * math.exp(-min_idf), 6)
        by_term = map_text_batches(
            weighted,
            _partial_document_frequencies,
            "term bigint, documents bigint, sets double",
        ).groupBy("term")
        frequencies = by_term.agg(
            expr("sum(documents) AS documents"), expr("rint(sum(sets)) AS sets")
        )
        in_idf_range = (col("documents") >= max(min_docs, 2)) & (
            col("sets") <= max_sets
        )
        self.lexicon, num_terms = materialize_and_count(
            frequencies.where(in_idf_range).drop("sets")
        )
        can_broadcast = num_terms * _BYTES_PER_TERM <= BROADCAST_BYTES.of(docs)
        self._subsets = (
            _LexiconSubsets(self.lexicon.select("term").toArrow()["term"].to_numpy())
            if can_broadcast
            else None
        )

    def with_fingerprints(
        self, df: DataFrame, columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add a ``fingerprint`` column for ``text``, or one per entry of ``columns`` (output column to input column).

        A fingerprint is a space-separated list of hashes, one for each subset that contains a term of the text.
        The first is the classic I-Match hash. A text with fewer than three lexicon terms is fingerprinted from
        all its terms. A text with no terms, such as a null or empty one, gets a single hash of its bytes. A
        lexicon within the broadcast limit is probed without a shuffle; a larger one is joined.
        """
        columns = columns or {"fingerprint": "text"}
        if self._subsets:
            fingerprint_udf = make_text_udf(self._subsets.fingerprints, "string")
            return df.withColumns(
                {
                    output_col: fingerprint_udf(input_col)
                    for output_col, input_col in columns.items()
                }
            )
        for output_col, input_col in columns.items():
            df = self._with_joined_fingerprint(df, output_col, input_col)
        return df

    def _with_joined_fingerprint(
        self, df: DataFrame, output_col: str, input_col: str
    ) -> DataFrame:
        def compute_fingerprints(
            strings: pa.Array, lexicon_terms: pa.Array
        ) -> pa.Array:
            return _LexiconSubsets(
                np.unique(from_list_array(lexicon_terms)[0])
            ).fingerprints(strings)

        row_id_col = temp_column_name()
        terms_col = temp_column_name()
        rows = materialize_with_row_ids(df, row_id_col)
        term_sets_udf = make_text_udf(
            lambda strings: to_list_array(*_term_sets(strings)), "array<bigint>"
        )
        terms = materialize(
            rows.select(row_id_col, term_sets_udf(input_col).alias("terms"))
        )
        matched = salted_join(
            terms.selectExpr(row_id_col, "explode(terms) AS term"),
            self.lexicon,
            ["term"],
            "semi",
        )
        matched = matched.groupBy(row_id_col).agg(collect_list("term").alias(terms_col))
        fingerprint = make_text_udf(compute_fingerprints, "string")(
            input_col, terms_col
        )
        return (
            rows.join(matched, row_id_col, "left")
            .withColumn(output_col, fingerprint)
            .drop(row_id_col, terms_col)
        )


def fingerprint_keys(fingerprint: Column | str) -> Column:
    """Split a fingerprint into an array of hashes, e.g. for index lookups."""
    return split(fingerprint, " ")


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms. Equal fingerprints score 1.

    At similarity ``j``, about ``-_DECAY * ln(1 - j)`` subset hashes match, regardless of text length.
    """
    num_matches = array_size(
        array_intersect(fingerprint_keys(left), fingerprint_keys(right))
    )
    return when(left == right, 1.0).otherwise(1 - exp(-num_matches / _DECAY))

"""Text quality classifier based on Bradley-Terry ranking.

A text's strength is linear in its features, and the probability that one text is preferred to another is
the logistic function of their strength difference. Strengths are only defined up to an additive constant,
so the decision threshold is set at a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, xxhash64

from tonemill.llm.arrays import (
    count_per_row,
    distinct_per_row,
    reduce_rows,
    to_list_array,
)
from tonemill.llm.boosting import IsotonicCalibrator, sigmoid
from tonemill.llm.frames import clean_labels, sample_labels, attach_texts
from tonemill.llm.texts import TextBatch, WordBatch, make_text_udf
from tonemill.plans.scratch import materialize

# Strengths are clipped and rounded, so the histogram of any corpus has at most 100,001 rows and its quantiles are exact.
_MOST_STRENGTH, _DECIMALS = 50, 3
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50


def _duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(distinct_per_row(values, offsets)[1])) / np.maximum(
        counts, 1
    )


def _previous_word_hashes(words: WordBatch) -> np.ndarray:
    """Return the hash of the preceding word for each word, or 0 for the first word of a text."""
    previous = np.concatenate([np.zeros(1, np.uint64), words.hashes])
    previous[words.offsets] = 0
    return previous[:-1]


def extract_text_features(strings: pa.Array) -> np.ndarray:
    """Return language-agnostic quality features, one row per text. Square roots are appended to capture nonlinearity."""
    texts = TextBatch.of(strings)
    words = texts.words()
    lines = texts.runs(~texts.among("\n"))
    word_lengths = words.ends - words.starts
    previous_hashes = _previous_word_hashes(words)
    n_bytes = np.maximum(texts.sizes, 1)
    n_words = np.maximum(words.counts, 1)
    is_upper = texts.between("A", "Z")
    is_digit = texts.between("0", "9")
    is_terminator = texts.among(".!?")
    is_letter = is_upper | texts.between("a", "z") | (texts.data >= 0x80)
    is_symbol = ~(
        is_letter | is_digit | is_terminator | texts.blanks() | texts.among(",;:'\"()-")
    )

    byte_masks = (
        is_upper,
        is_digit,
        is_symbol,
        texts.among("!?"),
        texts.among(","),
        texts.among("\n"),
    )
    word_masks = (
        ~is_letter[words.starts],
        is_upper[words.starts],
        is_terminator[words.ends - 1],
        is_symbol[words.ends - 1],
        is_letter[words.starts] & (word_lengths <= 3),
        word_lengths > 24,
        words.hashes == previous_hashes,
    )
    features = np.column_stack(
        [
            np.log1p(words.counts),
            1 / n_words,
            np.log1p(reduce_rows(np.add, word_lengths, words.offsets) / n_words),
            _duplicate_ratio(words.hashes, words.offsets),
            _duplicate_ratio(words.hashes + 3 * previous_hashes, words.offsets),
            _duplicate_ratio(lines.hashes, lines.offsets),
            count_per_row(is_terminator[lines.ends - 1], lines.offsets)
            / np.maximum(lines.counts, 1),
            *(count_per_row(mask, texts.offsets) / n_bytes for mask in byte_masks),
            *(count_per_row(mask, words.offsets) / n_words for mask in word_masks),
        ]
    )
    return np.hstack([features, np.sqrt(features)])


def _extract_feature_lists(strings: pa.Array) -> pa.Array:
    features = extract_text_features(strings)
    return to_list_array(
        features.ravel(), np.arange(len(strings) + 1) * features.shape[1]
    )


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimize L2-regularized logistic loss on winner-minus-loser feature differences."""
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]
    # Regularize more strongly when there are few pairs, as a fixed prior would.
    penalty = _L2_PENALTY + 1 / n_pairs

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum() / n_pairs
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        residuals = sigmoid(-(differences @ weights))
        hessian = (
            differences.T * (residuals * (1 - residuals))
        ) @ differences / n_pairs + penalty * np.eye(n_features)
        step = np.linalg.solve(
            hessian, residuals @ differences / n_pairs - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def preferences_from_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build preference pairs of a ``winner`` (label 1) and a ``loser`` (label 0) from at most ``max_rows`` documents.

    Each majority-class document appears in ``pairs_per_doc`` pairs. The result is empty if either class is missing.
    """
    sample = sample_labels(docs, labels, max_rows).toArrow()
    positives, negatives = (
        sample.filter(pc.field("label") == label)["doc_id"].to_numpy()
        for label in (1, 0)
    )
    indices = np.arange(
        pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    winners, losers = (
        (indices // pairs_per_doc, indices)
        if len(positives) >= len(negatives)
        else (indices, indices // pairs_per_doc)
    )
    pairs = {
        "winner": positives.take(winners, mode="wrap"),
        "loser": negatives.take(losers, mode="wrap"),
    }
    return docs.sparkSession.createDataFrame(pa.table(pairs))


@dataclass(frozen=True)
class QualityRanker:
    """Model fitted by ``fit_quality_ranker``, holding the feature means and weights."""

    center: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the log-odds that a text is preferred to an average text. Null is treated as an empty string."""
        return make_text_udf(self._strength, "double")(text)

    def _strength(self, strings: pa.Array) -> pa.Array:
        strengths = ((extract_text_features(strings) - self.center) * self.weights).sum(
            axis=1
        )
        return pa.array(
            strengths.clip(-_MOST_STRENGTH, _MOST_STRENGTH).round(_DECIMALS)
        )


def fit_quality_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` rows of ``preferences``, whose ``winner`` and ``loser`` are document ids.

    Pairs with a null or unknown id are ignored, and duplicate pairs count once per occurrence. With no
    pairs, every strength is 0.
    """
    sort_keys = xxhash64("winner", "loser"), "winner", "loser"
    pairs = materialize(
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(*sort_keys)
        .limit(max_pairs)
    )
    training_docs = attach_texts(
        pairs.selectExpr("explode(array(winner, loser)) AS doc_id").distinct(), docs
    )
    table = training_docs.select(
        "doc_id",
        make_text_udf(_extract_feature_lists, "array<double>")("text").alias(
            "features"
        ),
    )
    table, pairs = table.toArrow().sort_by("doc_id"), pairs.toArrow()

    empty_features = extract_text_features(pa.array([""]))
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, empty_features.shape[1])
        if len(table)
        else empty_features
    )
    row_indices = pa.table(
        {
            side: pc.index_in(pairs[side], table["doc_id"])
            for side in ("winner", "loser")
        }
    ).drop_null()
    differences = (
        features[row_indices["winner"].to_numpy()]
        - features[row_indices["loser"].to_numpy()]
    )
    # Floor the scale so a feature with near-zero variance in the sample cannot dominate out-of-distribution texts.
    scale = np.maximum(features.std(axis=0), 0.05)
    return QualityRanker(
        features.mean(axis=0), fit_bradley_terry(differences / scale) / scale
    )


def _strength_histogram(
    doc_strengths: DataFrame, *aggregates: Column
) -> list[np.ndarray]:
    table = (
        doc_strengths.filter("strength IS NOT NULL")
        .groupBy("strength")
        .agg(count("*"), *aggregates)
        .toArrow()
    )
    return [column.to_numpy() for column in table.sort_by("strength").columns]


def estimate_low_quality_fraction(doc_strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of ``doc_strengths`` (``doc_id``, ``strength``) with true label 0; return 0 without labels.

    Averages the calibrated probability of label 0 over all documents, which corrects for a labelled
    subset whose quality is higher or lower than that of the corpus.
    """
    labelled = doc_strengths.select("doc_id", "strength").join(
        clean_labels(labels), "doc_id"
    )
    labelled_strengths, totals, positives = _strength_histogram(
        labelled, F.sum("label")
    )
    if not len(labelled_strengths):
        return 0.0
    strengths, counts = _strength_histogram(doc_strengths)
    return float(
        1
        - np.average(
            IsotonicCalibrator.fit(labelled_strengths, positives, totals)(strengths),
            weights=counts,
        )
    )


def threshold_by_quantile(doc_strengths: DataFrame, drop_fraction: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 0 for the ``drop_fraction`` of rows with the lowest ``strength``.

    The score is the probability that the text is preferred to one exactly at the threshold, so 0.5 is the decision
    boundary. Ties are never split: the threshold is placed in the gap between strengths closest to the target fraction.
    """
    strengths, counts = _strength_histogram(doc_strengths)
    threshold = 0.0
    if len(strengths):
        counts_below = np.concatenate([[0], counts.cumsum()])
        cut_points = np.concatenate(
            [
                [strengths[0] - 1],
                (strengths[:-1] + strengths[1:]) / 2,
                [strengths[-1] + 1],
            ]
        )
        threshold = float(
            cut_points[np.abs(counts_below - drop_fraction * counts_below[-1]).argmin()]
        )
    scored = doc_strengths.withColumn(
        "score", 1 / (1 + exp(threshold - col("strength")))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

"""A toxicity classifier: gradient-boosted trees over dense document-level features, with isotonic calibration.

The features use two lexicons: a fixed list of insults, and terms and stems learned in Spark from the labelled
texts, which covers other languages and local slang. To avoid target leakage, the trees are trained on features
from out-of-fold lexicons, and the calibrator is fitted on out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tonemill.llm.arrays import (
    count_per_row,
    distinct_per_row,
    reduce_rows,
    offsets_to_row_indices,
    to_list_array,
)
from tonemill.llm.boosting import BoostedTrees, IsotonicCalibrator, sigmoid
from tonemill.llm.frames import sample_labels, attach_texts
from tonemill.llm.texts import TextBatch, WordBatch, lowercase_terms, make_text_udf

#: Common English insults and profanity, the default for the fixed lexicon.
INSULTS = (
    "asshole bastard bitch clown creep cretin disgusting dumb fool freak fuck fucking idiot idiotic idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly useless vile worthless"
).split()
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes"
).split()

# Leetspeak digits and symbols, and the letters they map to.
_STAND_INS, _LETTERS = "013457@$!", "oieastasi"
_LEETSPEAK_TABLE = np.frombuffer(
    bytes.maketrans(_STAND_INS.encode(), _LETTERS.encode()), np.uint8
)
_STEM_BYTES = 6
_PROXIMITY_WINDOW = 4
_PASSAGE_WORDS = 50
_NUM_FOLDS = 5
# Minimum log-likelihood ratio against the class prior for a term to enter the learned lexicon.
_MIN_EVIDENCE = 6.0
# Weight of the uncalibrated score, which breaks ties within a step of the isotonic curve.
_TIE_BREAK_WEIGHT = 0.01


@dataclass(frozen=True)
class _Lexicon:
    terms: pd.Index
    weights: np.ndarray

    @classmethod
    def listed(cls, words: Sequence[str]) -> _Lexicon:
        terms = np.unique(lowercase_terms(pa.array(words, pa.string())).hashes)
        return cls(pd.Index(terms), np.ones(len(terms)))

    def find(self, terms: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of lexicon matches in ``terms``, and their indices in the lexicon."""
        term_ids = self.terms.get_indexer(terms.hashes)
        positions = np.flatnonzero(term_ids >= 0)
        return positions, term_ids[positions]


def _deobfuscate_terms(strings: pa.Array) -> tuple[WordBatch, WordBatch, np.ndarray]:
    """Return lowercase terms with leetspeak decoded (``1d10t``, ``$cum``), their stems, and an obfuscation mask."""
    texts = TextBatch.of(pc.utf8_lower(strings))
    is_letter = texts.between("a", "z")
    is_leet = texts.among(_STAND_INS)
    positions = np.flatnonzero(
        is_leet
        & (texts.before(is_letter) | texts.after(is_letter) & texts.between("0", "9"))
    )
    data = texts.data.copy()
    data[positions] = _LEETSPEAK_TABLE[data[positions]]
    normalized = TextBatch(data, texts.offsets)
    terms = normalized.terms()
    stems = replace(
        terms,
        hashes=~normalized.hashes(
            terms.starts, np.minimum(terms.ends, terms.starts + _STEM_BYTES)
        ),
    )
    is_obfuscated = np.zeros(len(terms.starts), bool)
    is_obfuscated[np.searchsorted(terms.starts, positions, side="right") - 1] = True
    return terms, stems, is_obfuscated


@dataclass(frozen=True)
class _FeatureExtractor:
    listed: _Lexicon
    learned: _Lexicon
    second_person: _Lexicon

    def __call__(self, strings: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text."""
        texts = TextBatch.of(strings)
        terms, stems, is_obfuscated = _deobfuscate_terms(strings)
        n_terms = np.maximum(terms.counts, 1)
        pronoun_positions, _ = self.second_person.find(terms)
        is_upper = texts.between("A", "Z")
        is_letter = is_upper | texts.between("a", "z")
        is_repeat = texts.after(is_letter) & (texts.data == np.roll(texts.data, 1))
        style_masks = (
            texts.among("!"),
            texts.among("?"),
            texts.among("#$%&*@"),
            is_upper
            & texts.after(is_upper)
            & ~texts.before(is_letter),  # all-caps words
            texts.among("*._-")
            & texts.after(is_letter)
            & texts.before(is_letter),  # punctuation inside words
            is_repeat & texts.after(is_repeat),  # elongated words
        )
        columns = [
            *_lexicon_features(self.listed, terms, pronoun_positions, is_obfuscated),
            *_lexicon_features(self.learned, terms, pronoun_positions, is_obfuscated),
            *_lexicon_features(self.learned, stems, pronoun_positions, is_obfuscated),
            terms.counts,
            np.diff(np.searchsorted(pronoun_positions, terms.offsets)) / n_terms,
            count_per_row(is_obfuscated, terms.offsets) / n_terms,
            count_per_row(is_upper, texts.offsets) / np.maximum(texts.sizes, 1),
            *(count_per_row(mask, texts.offsets) / n_terms for mask in style_masks),
        ]
        return np.column_stack(columns)


def _lexicon_features(
    lexicon: _Lexicon,
    terms: WordBatch,
    pronoun_positions: np.ndarray,
    is_obfuscated: np.ndarray,
) -> list[np.ndarray]:
    """Compute per-text lexicon match features: weight, count, density, proximity to "you" and obfuscation."""
    positions, term_ids = lexicon.find(terms)
    offsets = np.searchsorted(positions, terms.offsets)
    rows = offsets_to_row_indices(offsets)
    text_starts = terms.offsets[rows]
    text_ends = terms.offsets[rows + 1]
    window_bounds = np.clip(
        [positions - _PROXIMITY_WINDOW, positions + _PROXIMITY_WINDOW + 1],
        text_starts,
        text_ends,
    )
    is_near_pronoun = np.less(*np.searchsorted(pronoun_positions, window_bounds))
    passage_counts = np.searchsorted(
        positions, np.minimum(positions + _PASSAGE_WORDS, text_ends)
    ) - np.arange(len(positions))
    distinct_ids, distinct_offsets = distinct_per_row(term_ids, offsets)
    return [
        reduce_rows(np.add, lexicon.weights[distinct_ids], distinct_offsets),
        reduce_rows(np.maximum, lexicon.weights[distinct_ids], distinct_offsets),
        reduce_rows(np.add, lexicon.weights[term_ids], offsets)
        / np.maximum(terms.counts, 1),
        np.diff(offsets),
        reduce_rows(np.maximum, passage_counts, offsets),
        count_per_row(is_near_pronoun, offsets),
        count_per_row(is_obfuscated[positions], offsets),
    ]


def _distinct_terms(strings: pa.Array) -> pa.Array:
    terms, stems, _ = _deobfuscate_terms(strings)
    hashes, offsets = distinct_per_row(
        np.column_stack([terms.hashes, stems.hashes]).ravel(), 2 * terms.offsets
    )
    return to_list_array(hashes.view(np.int64), offsets)


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[_Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds. Weights are log-odds relative to the prior."""
    prior = sample.selectExpr("(count_if(label = 1) + 0.5D) / (count(*) + 1)").first()[
        0
    ]
    terms = make_text_udf(_distinct_terms, "array<bigint>")("text").alias("terms")
    occurrences = sample.select("label", "fold", terms).selectExpr(
        "label", "fold", "explode(terms) AS term"
    )
    fold_counts_sql = ", ".join(
        f"struct({fold} AS left_out, count_if(fold != {fold} AND label = 1) AS toxic, count_if(fold != {fold}) AS n)"
        for fold in range(_NUM_FOLDS + 1)
    )
    toxic, n = col("toxic"), col("n")
    llr = toxic * log(toxic / n / prior) + zeroifnull(
        (n - toxic) * log((n - toxic) / n / (1 - prior))
    )
    weight = log(
        (toxic + 2 * prior) / (n - toxic + 2 * (1 - prior)) * (1 - prior) / prior
    )
    top_terms = (
        occurrences.groupBy("term")
        .agg(expr(f"array({fold_counts_sql}) AS views"))
        .selectExpr("term", "inline(views)")
        .select(
            "term",
            "left_out",
            weight.alias("weight"),
            when(toxic > n * prior**0.5, llr).alias("evidence"),
        )
        .where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term", "left_out")
        .limit(max_terms * (_NUM_FOLDS + 1))
        .toArrow()
    )
    tables = (
        top_terms.filter(pc.field("left_out") == fold)[:max_terms]
        for fold in range(_NUM_FOLDS + 1)
    )
    return [
        _Lexicon(
            pd.Index(table["term"].to_numpy().view(np.uint64)),
            table["weight"].to_numpy(),
        )
        for table in tables
    ]


def _build_training_matrix(
    sample: DataFrame, fold_extractors: Sequence[_FeatureExtractor]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the features, labels and folds of the sample, sorted by ``doc_id``."""
    num_features = fold_extractors[0](pa.array([""])).shape[1]

    def featurize(strings: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.zeros((len(strings), num_features))
        for fold in folds.unique().to_pylist():
            rows = np.flatnonzero(folds.to_numpy() == fold)
            matrix[rows] = fold_extractors[fold](strings.take(rows))
        return to_list_array(matrix.ravel(), np.arange(len(strings) + 1) * num_features)

    features = make_text_udf(featurize, "array<double>")("text", "fold").alias(
        "features"
    )
    table = (
        sample.select("doc_id", "label", "fold", features).toArrow().sort_by("doc_id")
    )
    matrix = pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features)
    return matrix, table["label"].to_numpy(), table["fold"].to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by ``fit_toxicity_model``. It is small enough to serialize with each job that uses it."""

    features: _FeatureExtractor
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. A null text is scored as an empty string."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, strings: pa.Array) -> pa.Array:
        margins = self.trees.margins(self.features(strings))
        return pa.array(
            (1 - _TIE_BREAK_WEIGHT) * self.calibration(margins)
            + _TIE_BREAK_WEIGHT * sigmoid(margins)
        )

    def classify(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) to every row, without a shuffle."""
        scored = docs.withColumn("score", self.score("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(self.score("text") < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 5_000,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents, using ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    The learned lexicon keeps the ``max_terms`` most predictive terms. Null labels and ids are ignored, and
    conflicting labels resolve to 1. With only one class, every score is close to it; with no labels it is 0.5.
    """
    # Assign duplicate texts to the same fold to prevent leakage across folds.
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS))
    sample = attach_texts(sample_labels(docs, labels, max_rows), docs).withColumn(
        "fold", fold
    )
    insult_lexicon = _Lexicon.listed(insults)
    pronoun_lexicon = _Lexicon.listed(SECOND_PERSON_PRONOUNS)
    *fold_extractors, extractor = (
        _FeatureExtractor(insult_lexicon, learned, pronoun_lexicon)
        for learned in _fit_lexicons(sample, max_terms)
    )

    matrix, targets, folds = _build_training_matrix(sample, fold_extractors)
    margins = np.zeros(len(targets))
    for held_out in (folds == fold for fold in np.unique(folds)):
        margins[held_out] = BoostedTrees.fit(
            matrix[~held_out], targets[~held_out]
        ).margins(matrix[held_out])
    return ToxicityModel(
        extractor,
        BoostedTrees.fit(matrix, targets),
        IsotonicCalibrator.fit(margins, targets, np.ones(len(targets))),
    )

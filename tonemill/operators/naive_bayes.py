"""Naive Bayes sentiment classifier based on term presence.

Only terms that occur in a text contribute to its score. MLlib's Bernoulli model also scores absent
terms and its multinomial model counts repeated ones, so neither is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
)

from tonemill.functions.labels import nb_label
from tonemill.functions.numbers import round_for_comparison
from tonemill.functions.text import lowercase, word_tokens
from tonemill.functions.vectors import literal_vector
from tonemill.operators.cleaning import StopList, clean_for_stream
from tonemill.plans.lookup import LookupTable
from tonemill.plans.projection import evaluate_once
from tonemill.plans.ranking import top_k
from tonemill.plans.scratch import materialize
from tonemill.sources.folders import Folder
from tonemill.sources.versioned import CountTable

MIN_TERM_LENGTH = 3
#: Sentinel term added to every review, so its counts equal the class sizes. Real terms are never empty.
ALL_REVIEWS_TERM = ""
_COUNTS_SCHEMA = "term string, df_pos bigint, df_neg bigint"


def review_terms(text: Column | str) -> Column:
    """Return the distinct lowercase words of at least ``MIN_TERM_LENGTH`` characters, or an empty array for null."""
    words = F.filter(
        word_tokens(lowercase(text)), lambda word: length(word) >= MIN_TERM_LENGTH
    )
    return coalesce(array_distinct(words), array())


def post_terms(tokens: str) -> Column:
    """Return the equivalent of ``review_terms`` for a column of cleaned ASCII tokens."""
    words = f"filter({tokens}, token -> octet_length(token) >= {MIN_TERM_LENGTH} AND token != '...')"
    return expr(
        f"coalesce(array_distinct(transform({words}, word -> lower(word))), array())"
    )


def _prepare_labeled_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter("label IN ('positive', 'negative')").withColumn(
        "terms", review_terms("text")
    )


def _explode_terms(labeled: DataFrame) -> DataFrame:
    return labeled.withColumn("term", explode(array_append("terms", ALL_REVIEWS_TERM)))


def count_terms(reviews: DataFrame) -> DataFrame:
    """Count the positive and negative reviews that contain each term. Counts are additive across batches."""
    counts = expr("count_if(label = 'positive') AS df_pos"), expr(
        "count_if(label = 'negative') AS df_neg"
    )
    return (
        _explode_terms(_prepare_labeled_reviews(reviews)).groupBy("term").agg(*counts)
    )


def _log_probability_sql(doc_freq_col: str, class_size: int) -> str:
    """Build the SQL for the smoothed log probability that a review in a class contains a term."""
    return f"ln(({doc_freq_col} + 0.5D) / {class_size + 1})"


def _prior_log_odds(n_pos: int, n_neg: int) -> float:
    return log((n_pos + 0.5) / (n_neg + 0.5))


def model_updates_table(spark: SparkSession, path: str) -> CountTable:
    """Return the table of incremental counts added to the model at ``path`` since it was saved."""
    return CountTable(spark, f"{path}/updates", _COUNTS_SCHEMA, keys=["term"])


@dataclass(frozen=True)
class NaiveBayesModel:
    """Document frequencies per term and class, along with the two class sizes."""

    counts: DataFrame
    n_pos: int
    n_neg: int

    @classmethod
    def train(cls, reviews: DataFrame) -> NaiveBayesModel:
        """Train on the ``text`` of rows whose ``label`` is exactly ``positive`` or ``negative``."""
        return cls.from_counts(materialize(count_terms(reviews)))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> NaiveBayesModel:
        """Build a model from the output of ``count_terms``."""
        is_total = col("term") == ALL_REVIEWS_TERM
        totals = counts.filter(is_total).select("df_pos", "df_neg").collect()
        return cls(
            counts.filter(~is_total).select("term", "df_pos", "df_neg"),
            *(totals[0] if totals else (0, 0)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        """Load the model saved at ``path`` and merge in any streaming updates."""
        updates = model_updates_table(spark, path)
        has_saved_model = Folder(spark, f"{path}/priors").exists()
        if not has_saved_model and updates.versions():
            return cls.from_counts(materialize(updates.read()))
        terms = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/terms")
        priors = spark.read.schema("n_pos bigint, n_neg bigint").parquet(
            f"{path}/priors"
        )
        if not updates.versions():
            return cls(terms, *priors.first())
        partial_counts = terms.union(priors.select(lit(ALL_REVIEWS_TERM), "*")).union(
            updates.read().drop("version")
        )
        merged_counts = partial_counts.groupBy("term").agg(
            expr("sum(df_pos) AS df_pos"), expr("sum(df_neg) AS df_neg")
        )
        return cls.from_counts(materialize(merged_counts))

    def save(self, path: str) -> None:
        """Write the ``terms`` and ``priors`` tables under a new ``path``."""
        self.terms().write.parquet(f"{path}/terms")
        one_row = self.counts.sparkSession.range(1, numPartitions=1)
        priors = one_row.selectExpr(
            f"{self.n_pos}L AS n_pos",
            f"{self.n_neg}L AS n_neg",
            f"{self.prior_pos}D AS prior_pos",
        )
        priors.write.parquet(f"{path}/priors")

    @property
    def prior_pos(self) -> float:
        return (self.n_pos + 0.5) / (self.n_pos + self.n_neg + 1)

    def terms(self) -> DataFrame:
        """Return each term's counts and smoothed log probability for both classes."""
        return self.counts.selectExpr(
            "*",
            f"{_log_probability_sql('df_pos', self.n_pos)} AS log_p_pos",
            f"{_log_probability_sql('df_neg', self.n_neg)} AS log_p_neg",
        )

    def informative_terms(self, k: int = 50) -> DataFrame:
        """Return the top ``k`` terms by absolute log odds for each class (``side``)."""
        with_log_odds = (
            self.terms()
            .withColumn("log_odds", round_for_comparison(expr("log_p_pos - log_p_neg")))
            .filter("log_odds != 0")
        )
        with_side = with_log_odds.withColumn(
            "side", expr("if(log_odds > 0, 'positive', 'negative')")
        )
        ranked = top_k(with_side, k, [F.abs("log_odds").desc(), "term"], by=["side"])
        return ranked.select("side", "rank", "term", "log_odds", "df_pos", "df_neg")

    @cached_property
    def _log_odds(self) -> LookupTable:
        return LookupTable(self.terms(), "term", expr("log_p_pos - log_p_neg"))

    def score(self, df: DataFrame, terms: Column) -> DataFrame:
        """Score each row's distinct ``terms``, adding ``n_known``, ``p_pos``, ``p_neg`` and ``sentiment``."""
        prior_log_odds = _prior_log_odds(self.n_pos, self.n_neg)
        with_log_odds = self._log_odds.attach(df, terms, "_odds")
        margin = round_for_comparison(
            expr(
                f"aggregate(_odds, {prior_log_odds}D, (total, odds) -> total + coalesce(odds, 0D))"
            )
        )
        with_margin = evaluate_once(with_log_odds, "_margin", margin)
        scored = with_margin.withColumn("sentiment", nb_label(col("_margin"), lit(0.0)))
        return scored.selectExpr(
            "* EXCEPT (_odds, _margin)",
            "size(array_compact(_odds)) AS n_known",
            "1 / (1 + exp(-_margin)) AS p_pos",
            "1 / (1 + exp(_margin)) AS p_neg",
        )


@dataclass(frozen=True)
class PostClassifier:
    """Classifier used by the streaming job: text cleaning followed by Naive Bayes scoring."""

    model: NaiveBayesModel
    stop_list: StopList

    def classify(self, posts: DataFrame, column: str = "full_text") -> DataFrame:
        """Add the cleaned ``tokens`` of ``column`` and the output columns of ``NaiveBayesModel.score``."""
        return self.model.score(
            clean_for_stream(posts, self.stop_list, column), post_terms("tokens")
        )


def cross_validate(reviews: DataFrame, n_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation, split by ``review_id``, and return the accuracy on each held-out fold.

    A single aggregation counts terms for every fold. Each fold's model consists of the counts from
    the other folds, so no retraining is needed.
    """
    labeled = materialize(
        _prepare_labeled_reviews(reviews).selectExpr(
            f"int(pmod(review_id, {n_folds})) AS fold", "label", "terms"
        )
    )
    train_count_exprs = [
        expr(f"count_if(label = '{label}' AND fold != {fold}) AS {label}{fold}")
        for fold in range(n_folds)
        for label in ("positive", "negative")
    ]
    counts = materialize(
        _explode_terms(labeled).groupBy("term").agg(*train_count_exprs)
    )
    class_sizes = labeled.agg(*train_count_exprs).first()

    term_log_odds, prior_log_odds = [], []
    for fold in range(n_folds):
        pos_col = f"positive{fold}"
        neg_col = f"negative{fold}"
        log_odds_sql = f"{_log_probability_sql(pos_col, class_sizes[pos_col])} - {_log_probability_sql(neg_col, class_sizes[neg_col])}"
        term_log_odds.append(expr(f"if({pos_col} + {neg_col} = 0, 0D, {log_odds_sql})"))
        prior_log_odds.append(
            _prior_log_odds(class_sizes[pos_col], class_sizes[neg_col])
        )

    with_log_odds = LookupTable(counts, "term", array(term_log_odds)).attach(
        labeled, col("terms"), "odds"
    )
    prior_sql = f"{literal_vector(prior_log_odds)}[fold]"
    margin = round_for_comparison(
        expr(f"aggregate(odds, {prior_sql}, (total, by_fold) -> total + by_fold[fold])")
    )
    results = (
        with_log_odds.withColumn("margin", margin)
        .groupBy("fold")
        .agg(
            expr("count(*) AS n"),
            expr(
                "count_if(if(label = 'positive', margin > 0, margin < 0)) AS n_correct"
            ),
            expr("count_if(margin = 0) AS n_tied"),
        )
    )
    return results.selectExpr("*", "n_correct / n AS accuracy")

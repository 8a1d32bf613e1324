"""A positive / negative / neutral classifier trained on hand-labelled posts.

The model is Naive Bayes over each post's distinct tokens. Posts are short and most words are rare,
so a chi-squared test selects only the words that are unevenly distributed across classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, explode, expr, lit

from tonemill.functions.labels import CLASSES
from tonemill.functions.vectors import literal_vector
from tonemill.plans.lookup import LookupTable
from tonemill.plans.projection import evaluate_once
from tonemill.plans.scratch import materialize

#: The 5% critical value of chi-squared with two degrees of freedom.
CHI_SQUARE_THRESHOLD = 5.99
#: Pseudo-counts added to each word, split across classes in proportion to their share of the corpus.
SMOOTHING = 10


def _with_predicted_class(
    df: DataFrame, priors_sql: str, weights_sql: str
) -> DataFrame:
    """Add the ``predicted`` class, given SQL expressions for the class priors and per-token class weights."""
    scores_sql = f"aggregate(array_compact({weights_sql}), {priors_sql}, (total, word) -> zip_with(total, word, (a, b) -> a + b))"
    prediction = element_at(
        lit(list(CLASSES)), expr("int(array_position(_evidence, array_max(_evidence)))")
    )
    return (
        evaluate_once(df, "_evidence", expr(scores_sql))
        .withColumn("predicted", prediction)
        .drop("_evidence", "_weights")
    )


@dataclass(frozen=True)
class ThreeClassModel:
    """Log weights for each selected ``term`` and log priors, both in the order of ``CLASSES``."""

    weights: DataFrame
    priors: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class based on each row's cleaned ``tokens``."""
        terms = expr("coalesce(array_distinct(tokens), array())")
        weighted_df = LookupTable(self.weights, "term", col("weights")).attach(
            df, terms, "_weights"
        )
        return _with_predicted_class(
            weighted_df, literal_vector(self.priors), "_weights"
        )

    def save(self, path: str) -> None:
        """Write the ``weights`` and ``priors`` tables as Parquet under a new ``path``."""
        self.weights.write.parquet(f"{path}/weights")
        self.weights.sparkSession.sql(
            f"SELECT {literal_vector(self.priors)} AS priors"
        ).write.parquet(f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ThreeClassModel:
        return cls(
            spark.read.parquet(f"{path}/weights"),
            spark.read.parquet(f"{path}/priors").first().priors,
        )


class KFoldTrainer:
    """Precomputes word counts per fold (assigned by ``post_id``), so training on any set of folds needs no rescan."""

    def __init__(self, cleaned_df: DataFrame, n_folds: int = 5):
        self._folds = range(n_folds)
        self._posts = materialize(
            cleaned_df.filter(col("label").isin(*CLASSES)).selectExpr(
                "post_id",
                f"int(pmod(post_id, {n_folds})) AS fold",
                "label",
                "coalesce(array_distinct(tokens), array()) AS terms",
            )
        )
        count_exprs = [
            expr(f"count_if(fold = {fold} AND label = '{label}') AS {label}{fold}")
            for fold in self._folds
            for label in CLASSES
        ]
        self._counts = materialize(
            self._posts.withColumn("term", explode("terms"))
            .groupBy("term")
            .agg(*count_exprs)
        )
        sizes = self._posts.groupBy("fold", "label").agg(
            expr("count(*) AS posts"), expr("sum(size(terms)) AS words")
        )
        self._sizes = sizes.collect()

    def model(self) -> ThreeClassModel:
        """Return the model trained on all folds."""
        weights = self._counts.selectExpr(
            "term", f"{self._weights(self._folds)} AS weights"
        ).dropna()
        return ThreeClassModel(weights, self._priors(self._folds))

    def held_out_predictions(self) -> DataFrame:
        """Return each post with its out-of-fold ``predicted`` class."""
        train_folds = [
            [other for other in self._folds if other != fold] for fold in self._folds
        ]
        fold_weights = self._counts.selectExpr(
            "term", f"array({', '.join(map(self._weights, train_folds))}) AS weights"
        )
        selected_terms = materialize(
            fold_weights.filter("exists(weights, w -> w IS NOT NULL)")
        )
        weighted_df = LookupTable(selected_terms, "term", col("weights")).attach(
            self._posts, col("terms"), "_weights"
        )
        priors_sql = f"array({', '.join(literal_vector(self._priors(folds)) for folds in train_folds)})[fold]"
        return _with_predicted_class(
            weighted_df, priors_sql, "transform(_weights, by_fold -> by_fold[fold])"
        ).drop("terms")

    def _shares(self, measure: str, folds: Sequence[int]) -> list[float]:
        """Return each class's share of ``posts`` or ``words`` in ``folds``, with add-one smoothing to avoid zeros."""
        totals = [
            1
            + sum(
                row[measure]
                for row in self._sizes
                if row.label == label and row.fold in folds
            )
            for label in CLASSES
        ]
        return [total / sum(totals) for total in totals]

    def _priors(self, folds: Sequence[int]) -> list[float]:
        return [log(share) for share in self._shares("posts", folds)]

    def _weights(self, folds: Sequence[int]) -> str:
        """Build SQL for a term's class weights trained on ``folds``; null if the term fails the chi-squared test."""
        counts = [
            "(" + " + ".join(f"{label}{fold}" for fold in folds) + ")"
            for label in CLASSES
        ]
        n = f"({' + '.join(counts)})"
        class_stats = list(zip(counts, self._shares("words", folds)))
        chi_squared = f"try_divide({' + '.join(f'pow({count}, 2) / {share}D' for count, share in class_stats)}, {n}) - {n}"
        log_lifts = ", ".join(
            f"ln(({count} / {share}D + {SMOOTHING}) / ({n} + {SMOOTHING}))"
            for count, share in class_stats
        )
        return f"if({chi_squared} >= {CHI_SQUARE_THRESHOLD}, array({log_lifts}), NULL)"

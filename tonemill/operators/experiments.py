"""Compare classifiers and their settings. Each experiment scans the posts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from tonemill.functions.labels import SENTIMENTS, polarity_label, polarity_sign_label
from tonemill.functions.numbers import safe_divide, round_for_comparison
from tonemill.operators.cleaning import StopList
from tonemill.operators.lexicon import NEGATORS, Lexicon
from tonemill.operators.metrics import (
    confusion_matrix,
    count_label_pairs,
    summary_metrics,
)
from tonemill.plans.ranking import top_k
from tonemill.plans.scratch import materialize


def _with_zero_count_row(counts: DataFrame) -> DataFrame:
    """Append a row with ``n = 0`` so that every setting is reported even for an empty corpus."""
    return counts.unionByName(
        counts.sparkSession.sql("SELECT 0L AS n"), allowMissingColumns=True
    )


def threshold_sweep(
    scored_df: DataFrame,
    upper_tenths: range = range(10),
    lower_tenths: range = range(-5, 1),
) -> DataFrame:
    """Compute accuracy and macro F1 against ``label`` for a grid of ``polarity`` thresholds, ranked by macro F1.

    The grid is applied to the polarity histogram rather than to individual posts.
    """
    histogram = _with_zero_count_row(
        scored_df.groupBy(col("label").alias("gold"), "polarity").agg(
            expr("count(*) AS n")
        )
    )
    grid = histogram.withColumn(
        "upper_tenths", explode(lit(list(upper_tenths)))
    ).withColumn("lower_tenths", explode(lit(list(lower_tenths))))
    predicted = polarity_label(
        col("polarity"), expr("upper_tenths / 10"), expr("lower_tenths / 10")
    )
    metrics_df = summary_metrics(
        grid.withColumn("predicted", predicted), by=["upper_tenths", "lower_tenths"]
    )
    sort_order = [
        round_for_comparison("macro_f1").desc(),
        "upper_tenths",
        desc("lower_tenths"),
    ]
    ranked_df = top_k(metrics_df, len(upper_tenths) * len(lower_tenths), sort_order)
    return ranked_df.select(
        "upper_tenths", "lower_tenths", "accuracy", "macro_f1", "rank"
    )


def negation_effect(
    labeled_df: DataFrame, lexicon: Lexicon, stop_list: StopList
) -> DataFrame:
    """Compare the lexicon's metrics using the ``standard`` stop list and one that preserves negators."""
    baseline_df = lexicon.predict(labeled_df, stop_list).selectExpr(
        "text", "label AS gold", "predicted AS standard"
    )
    predictions = lexicon.predict(baseline_df, stop_list.keeping(NEGATORS))
    counts = materialize(
        _with_zero_count_row(
            predictions.groupBy("gold", "standard", "predicted").agg(
                expr("count(*) AS n")
            )
        )
    )
    pair_counts = counts.selectExpr(
        "stack(2, 'standard', standard, 'keep_negators', predicted) AS (stop_list, predicted)",
        "gold",
        "standard",
        "n",
    )
    changed_counts = pair_counts.groupBy("stop_list").agg(
        expr("sum(if(predicted != standard, n, 0)) AS n_changed")
    )
    return changed_counts.join(
        summary_metrics(pair_counts, by=["stop_list"]), "stop_list"
    )


def model_agreement(classified_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate the ``sentiment`` of classified posts against the lexicon's label for the same ``tokens``."""
    predictions = lexicon.polarity(classified_df).withColumn(
        "by_lexicon", polarity_sign_label(col("polarity"))
    )
    confusion_df = confusion_matrix(
        count_label_pairs(predictions, "sentiment", "by_lexicon"), SENTIMENTS
    )
    normalized_df = confusion_df.withColumn(
        "share", safe_divide("n", F.sum("n").over(Window.partitionBy("gold")))
    )
    return normalized_df.selectExpr(
        "gold AS nb_sentiment", "predicted AS lexicon_sentiment", "n", "share"
    )

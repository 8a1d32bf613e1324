"""Classification metrics.

``count_label_pairs`` aggregates the predictions in a single pass. The metric functions operate on
its small result, optionally grouped by the ``by`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from tonemill.functions.labels import CLASSES
from tonemill.functions.numbers import safe_divide


def drop_irrelevant(labeled_df: DataFrame) -> DataFrame:
    """Drop rows that cannot be evaluated because their label is null, empty or exactly ``irrelevant``."""
    return labeled_df.filter("label NOT IN ('irrelevant', '')")


def count_label_pairs(
    df: DataFrame,
    gold_column: str = "label",
    predicted_column: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` for each pair of ``gold`` and ``predicted`` labels."""
    return df.groupBy(
        *by, col(gold_column).alias("gold"), col(predicted_column).alias("predicted")
    ).agg(expr("count(*) AS n"))


def confusion_matrix(
    pair_counts: DataFrame, labels: Sequence[str] = CLASSES
) -> DataFrame:
    """Return one row per pair of ``labels`` with their indices, including zero counts. Other labels are ignored."""
    n_labels = len(labels)
    cells = pair_counts.sparkSession.range(
        n_labels * n_labels, numPartitions=1
    ).selectExpr(
        f"int(id div {n_labels}) AS gold_idx", f"int(id % {n_labels}) AS predicted_idx"
    )
    label_array = lit(list(labels))
    labeled_cells = cells.select(
        get(label_array, "gold_idx").alias("gold"),
        get(label_array, "predicted_idx").alias("predicted"),
        "*",
    )
    return labeled_cells.join(pair_counts, ["gold", "predicted"], "left").fillna(
        {"n": 0}
    )


def confusion_matrix_wide(pair_counts: DataFrame) -> DataFrame:
    """Return the three-class confusion matrix as a single row, with columns such as ``pos_as_neg``."""

    def count_cell(gold: str, predicted: str) -> Column:
        count = expr(
            f"coalesce(sum(n) FILTER (WHERE gold = '{gold}' AND predicted = '{predicted}'), 0)"
        )
        return count.alias(f"{gold[:3]}_as_{predicted[:3]}")

    return pair_counts.select(
        *(count_cell(gold, predicted) for gold in CLASSES for predicted in CLASSES)
    )


def per_class_metrics(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each label that occurs as a gold or predicted value."""
    unpivoted_df = pair_counts.selectExpr(
        *by,
        """stack(2, gold, n, 0L, if(gold = predicted, n, 0L),
                    predicted, 0L, n, 0L) AS (label, n_gold, n_predicted, hits)""",
    )
    totals = unpivoted_df.groupBy(*by, "label").agg(
        *(F.sum(column).alias(column) for column in ("n_gold", "n_predicted", "hits"))
    )
    return totals.withColumns(
        {
            "precision_score": safe_divide("hits", "n_predicted"),
            "recall_score": safe_divide("hits", "n_gold"),
            "f1_score": safe_divide(expr("2 * hits"), expr("n_predicted + n_gold")),
        }
    )


def summary_metrics(
    pair_counts: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``macro_f1``, ``macro_precision`` and ``macro_recall``.

    Macro F1 is averaged over ``labels``, whether or not they occur in the data. Macro precision and
    recall are averaged over the observed labels.
    """
    n = expr("coalesce(sum(n_gold), 0)")
    n_observed_labels = expr("count_if(n_gold + n_predicted > 0)")
    included_f1 = when(col("label").isin(*labels), col("f1_score"))
    return (
        per_class_metrics(pair_counts, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            safe_divide(F.sum("hits"), n).alias("accuracy"),
            safe_divide(F.sum(included_f1), lit(len(labels))).alias("macro_f1"),
            safe_divide(F.sum("precision_score"), n_observed_labels).alias(
                "macro_precision"
            ),
            safe_divide(F.sum("recall_score"), n_observed_labels).alias("macro_recall"),
        )
    )


def class_distribution(pair_counts: DataFrame) -> DataFrame:
    """Count rows per label for each ``side`` (``gold`` or ``predicted``), with its total under a null label."""
    unpivoted_df = pair_counts.selectExpr(
        "stack(4, 'gold', gold, 'gold', NULL, 'predicted', predicted, 'predicted', NULL) AS (side, label)",
        "n",
    )
    zero_totals = pair_counts.sparkSession.sql(
        "VALUES ('gold', NULL, 0), ('predicted', NULL, 0)"
    )
    return (
        unpivoted_df.union(zero_totals)
        .groupBy("side", "label")
        .agg(expr("sum(n) AS n"))
    )

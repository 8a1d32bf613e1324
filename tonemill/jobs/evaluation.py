"""Evaluation of the lexicon classifier against hand-labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tonemill.operators.cleaning import StopList
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.metrics import (
    confusion_matrix_wide,
    drop_irrelevant,
    count_label_pairs,
    summary_metrics,
)
from tonemill.plans.scratch import materialize
from tonemill.sources.csv_files import read_labeled_csv
from tonemill.sources.tables import write_table


def evaluate_sentiment(
    labeled_df: DataFrame, lexicon: Lexicon, stop_list: StopList
) -> DataFrame:
    """Return one row with accuracy, macro-averaged metrics and the confusion matrix, scanning the posts once."""
    pair_counts_df = materialize(
        count_label_pairs(lexicon.predict(drop_irrelevant(labeled_df), stop_list))
    )
    summary_df = summary_metrics(pair_counts_df)
    confusion_struct = (
        confusion_matrix_wide(pair_counts_df).select(struct("*")).scalar()
    )
    return summary_df.withColumn("cells", confusion_struct).select(
        *summary_df.columns, "cells.*"
    )


def evaluate_corpus(
    files_df: DataFrame, lexicon: Lexicon, stop_list: StopList, output_path: str
) -> DataFrame:
    """Evaluate the classifier on CSV files (``file_id``, ``csv_text``).

    Writes ``records``, with bad records stored separately, and ``report`` under ``output_path``.
    """
    labeled_df = read_labeled_csv(files_df, f"{output_path}/records")
    return write_table(
        evaluate_sentiment(labeled_df, lexicon, stop_list), f"{output_path}/report"
    )

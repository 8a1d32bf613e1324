"""Queries that evaluate the classifiers against manually labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.jobs import evaluation
from tonemill.operators import experiments, lexicon, metrics
from tonemill.operators.cleaning import clean_for_eval
from tonemill.operators.naive_bayes import cross_validate
from tonemill.operators.three_class import KFoldTrainer
from tonemill.plans.scratch import scratch_folder
from tonemill.queries import inputs
from tonemill.sources.tables import read_table, read_texts


def _read_relevant_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.drop_irrelevant(read_texts(spark, data_dir, "labeled_posts"))


def _lexicon_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.lexicon(spark, data_dir).predict(
        _read_relevant_posts(spark, data_dir), inputs.stop_list(spark, data_dir)
    )


def evaluate_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's accuracy, macro metrics and confusion matrix on the labelled CSV files."""
    files_df = read_texts(spark, data_dir, "corpus_files")
    return evaluation.evaluate_corpus(
        files_df,
        inputs.lexicon(spark, data_dir),
        inputs.stop_list(spark, data_dir),
        scratch_folder(spark),
    )


def evaluate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's accuracy, macro metrics and confusion matrix on the labelled posts table."""
    labeled_df = read_texts(spark, data_dir, "labeled_posts")
    return evaluation.evaluate_sentiment(
        labeled_df, inputs.lexicon(spark, data_dir), inputs.stop_list(spark, data_dir)
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are strongly associated with positive or negative posts but missing from the lexicon."""
    labeled_df = read_texts(spark, data_dir, "labeled_posts")
    lexicon_df = read_table(spark, data_dir, "polarity_lexicon")
    return lexicon.lexicon_gaps(
        labeled_df, lexicon_df, inputs.stop_list(spark, data_dir)
    )


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon polarity and predicted class for each labelled post."""
    scored_df = inputs.lexicon(spark, data_dir).predict(
        read_texts(spark, data_dir, "labeled_posts"), inputs.stop_list(spark, data_dir)
    )
    return scored_df.select("post_id", "label", "polarity", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's confusion matrix of gold versus predicted labels."""
    return metrics.confusion_matrix(
        metrics.count_label_pairs(_lexicon_predictions(spark, data_dir))
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's precision, recall and F1 for each label."""
    return metrics.per_class_metrics(
        metrics.count_label_pairs(_lexicon_predictions(spark, data_dir))
    )


def metrics_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon classifier's accuracy and macro metrics for each topic."""
    return metrics.summary_metrics(
        metrics.count_label_pairs(_lexicon_predictions(spark, data_dir), by=["topic"]),
        by=["topic"],
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold labels and the lexicon's predictions per class, with totals."""
    return metrics.class_distribution(
        metrics.count_label_pairs(_lexicon_predictions(spark, data_dir))
    )


def polarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the lexicon classifier's two polarity thresholds and rank the results by macro F1."""
    return experiments.threshold_sweep(_lexicon_predictions(spark, data_dir))


def negation_stop_list_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing negators as stop words before scoring affects the lexicon classifier's metrics."""
    return experiments.negation_effect(
        _read_relevant_posts(spark, data_dir),
        inputs.lexicon(spark, data_dir),
        inputs.stop_list(spark, data_dir),
    )


def nb_corpus_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro metrics for the streaming job's Naive Bayes classifier on the labelled posts."""
    scored_df = inputs.classifier(spark, data_dir).classify(
        _read_relevant_posts(spark, data_dir), "text"
    )
    return metrics.summary_metrics(
        metrics.count_label_pairs(
            scored_df.selectExpr("label", "lower(sentiment) AS predicted")
        )
    )


def nb_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Naive Bayes model's accuracy on the training reviews using five-fold cross-validation."""
    return cross_validate(read_texts(spark, data_dir, "training_reviews"))


def learned_post_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a three-class model on the labelled posts, and return the out-of-fold predictions."""
    trainer = KFoldTrainer(
        clean_for_eval(
            read_texts(spark, data_dir, "labeled_posts"),
            inputs.stop_list(spark, data_dir),
        )
    )
    trainer.model().save(scratch_folder(spark))
    return trainer.held_out_predictions()

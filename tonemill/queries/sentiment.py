"""Queries that train the sentiment model, score the feed, and report on the scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonemill.jobs import feed
from tonemill.operators import experiments, posts, reports
from tonemill.operators.naive_bayes import NaiveBayesModel
from tonemill.plans.scratch import scratch_folder
from tonemill.queries import inputs
from tonemill.sources.csv_files import read_scored_csv
from tonemill.sources.tables import read_table, read_texts


def sentiment_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the English posts in the stored feed by sentiment."""
    return feed.count_sentiments(
        read_texts(spark, data_dir, "feed_lines"), inputs.classifier(spark, data_dir)
    )


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the Naive Bayes model on the reviews, save and reload it, and return its terms."""
    model_path = scratch_folder(spark)
    inputs.sentiment_model(spark, data_dir).save(model_path)
    model = NaiveBayesModel.load(spark, model_path)
    return model.terms().withColumn("prior_pos", lit(model.prior_pos))


def nb_informative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's 50 most informative terms per class, ranked by absolute log odds."""
    return inputs.sentiment_model(spark, data_dir).informative_terms(50)


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed post's positive-class probability and sentiment with the trained model."""
    scored_df = inputs.classifier(spark, data_dir).classify(
        inputs.feed_texts(spark, data_dir)
    )
    return scored_df.select("line_id", "n_known", "p_pos", "sentiment")


def polarity_sign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed post's lexicon polarity and label it by sign. Requires no training."""
    scored_df = inputs.lexicon(spark, data_dir).label_posts(
        inputs.feed_texts(spark, data_dir), inputs.stop_list(spark, data_dir)
    )
    return scored_df.select("line_id", "polarity", "sentiment")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the trained model's labels against the lexicon's for the tracked posts."""
    return experiments.model_agreement(
        inputs.scored_posts(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


def export_scored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tracked post's sentiment and cleaned text as CSV, then read the export back."""
    output_dir = scratch_folder(spark)
    feed.export_csv(
        read_texts(spark, data_dir, "feed_lines"),
        inputs.classifier(spark, data_dir),
        output_dir,
    )
    return read_scored_csv(spark, output_dir)


def keyword_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's daily net sentiment and its day-over-day change."""
    return reports.daily_net_sentiment(inputs.scored_posts(spark, data_dir))


def watchlist_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the English posts matching each watchlist rule by sentiment, across all subscriptions."""
    scored_df = inputs.classifier(spark, data_dir).classify(
        posts.filter_language(inputs.feed_texts(spark, data_dir))
    )
    return reports.sentiment_by_rule(
        scored_df, read_table(spark, data_dir, "watchlist")
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracked posts by hashtag and sentiment."""
    return reports.hashtag_sentiment(inputs.scored_posts(spark, data_dir))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common terms for each keyword and sentiment."""
    return reports.top_terms(inputs.scored_posts(spark, data_dir))


def repost_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repost count and the most reposted original for each keyword and sentiment."""
    return reports.repost_amplification(inputs.scored_posts(spark, data_dir))


def approx_sentiment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors for each keyword and sentiment."""
    return reports.approx_distinct_authors(inputs.scored_posts(spark, data_dir))


def sentiment_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and likely spam posts separately for each keyword and sentiment."""
    spam_model = inputs.spam_model(spark, data_dir)
    return reports.count_by_spam_threshold(
        spam_model.score_texts(
            inputs.scored_posts(spark, data_dir),
            inputs.stop_list(spark, data_dir),
            "full_text",
        )
    )


def geo_sentiment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geotagged posts into areas and return the sentiment counts for each area."""
    return reports.sentiment_by_geo_area(inputs.scored_posts(spark, data_dir))

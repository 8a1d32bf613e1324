"""Queries that run the streaming jobs to completion over stored tables, plus batch views of the label stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonemill.operators import counts, tfidf
from tonemill.operators.naive_bayes import NaiveBayesModel, model_updates_table
from tonemill.operators.spam import SpamModel
from tonemill.plans.scratch import scratch_folder
from tonemill.plans.sizing import spread
from tonemill.queries import inputs
from tonemill.sources.tables import read_table, stream_table
from tonemill.streaming import dashboard, deletions, hashtags, models, sentiment
from tonemill.streaming.runner import TRIGGER_AVAILABLE_NOW, replay_in_batches


def live_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job and return the latest sentiment ranking for each keyword."""
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    classifier = inputs.classifier(spark, data_dir)
    sentiment.start_live_sentiment(
        lines, classifier, output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return sentiment.ranking_table(spark, output_dir).read().drop("version")


def score_feed_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, which emits a label for each tracked post, and return the archive it writes."""
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    sentiment.start_producer(
        lines, inputs.classifier(spark, data_dir), output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return sentiment.get_archive(spark, output_dir).read().drop("post_id")


def windowed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and late arrivals by keyword and sentiment in hourly event-time windows."""
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    classifier = inputs.classifier(spark, data_dir)
    sentiment.start_windowed_sentiment(
        lines, classifier, output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return sentiment.windowed_count_table(spark, output_dir).read().drop("version")


def distinct_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sentiment counts from the producer's archive, deduplicating redelivered posts."""
    producer_dir = scratch_folder(spark)
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    sentiment.start_producer(
        lines, inputs.classifier(spark, data_dir), producer_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    archive_stream = sentiment.get_archive(spark, producer_dir).follow()
    sentiment.start_distinct_counts(
        archive_stream, output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return sentiment.distinct_count_table(spark, output_dir).read().drop("version")


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in three batches and return the archive, with posts redacted as deletion notices require."""
    output_dir = scratch_folder(spark)
    classifier = inputs.classifier(spark, data_dir)
    for lines in replay_in_batches(
        read_table(spark, data_dir, "feed_lines"), deliveries=3
    ):
        deletions.start_purging(
            lines, classifier, output_dir, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    archive = deletions.purged_archive(spark, output_dir)
    return archive.read().select(
        "line_id", "keyword", "text", "sentiment", "notice_line_id"
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published snapshot of the feed's top ten hashtags."""
    output_dir = scratch_folder(spark)
    lines = spread(
        stream_table(spark, data_dir, "feed_lines"),
        like=read_table(spark, data_dir, "feed_lines"),
    )
    hashtags.start_trending_hashtags(
        lines, output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return counts.explode_snapshots(
        dashboard.snapshot_table(spark, output_dir).read()
    ).withColumnRenamed("label", "hashtag")


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's frequent hashtags using state that stays bounded regardless of hashtag cardinality."""
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    hashtags.start_frequent_hashtags(
        lines, output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return hashtags.get_frequent_hashtags(
        hashtags.hashtag_summary_table(spark, output_dir).read()
    )


def stream_spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a spam model on the mails, then reload it to score each incoming post."""
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    inputs.spam_model(spark, data_dir).save(spark, f"{output_dir}/model")
    model = SpamModel.load(spark, f"{output_dir}/model")
    stop_list = inputs.stop_list(spark, data_dir)
    models.start_spam_scoring(
        lines, model, stop_list, output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return models.read_spam_scores(spark, output_dir)


def nb_streaming_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews in three batches and return the stored model's counts."""
    model_path = scratch_folder(spark)
    for reviews in replay_in_batches(
        read_table(spark, data_dir, "training_reviews"), deliveries=3
    ):
        models.start_model_updates(
            reviews, model_path, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    model = NaiveBayesModel.from_counts(model_updates_table(spark, model_path).read())
    return model.counts.withColumns(
        {"n_pos": expr(f"{model.n_pos}L"), "n_neg": expr(f"{model.n_neg}L")}
    )


def streaming_idf_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mails in three batches and return the stored document frequencies with their IDF."""
    output_dir = scratch_folder(spark)
    stop_list = inputs.stop_list(spark, data_dir)
    for mails in replay_in_batches(
        read_table(spark, data_dir, "mail_files"), deliveries=3
    ):
        models.start_frequency_updates(
            mails, stop_list, output_dir, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    return tfidf.idf(models.document_frequency_table(spark, output_dir).read())


def label_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the label stream consumer and return its latest snapshot of the top ten labels."""
    output_dir = scratch_folder(spark)
    lines = stream_table(spark, data_dir, "label_lines")
    dashboard.start_top_labels(
        counts.split_lines(lines), output_dir, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return counts.explode_snapshots(dashboard.snapshot_table(spark, output_dir).read())


def resumed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per keyword with a streaming query that is stopped halfway and restarted."""
    output_dir = scratch_folder(spark)
    for lines in replay_in_batches(
        read_table(spark, data_dir, "label_lines"), deliveries=2
    ):
        dashboard.start_running_counts(
            counts.split_lines(lines), output_dir, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    return dashboard.count_table(spark, output_dir).read().drop("version")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the label lines in three batches and return the latest top-ten snapshot for each keyword."""
    output_dir = scratch_folder(spark)
    for lines in replay_in_batches(
        read_table(spark, data_dir, "label_lines"), deliveries=3
    ):
        dashboard.start_keyword_snapshots(
            counts.split_lines(lines), output_dir, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    return dashboard.keyword_snapshot_table(spark, output_dir).read()


def label_counts_view(
    spark: SparkSession, data_dir: str, name: str = "label_counts"
) -> DataFrame:
    """Return the counts of the stored labels and register them as the SQL view ``name``."""
    return counts.register_counts_view(
        counts.label_counts(
            counts.split_lines(read_table(spark, data_dir, "label_lines")), "label"
        ),
        name,
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's top-ten snapshot for every 3-second micro-batch from the stored label lines."""
    return counts.snapshot_history(
        counts.split_lines(read_table(spark, data_dir, "label_lines"))
    )

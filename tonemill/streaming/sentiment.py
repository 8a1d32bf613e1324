"""Sentiment analysis over a stream of feed lines (``line_id``, ``keyword``, ``received_at``, ``raw_line``).

Each micro-batch is scored with the batch operators, so scoring needs no per-post state and supports
models of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.counts import top_labels
from tonemill.operators.naive_bayes import PostClassifier
from tonemill.operators.posts import parse_lines, rejected_posts, tracked_posts
from tonemill.operators.reports import windowed_counts
from tonemill.plans.sizing import spread
from tonemill.sources.appends import append_batch_idempotent, write_label_lines
from tonemill.sources.archive import Archive, to_archive_records
from tonemill.sources.versioned import CountTable, VersionedTable
from tonemill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start


def get_archive(
    spark: SparkSession, output: str, file_format: str = "parquet"
) -> Archive:
    """Return the archive that ``start_producer`` or ``start_live_sentiment`` writes under ``output``."""
    return Archive(spark, f"{output}/archive", file_format)


def ranking_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of ranked counts that ``start_live_sentiment`` publishes under ``output``."""
    return VersionedTable(
        spark,
        f"{output}/ranking",
        "keyword string, sentiment string, n bigint, rank int",
    )


def windowed_count_table(spark: SparkSession, output: str) -> CountTable:
    """Return the count table that ``start_windowed_sentiment`` maintains under ``output``."""
    schema = "keyword string, window_start timestamp, sentiment string, n bigint, n_late bigint"
    return CountTable(
        spark,
        f"{output}/windows",
        schema,
        keys=["keyword", "window_start", "sentiment"],
    )


def distinct_count_table(spark: SparkSession, output: str) -> CountTable:
    """Return the count table that ``start_distinct_counts`` maintains under ``output``."""
    schema = "keyword string, sentiment string, n_lines bigint, n_posts bigint"
    return CountTable(spark, f"{output}/counts", schema, keys=["keyword", "sentiment"])


def start_producer(
    lines: DataFrame,
    classifier: PostClassifier,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Score each tracked post, append it to the archive, and write its label as a line under ``output/labels``."""
    archive = get_archive(lines.sparkSession, output, file_format)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        scored = classifier.classify(tracked_posts(parse_lines(spread(batch))))
        write_label_lines(
            archive.append(to_archive_records(scored), batch_id),
            f"{output}/labels",
            batch_id,
        )

    return start(lines, output, on_batch, interval)


def start_live_sentiment(
    lines: DataFrame,
    classifier: PostClassifier,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the end-to-end job: quarantine bad lines in ``output/rejected``, archive scored posts, publish the ranking.

    Each batch's counts are computed from its archived records, so the ranking stays consistent with the archive.
    """
    archive = get_archive(lines.sparkSession, output, file_format)
    ranking = ranking_table(lines.sparkSession, output)
    required_columns = (
        "line_id",
        "keyword",
        "received_at",
        "post_id",
        "lang",
        "full_text",
        "reason",
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(spread(batch)).selectExpr(
            *required_columns, "if(reason IS NULL, NULL, raw_line) AS raw_line"
        )
        parsed.persist()
        try:
            append_batch_idempotent(
                rejected_posts(parsed), f"{output}/rejected", batch_id
            )
            archived = archive.append(
                to_archive_records(classifier.classify(tracked_posts(parsed))), batch_id
            )
        finally:
            parsed.unpersist()
        previous_counts = ranking.read(before=batch_id).select(
            "keyword", "sentiment", "n"
        )
        grouped = (
            archived.selectExpr("keyword", "sentiment", "1L AS n")
            .union(previous_counts)
            .groupBy("keyword", "sentiment")
        )
        ranking.replace(
            top_labels(
                grouped.agg(expr("sum(n) AS n")), label="sentiment", by=["keyword"]
            ),
            batch_id,
        )

    return start(lines, output, on_batch, interval)


def start_windowed_sentiment(
    lines: DataFrame,
    classifier: PostClassifier,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Count sentiment per keyword in hourly event-time windows, based on when each post was created.

    Late posts update their window regardless of the delay. Windows never close, so counts are accumulated
    in a table instead of in streaming state with a watermark.
    """
    windows = windowed_count_table(lines.sparkSession, output)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        windows.upsert(
            windowed_counts(
                classifier.classify(tracked_posts(parse_lines(spread(batch))))
            ),
            batch_id,
        )

    return start(lines, output, on_batch, interval)


def start_distinct_counts(
    records: DataFrame, output: str, interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Count the lines and the distinct posts in a stream of archive records, per keyword and sentiment.

    Deduplication has no watermark, so duplicates are detected at any delay. State holds one key per post,
    distributed across tasks by post id. Each line without a post id counts as a distinct post.
    """
    counts = distinct_count_table(records.sparkSession, output)
    post_keys = records.selectExpr(
        "keyword",
        "sentiment",
        "post_id",
        "if(post_id IS NULL, line_id, NULL) AS anonymous",
    )
    distinct_posts = post_keys.dropDuplicates().selectExpr(
        "keyword", "sentiment", "true AS is_new"
    )
    count_events = records.selectExpr("keyword", "sentiment", "false AS is_new").union(
        distinct_posts
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        agg_exprs = expr("count_if(NOT is_new) AS n_lines"), expr(
            "count_if(is_new) AS n_posts"
        )
        counts.upsert(batch.groupBy("keyword", "sentiment").agg(*agg_exprs), batch_id)

    return start(count_events, output, on_batch, interval)

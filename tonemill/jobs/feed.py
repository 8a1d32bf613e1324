"""Batch jobs over a stored feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tonemill.functions.text import join_tokens
from tonemill.operators import posts
from tonemill.operators.naive_bayes import PostClassifier
from tonemill.operators.reports import sentiment_shares
from tonemill.sources.archive import Archive
from tonemill.sources.captures import read_captures
from tonemill.sources.csv_files import write_scored_csv
from tonemill.sources.lines import captured_line_id
from tonemill.sources.tables import write_table


def count_sentiments(lines_df: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count English posts by sentiment, whether or not they match their keyword."""
    english_df = posts.filter_language(
        posts.resolve_full_text(posts.parse_lines(lines_df))
    )
    return sentiment_shares(classifier.classify(english_df))


def quarantine_lines(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Write the lines that yield no post text, with their rejection reasons, and return the written table."""
    return write_table(posts.rejected_posts(posts.parse_lines(lines_df)), output_path)


def audit_capture_lines(
    spark: SparkSession, captures_path: str, output_path: str
) -> DataFrame:
    """Record the parse outcome of every line in a folder of capture files, keyed by ``file_name`` and ``line_number``.

    The output is partitioned by ``outcome``, which is either ``accepted`` or the rejection reason. The
    partitions of rejected lines serve as the quarantine and also store the raw line.
    """
    audit_df = posts.parse_lines(read_captures(spark, captures_path)).select(
        "file_name",
        "line_number",
        captured_line_id(),
        expr("if(truncated IS NULL, NULL, post_id) AS post_id"),
        expr("if(reason IS NULL, NULL, raw_line) AS raw_line"),
        expr("coalesce(reason, 'accepted') AS outcome"),
    )
    audit_df.write.parquet(output_path, partitionBy="outcome")
    return (
        spark.read.schema(audit_df.schema)
        .parquet(output_path)
        .select("file_name", "line_number", "outcome", "post_id")
    )


def export_csv(
    lines_df: DataFrame, classifier: PostClassifier, output_path: str
) -> None:
    """Append the sentiment and cleaned text of every tracked post to a CSV folder."""
    scored_df = classifier.classify(posts.tracked_posts(posts.parse_lines(lines_df)))
    write_scored_csv(
        scored_df.withColumn("clean_text", join_tokens("tokens")), output_path
    )


def relabel_records(records_df: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Recompute the sentiment of archive records from their text using ``classifier``."""
    return classifier.classify(records_df.drop("sentiment"), "text").select(
        *records_df.columns
    )


def upsert_rescored_records(archive: Archive, records_df: DataFrame) -> DataFrame:
    """Upsert records into the archive and report whether each archived post was kept, updated or inserted."""
    previous_df = archive.read().selectExpr(
        "line_id", "sentiment AS previous_sentiment"
    )
    upserted_df = archive.upsert(records_df).selectExpr("line_id", "true AS touched")
    joined_df = (
        archive.read()
        .join(previous_df, "line_id", "left")
        .join(upserted_df, "line_id", "left")
    )
    return joined_df.selectExpr(
        "line_id",
        "sentiment",
        "previous_sentiment",
        """CASE WHEN touched IS NULL THEN 'kept'
                WHEN previous_sentiment IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome""",
    )


def compact_closed_partitions(
    archive: Archive, first_open_date: date | None = None
) -> tuple[DataFrame, list[str]]:
    """Compact the date partitions before ``first_open_date``, by default all but the latest.

    Returns a DataFrame with ``is_closed`` and the post-compaction ``n_files`` for each ``ingest_date``, and
    the superseded folders from earlier runs, which ``Archive.compact`` leaves for their owner to delete.
    """
    partition_dates = archive.dates()
    first_open_date = first_open_date or max(partition_dates, default=date.max)
    superseded_paths = archive.compact(
        day for day in partition_dates if day < first_open_date
    )
    is_closed = (col("ingest_date") < first_open_date).alias("is_closed")
    return (
        archive.file_counts().select("ingest_date", is_closed, "n_files"),
        superseded_paths,
    )

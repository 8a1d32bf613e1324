"""Ingestion queries for the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.jobs.feed import quarantine_lines
from tonemill.operators import posts
from tonemill.plans.scratch import scratch_folder
from tonemill.queries import inputs
from tonemill.sources.tables import read_table, read_texts


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed post rows, dropping malformed lines and control messages."""
    return posts.parse_posts(read_texts(spark, data_dir, "feed_lines")).select(
        "line_id", *posts.POST_COLUMNS
    )


def resolve_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's full text and its source field, which depends on the truncation and repost flags."""
    return inputs.feed_texts(spark, data_dir).select(
        "line_id", "source_field", "full_text"
    )


def rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed lines, control messages and posts with missing text."""
    return quarantine_lines(
        read_texts(spark, data_dir, "feed_lines"), f"{scratch_folder(spark)}/rejected"
    )


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English posts whose text matches their subscription keyword."""
    return posts.tracked_posts(inputs.parsed_feed(spark, data_dir)).select(
        "line_id", "keyword", "full_text"
    )


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matching pair of watchlist rule and English post."""
    english_df = posts.filter_language(inputs.feed_texts(spark, data_dir))
    return posts.match_watchlist(english_df, read_table(spark, data_dir, "watchlist"))


def posts_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts located within the default longitude/latitude bounding box."""
    in_bbox_df = posts.filter_bbox(
        posts.parse_posts(read_texts(spark, data_dir, "feed_lines"))
    )
    return in_bbox_df.select("line_id", "post_id", "lon", "lat")


def feed_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected, filtered out and accepted for scoring, per subscription and day."""
    return posts.intake_report(inputs.parsed_feed(spark, data_dir))

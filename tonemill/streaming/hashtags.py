"""Trending hashtags over a stream of feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.text import hashtags
from tonemill.operators.posts import parse_lines, resolve_full_text
from tonemill.plans.ranking import top_k
from tonemill.plans.sizing import spread
from tonemill.sources.versioned import VersionedTable
from tonemill.streaming.dashboard import start_top_labels
from tonemill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start


def _extract_post_hashtags(lines: DataFrame) -> DataFrame:
    return resolve_full_text(parse_lines(lines)).select(
        hashtags("full_text").alias("hashtags")
    )


def start_trending_hashtags(
    lines: DataFrame, output: str, interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Publish the exact top ten hashtags to ``dashboard.snapshot_table``. State holds one count per distinct hashtag."""
    return start_top_labels(
        _extract_post_hashtags(lines).selectExpr("explode(hashtags) AS label"),
        output,
        interval,
    )


def hashtag_summary_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the summary table of ``start_frequent_hashtags``. The row with a null hashtag holds the exact total."""
    return VersionedTable(spark, f"{output}/summary", "hashtag string, n bigint")


def start_frequent_hashtags(
    lines: DataFrame,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    counters: int = 4_000,
) -> StreamingQuery:
    """Track frequent hashtags with a fixed number of ``counters`` (a Misra-Gries summary).

    Each batch's counts are merged into the summary, then the largest evicted count is subtracted from the
    remaining counters. Estimates never overcount, and they undercount by less than total / counters.
    """
    summary = hashtag_summary_table(lines.sparkSession, output)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_hashtags = _extract_post_hashtags(spread(batch)).selectExpr(
            "explode(hashtags) AS tag"
        )
        previous_summary = summary.read(before=batch_id).drop("version")
        combined = batch_hashtags.selectExpr(
            "explode(array(tag, NULL)) AS hashtag", "1L AS n"
        ).union(previous_summary)
        # The total row sorts first, so the largest evicted counter has rank counters + 2.
        ranked = top_k(
            combined.groupBy("hashtag").agg(expr("sum(n) AS n")),
            counters + 2,
            [desc("n"), "hashtag"],
        )
        decrement = expr(f"max(if(rank = {counters + 2}, n, 0))").over(
            Window.partitionBy()
        )
        decremented = ranked.select(
            "hashtag",
            (col("n") - when(isnull("hashtag"), 0).otherwise(decrement)).alias("n"),
        )
        summary.replace(decremented.filter("n > 0"), batch_id)

    return start(lines, output, on_batch, interval)


def get_frequent_hashtags(summary: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the hashtags in ``summary`` whose ``estimate`` is at least ``min_share`` of the ``total``."""
    estimates = summary.selectExpr("hashtag", "n AS estimate").withColumn(
        "total", summary.agg(F.max("n")).scalar()
    )
    return estimates.filter(f"hashtag IS NOT NULL AND estimate >= {min_share} * total")

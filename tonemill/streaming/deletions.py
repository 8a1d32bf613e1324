"""Streaming sentiment job that applies the feed's delete notices to the archive and counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.naive_bayes import PostClassifier
from tonemill.operators.posts import delete_notices, parse_lines, tracked_posts
from tonemill.plans.joins import lookup_join
from tonemill.plans.scratch import materialize, materialize_and_count
from tonemill.plans.sizing import spread
from tonemill.sources.archive import RECORD_SCHEMA, Archive, to_archive_records
from tonemill.sources.versioned import CountTable, MinimumTable
from tonemill.streaming.runner import start

#: Use a long trigger interval: a batch with delete notices scans the archive's ids and rewrites the affected dates.
PURGE_INTERVAL = "10 minutes"
# Date partitions are rewritten repeatedly, so size their files by bytes to avoid an extra pass to count rows.
_REWRITTEN_FILE_BYTES = 32 << 20

_log = logging.getLogger(__name__)


def purged_archive(spark: SparkSession, output: str) -> Archive:
    """Return the ``start_purging`` archive. Deleted posts have a ``notice_line_id`` and null text and sentiment."""
    return Archive(
        spark,
        f"{output}/archive",
        schema=f"{RECORD_SCHEMA}, original_id bigint, notice_line_id bigint",
    )


def _deletion_count_table(spark: SparkSession, output: str) -> CountTable:
    schema = "keyword string, sentiment string, n bigint"
    return CountTable(spark, f"{output}/counts", schema, keys=["keyword", "sentiment"])


def read_counts_excluding_deleted(spark: SparkSession, output: str) -> DataFrame:
    """Read the published counts per keyword and sentiment, excluding deleted posts."""
    return _deletion_count_table(spark, output).read().filter("n > 0").drop("version")


def _select_required_fields(parsed: DataFrame) -> DataFrame:
    """Select the fields needed for delete notices and archive records, keeping ``raw_line`` only for control messages."""
    fields = (
        "line_id",
        "keyword",
        "received_at",
        "reason",
        "lang",
        "full_text",
        "post_id",
        "original_id",
    )
    posts_and_control_messages = parsed.filter("reason IS NULL OR reason = 'control'")
    return posts_and_control_messages.selectExpr(
        *fields, "if(reason = 'control', raw_line, NULL) AS raw_line"
    )


def _with_first_deletion_notice(records: DataFrame, notices: DataFrame) -> DataFrame:
    """Add a ``notice`` column with the line id of the earliest delete notice for the post or its original."""
    for column in ("post_id", "original_id"):
        # Use the same join key name so that both joins reuse one broadcast of the notices.
        keyed = records.withColumn("_id", col(column))
        records = lookup_join(
            keyed, notices.toDF("_id", f"by_{column}"), "_id", "left"
        ).drop("_id")
    return records.withColumn("notice", least("by_post_id", "by_original_id")).drop(
        "by_post_id", "by_original_id"
    )


def _redact_deleted_records(records: DataFrame) -> DataFrame:
    redacted_columns = {
        column: when(isnull("notice"), col(column)) for column in ("text", "sentiment")
    }
    return records.withColumns(
        redacted_columns | {"notice_line_id": col("notice")}
    ).drop("notice")


def start_purging(
    lines: DataFrame,
    classifier: PostClassifier,
    output: str,
    interval: str | None = PURGE_INTERVAL,
) -> StreamingQuery:
    """Archive and count tracked posts, redacting deleted ones whether the notice arrives before or after the post.

    Redaction rewrites the post's date partition. Superseded files are removed if this application wrote
    them; files that predate it are logged in a warning and must be deleted manually.
    """
    spark = lines.sparkSession
    archive = purged_archive(spark, output)
    counts = _deletion_count_table(spark, output)
    notices = MinimumTable(
        spark, f"{output}/notices", "post_id bigint, line_id bigint", keys=["post_id"]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(_select_required_fields(parse_lines(spread(batch))))
        new_notices = (
            delete_notices(parsed)
            .groupBy("post_id")
            .agg(F.min("line_id").alias("line_id"))
        )
        new_notices, notice_count = materialize_and_count(new_notices)
        notices.upsert(new_notices, batch_id)
        new_records = to_archive_records(
            classifier.classify(tracked_posts(parsed)), also=["original_id"]
        )
        post_ids = parsed.selectExpr(
            "explode(array(post_id, original_id)) AS post_id"
        ).distinct()
        new_records = _redact_deleted_records(
            _with_first_deletion_notice(
                new_records, materialize(notices.read_keys(post_ids).drop("version"))
            )
        )

        existing_records = archive.read().filter(lit(notice_count > 0))
        to_redact = _with_first_deletion_notice(existing_records, new_notices).filter(
            "notice IS NOT NULL AND (notice < notice_line_id) IS NOT FALSE"
        )
        to_redact = materialize(to_redact)
        appended = archive.append(new_records, batch_id)
        # Redaction nulls out the sentiment, so commit the counts first and skip them if the batch is replayed.
        if batch_id not in counts.versions():
            deltas = appended.selectExpr("keyword", "sentiment", "1L AS n")
            deltas = deltas.union(
                to_redact.selectExpr("keyword", "sentiment", "-1L")
            ).filter("sentiment IS NOT NULL")
            counts.upsert(
                deltas.groupBy("keyword", "sentiment").agg(F.sum("n").alias("n")),
                batch_id,
            )
        archive.upsert(_redact_deleted_records(to_redact))
        if stale_folders := archive.compact(
            archive.dates(corrected=True), bytes_per_file=_REWRITTEN_FILE_BYTES
        ):
            _log.warning(
                "These superseded folders may hold withdrawn texts and should be deleted: %s",
                stale_folders,
            )

    return start(lines, output, on_batch, interval)

"""Readers for line-oriented text: the post feed, the label stream and word lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit

from tonemill.sources.captures import read_captures
from tonemill.sources.tables import max_batch_bytes


def read_posts(
    spark: SparkSession, path: str, keyword: str = "", streaming: bool = False
) -> DataFrame:
    """Read JSON Lines files captured for the subscription ``keyword`` as feed lines.

    ``line_id`` is the line number plus a hash of the file name, so it is deterministic and can be traced
    to the source line with ``read_captures``. ``received_at`` is the file's modification time.
    """
    lines_df = read_captures(spark, path, streaming)
    return lines_df.select(
        captured_line_id(), lit(keyword).alias("keyword"), "received_at", "raw_line"
    )


def captured_line_id() -> Column:
    """Return the ``line_id`` expression for rows from ``read_captures``."""
    return expr("shiftright(xxhash64(file_name), 1) + line_number AS line_id")


def read_label_stream(
    spark: SparkSession, source: str = "text", keyword: str = "", **options: str
) -> DataFrame:
    """Stream label lines from any Spark source with a ``value`` column, adding an arrival timestamp.

    The ``text`` source takes a ``path`` and is replayable after a failure. The ``socket`` source takes
    ``host`` and ``port`` and is not replayable.
    """
    defaults = (
        {"recursiveFileLookup": "true", "maxBytesPerTrigger": max_batch_bytes(spark)}
        if source == "text"
        else {}
    )
    if "maxFilesPerTrigger" in options:
        defaults.pop("maxBytesPerTrigger", None)
    lines_df = spark.readStream.format(source).options(**{**defaults, **options}).load()
    return lines_df.select(
        current_timestamp().alias("received_at"),
        lit(keyword).alias("keyword"),
        expr("string(value) AS raw_line"),
    )


def read_word_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a text file with one word or phrase per line as a single-column DataFrame."""
    return spark.read.text(path).toDF(column)

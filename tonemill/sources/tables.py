"""Input tables and their schemas. Each table is stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.plans.sizing import spread

SCHEMAS = {
    "feed_lines": "line_id bigint, keyword string, received_at timestamp, raw_line string",
    "label_lines": "received_at timestamp, keyword string, raw_line string",
    "labeled_posts": "post_id bigint, text string, label string, topic string",
    "corpus_files": "file_id bigint, csv_text string",
    "training_reviews": "review_id bigint, text string, label string",
    "mail_files": "mail_id bigint, folder_id bigint, text string",
    "map_points": "point_id bigint, set_id bigint, x int, y int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "polarity_lexicon": "term string, polarity double, intensity double, is_modifier boolean",
    "stop_words": "word string",
    "spam_dictionary": "phrase string",
    "watchlist": "rule_id bigint, track string",
}

# Process a backlog in micro-batches of about one input split per core.
_MAX_BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, partitioned across all cores even if it is small."""
    return spread(read_table(spark, data_dir, name))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for file streams."""
    return _MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a single Parquet file, or a directory of Parquet files as they arrive."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream, without copying it."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Helpers for estimating DataFrame sizes and choosing partition counts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

#: SQL expression for the uncompressed size of a row, for any schema.
ROW_BYTES_SQL = "octet_length(to_json(struct(*)))"

# Spark does not create file splits smaller than this, so small inputs leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 96 << 10


class TableSize(NamedTuple):
    rows: int
    bytes: int


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size(df: DataFrame) -> TableSize:
    """Scan ``df`` and return its row count and uncompressed size."""
    return TableSize(
        *df.selectExpr("count(*)", f"coalesce(sum({ROW_BYTES_SQL}), 0)").first()
    )


def compute_parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: the configured shuffle partitions, but at least one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 1), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across the available cores. Inputs large enough for Spark to split are not shuffled.

    A streaming DataFrame has no size estimate, so the size of the batch DataFrame ``like`` is used instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(df if like is None else like)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )

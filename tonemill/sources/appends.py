"""Append-only file sinks that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.folders import Folder


@contextmanager
def staged_partitions(
    df: DataFrame, root: Folder, partition_col: str, file_format: str
) -> Iterator[list[Folder]]:
    """Write ``df`` to a staging directory hidden from readers of ``root`` and yield its partition directories."""
    with root.staging() as staging_dir:
        staged_data_dir = staging_dir / "rows"
        df.write.save(staged_data_dir.path, file_format, partitionBy=partition_col)
        yield [
            staged_data_dir / name
            for name in staged_data_dir.names()
            if name.startswith(f"{partition_col}=")
        ]


def append_batch_idempotent(
    df: DataFrame, path: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Append a batch under ``path/batch=N``, rebalancing it to avoid small files.

    The batch is written to a staging directory and then renamed into place, so readers never see
    partial files and replaying a batch is a no-op.
    """
    root = Folder(df.sparkSession, path)
    batch_dir = root / f"batch={batch_id}"
    if not batch_dir.exists():
        with root.staging() as staging_dir:
            df.hint("rebalance").write.save((staging_dir / "rows").path, file_format)
            (staging_dir / "rows").move_to(batch_dir)


def read_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all Parquet batches appended under ``path``, or return an empty DataFrame if there are none."""
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")


def write_label_lines(scored_df: DataFrame, path: str, batch_id: int) -> None:
    """Append each scored post's sentiment label as a line of text."""
    append_batch_idempotent(
        scored_df.select("sentiment"), path, batch_id, file_format="text"
    )

"""Run corpus pipeline stages with durable checkpoints, so a failed application loses only the stage in progress."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm import inputs
from tonemill.plans.scratch import scratch_scope
from tonemill.sources.folders import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _find_completed_attempt(attempts_dir: Folder) -> Folder | None:
    attempts = (attempts_dir / name for name in attempts_dir.names())
    return next(
        (attempt for attempt in attempts if (attempt / "finished").exists()), None
    )


def run_resumable(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Apply ``stages`` to ``documents`` and report each one's name (``stage``), row count (``rows``) and ``path``.

    Each attempt writes to a new directory and adds a completion marker, so nothing is renamed, overwritten
    or deleted. A stage with a completed attempt is skipped unless an upstream stage was rerun.
    Markers do not track the input or stage parameters: use a new ``output_dir`` when either changes.
    """
    docs = inputs.read_table(spark, data_dir, "documents")
    upstream_id = "documents"
    report = []
    for name, stage in stages:
        attempts_dir = Folder(spark, output_dir) / name / f"from-{upstream_id}"
        if (attempt := _find_completed_attempt(attempts_dir)) is None:
            attempt = attempts_dir / uuid.uuid4().hex
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet((attempt / "table").path)
            (attempt / "finished").make()
        path = (attempt / "table").path
        upstream_id = attempt.name
        docs = spark.read.parquet(path)
        report.append((name, docs.count(), path))
    return spark.createDataFrame(report, "stage string, rows bigint, path string")

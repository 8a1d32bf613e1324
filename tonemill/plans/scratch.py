"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tonemill.sources.folders import Folder

_SCAN_PLAN_NODES = ("LogicalRelation", "Filter", "Project", "Union")
_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tonemill-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint root. It is deleted when its ``scratch_scope`` or the application ends."""
    folder = Folder(spark, checkpoint_root(spark)) / f"tonemill-{uuid.uuid4().hex}"
    folder.make()
    if (scope_folders := _scope.get()) is None:
        folder.discard_on_exit()
    else:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so that they do not accumulate in long-running jobs."""
    folders: list[Folder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The result is backed by Parquet, so downstream steps benefit from column pruning and Spark plans
    their joins with accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the lifetime of the application, even when called inside a ``scratch_scope``."""
    return Context().run(materialize, df)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a simple file scan, which is already cheap to read more than once."""

    def is_simple_scan(plan) -> bool:
        children = plan.children()
        return plan.nodeName() in _SCAN_PLAN_NODES and all(
            is_simple_scan(children.apply(i)) for i in range(children.size())
        )

    return (
        df
        if is_simple_scan(df._jdf.queryExecution().optimizedPlan())
        else materialize(df)
    )


def materialize_and_count(df: DataFrame, *conditions: str) -> tuple:
    """Materialize ``df`` and return it with one row count per SQL condition, or the total count if none is given."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        *materialized_df.selectExpr(
            *(f"count_if({condition})" for condition in conditions or ["true"])
        ).first(),
    )


def materialize_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID column and materialize the result, so that the IDs are stable across task retries."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))

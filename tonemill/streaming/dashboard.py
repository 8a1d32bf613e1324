"""Running counts over a stream with a ``label`` column, and top-k snapshots for dashboard charts.

The counts live in Spark's state store, which emits only the rows updated by each batch. Counts never
decrease, so the new top k can be computed from the previous top k and those rows, without a full state scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.counts import (
    TOP_K,
    label_counts,
    collect_snapshot_arrays,
    explode_snapshots,
    top_labels,
)
from tonemill.plans.scratch import materialize
from tonemill.sources.versioned import VersionedTable
from tonemill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start

_SNAPSHOT_ARRAYS_SCHEMA = "labels array<string>, counts array<bigint>"


def snapshot_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the single-snapshot table that ``start_top_labels`` writes under ``output``."""
    return VersionedTable(spark, f"{output}/snapshot", _SNAPSHOT_ARRAYS_SCHEMA)


def keyword_snapshot_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table written by ``start_keyword_snapshots``; reads return the latest snapshot per keyword."""
    return VersionedTable(
        spark,
        f"{output}/snapshots",
        f"keyword string, {_SNAPSHOT_ARRAYS_SCHEMA}, last_received_at timestamp",
        keys=["keyword"],
    )


def count_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the count table that ``start_running_counts`` maintains under ``output``."""
    return VersionedTable(
        spark,
        f"{output}/counts",
        "keyword string, label string, n bigint",
        keys=["keyword", "label"],
    )


def _update_snapshots(
    previous_snapshots: DataFrame,
    updated_counts: DataFrame,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    candidates = updated_counts.select(*by, "label", "n").union(
        explode_snapshots(previous_snapshots, by).drop("rank")
    )
    return collect_snapshot_arrays(
        top_labels(candidates.groupBy(*by, "label").agg(expr("max(n) AS n")), k, by=by),
        by,
    )


def start_top_labels(
    labels: DataFrame,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    k: int = TOP_K,
) -> StreamingQuery:
    """Publish the top ``k`` labels by cumulative count after each batch, starting once the first label arrives."""
    snapshot = snapshot_table(labels.sparkSession, output)

    def on_batch(updated_counts: DataFrame, batch_id: int) -> None:
        snapshot.replace(
            _update_snapshots(snapshot.read(before=batch_id), updated_counts, k),
            batch_id,
        )

    return start(label_counts(labels, "label"), output, on_batch, interval)


def start_keyword_snapshots(
    labels: DataFrame,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    k: int = TOP_K,
) -> StreamingQuery:
    """After each batch, publish a new top ``k`` for every keyword that received a label."""
    snapshots = keyword_snapshot_table(labels.sparkSession, output)
    counts = labels.groupBy("keyword", "label").agg(
        expr("count(*) AS n"), expr("max(received_at) AS last_received_at")
    )

    def on_batch(updated_counts: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since each reuse of a stateful batch would rerun its state update.
        updated_counts = materialize(updated_counts)
        previous_snapshots = snapshots.read(before=batch_id).join(
            updated_counts.select("keyword").distinct(), "keyword", "left_semi"
        )
        by_keyword = updated_counts.unionByName(
            previous_snapshots, allowMissingColumns=True
        ).groupBy("keyword")
        last_received = by_keyword.agg(
            expr("max(last_received_at) AS last_received_at")
        )
        snapshots.upsert(
            _update_snapshots(
                previous_snapshots, updated_counts, k, by=["keyword"]
            ).join(last_received, "keyword"),
            batch_id,
        )

    return start(counts, output, on_batch, interval)


def start_running_counts(
    labels: DataFrame, output: str, interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain running counts per keyword and label, upserting only the changed rows after each batch."""
    return start(
        label_counts(labels, "keyword", "label"),
        output,
        count_table(labels.sparkSession, output).upsert,
        interval,
    )

"""Label counts, top-k rankings and dashboard snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lead, split

from tonemill.functions.clock import period_index
from tonemill.plans.grouped import group_for_compute
from tonemill.plans.ranking import top_k
from tonemill.plans.scratch import materialize

TOP_K = 10
BATCH_SECONDS = 3
_BATCHES_PER_BUCKET = 4_096


def split_lines(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Explode ``column`` into one ``label`` row per line. Empty lines are kept; null produces no rows."""
    return lines.withColumn("label", explode(split(column, "\n"))).drop(column)


def label_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows per key as ``n``. On a streaming DataFrame, this is the running count since the start."""
    return df.groupBy(*keys).agg(expr("count(*) AS n"))


def register_counts_view(counts: DataFrame, name: str) -> DataFrame:
    """Register ``counts`` as the temporary view ``name`` and return the view."""
    counts.createOrReplaceTempView(name)
    return counts.sparkSession.table(name)


def top_labels(
    counts: DataFrame, k: int = TOP_K, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent labels per group with their ``rank``, breaking ties by ascending label."""
    return top_k(counts, k, [desc("n"), label], by)


def collect_snapshot_arrays(ranked_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect ranked labels into the parallel arrays ``labels`` and ``counts``. Empty input produces no rows."""
    entries = ranked_df.groupBy(*by).agg(
        expr("sort_array(collect_list(struct(rank, label, n))) AS entries")
    )
    return entries.filter("size(entries) > 0").selectExpr(
        *by, "entries.label AS labels", "entries.n AS counts"
    )


def explode_snapshots(snapshots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode the arrays from ``collect_snapshot_arrays`` into rows of ``rank``, ``label`` and ``n``."""
    entries = snapshots.selectExpr(
        *by, "counts", "posexplode(labels) AS (position, label)"
    )
    return entries.selectExpr(
        *by, "position + 1 AS rank", "label", "counts[position] AS n"
    )


def _top_k_per_step(updates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` after each ``step``, given the running counts of the labels updated in that step."""
    sorted_updates = updates.sort_by("step")
    rows = zip(
        *(
            sorted_updates[column].to_numpy().tolist()
            for column in ("step", "label", "n")
        )
    )
    top_counts: dict[str, int] = {}
    steps, labels, counts = [], [], []
    for step, step_rows in groupby(rows, itemgetter(0)):
        top_counts.update((label, n) for _, label, n in step_rows)
        top_counts = dict(
            sorted(top_counts.items(), key=lambda item: (-item[1], item[0]))[:k]
        )
        steps.append(step)
        labels.append(list(top_counts))
        counts.append(list(top_counts.values()))
    return pa.table({"step": steps, "labels": labels, "counts": counts})


def snapshot_history(
    labels: DataFrame, k: int = TOP_K, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the running top ``k`` after each non-empty batch, with batches defined by ``received_at``.

    Counts never decrease, so each top ``k`` depends only on the previous one and the updated labels.
    Batches are grouped into time buckets (``era``) of a few hours. A sequential pass over ``k`` rows
    per bucket computes each bucket's initial state, and the buckets are then replayed in parallel
    from ``k`` rows per batch.
    """
    schema = "step bigint, labels array<string>, counts array<bigint>"
    batched_df = labels.withColumn(
        "batch_id", period_index("received_at", batch_seconds)
    )
    bucket_id = expr(f"floor(batch_id / {_BATCHES_PER_BUCKET})")
    batch_counts = materialize(
        label_counts(batched_df, "batch_id", "label").withColumn("era", bucket_id)
    )

    bucket_counts = batch_counts.groupBy("label", "era").agg(expr("sum(n) AS added"))
    bucket_counts = bucket_counts.withColumn(
        "n", F.sum("added").over(Window.partitionBy("label").orderBy("era"))
    )
    bucket_updates = top_labels(bucket_counts, k, by=["era"]).selectExpr(
        "era AS step", "label", "n"
    )
    bucket_snapshots = bucket_updates.groupBy().applyInArrow(
        lambda updates: _top_k_per_step(updates, k), schema
    )
    previous_snapshots = bucket_snapshots.withColumn(
        "era", lead("step").over(Window.orderBy("step"))
    ).dropna(subset=["era"])
    initial_state = explode_snapshots(previous_snapshots, by=["era"]).selectExpr(
        "era", f"era * {_BATCHES_PER_BUCKET} - 1 AS step", "label", "n"
    )

    running_window = Window.partitionBy("era", "label").orderBy("batch_id")
    prior_counts = bucket_counts.selectExpr("era", "label", "n - added AS earlier")
    running_counts = batch_counts.join(prior_counts, ["era", "label"]).withColumn(
        "n", col("earlier") + F.sum("n").over(running_window)
    )
    batch_updates = top_labels(running_counts, k, by=["batch_id"]).selectExpr(
        "era", "batch_id AS step", "label", "n"
    )

    def replay_bucket(key: tuple, updates: pa.Table) -> pa.Table:
        snapshots = _top_k_per_step(updates, k)
        return snapshots.filter(
            snapshots["step"].to_numpy() >= key[0].as_py() * _BATCHES_PER_BUCKET
        )

    history = group_for_compute(batch_updates.union(initial_state), "era").applyInArrow(
        replay_bucket, schema
    )
    return explode_snapshots(
        history.withColumnRenamed("step", "batch_id"), by=["batch_id"]
    )

"""Assign indivisible groups to size-balanced shards using Karmarkar-Karp differencing.

A single task balances a bounded number of items. Above that limit, items are hashed into buckets and
each bucket is partitioned into a few balanced bundles, which become the items of the next level. One
bucket per level is left unbundled, so the final task has small items with which to correct the
imbalance left by the bundles and any very large group.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64, zeroifnull

from tonemill.plans.grouped import group_for_compute
from tonemill.plans.joins import lookup_join
from tonemill.plans.ranking import number_rows
from tonemill.plans.scratch import (
    materialize,
    materialize_and_count,
    ensure_materialized,
)


def karmarkar_karp_partition(sizes: list[int], num_parts: int) -> np.ndarray:
    """Assign each size to a part from 0 to ``num_parts - 1``, balancing the parts' sums. Part 0 is the largest.

    Every item starts as its own partition. The two partitions with the largest spread are repeatedly merged,
    pairing the largest part of one with the smallest of the other, until only one remains.
    """
    # Each partition lists its non-empty parts as (load, first item), in descending order of load.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged = left[: num_parts - len(right)] + right[: num_parts - len(left)]
        for (load, item), (other_load, other_item) in zip(
            left[num_parts - len(right) :], reversed(right)
        ):
            merged.append((load + other_load, item))
            merges.append((other_item, item))
        merged.sort(reverse=True)
        min_load = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_load - merged[0][0], partition_id, merged))

    assignments = [0] * len(sizes)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for other_item, item in reversed(merges):
        assignments[other_item] = assignments[item]
    return np.array(assignments, np.int32)


def _partition_buckets(items: DataFrame, num_parts: int) -> DataFrame:
    """Partition each ``bucket``, returning every item's ``part`` and ``bundle`` (the first item of that part)."""

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        item_ids, sizes = bucket.sort_by("item").select(["item", "size"]).columns
        assignments = karmarkar_karp_partition(sizes.to_pylist(), num_parts)
        first_items = np.unique(assignments, return_index=True)[1]
        return pa.table(
            {
                "item": item_ids,
                "size": sizes,
                "part": assignments,
                "bundle": item_ids.take(first_items[assignments]),
            }
        )

    schema = "item bigint, size bigint, part int, bundle bigint"
    return group_for_compute(items, "bucket").applyInArrow(partition_bucket, schema)


def _assign_shards(groups: DataFrame, num_shards: int, task_items: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``item``."""
    levels = []
    items, num_pending = materialize_and_count(groups.withColumn("held", lit(False)))
    while num_pending > task_items:
        bucket_expr = f"if(held, 0, pmod(xxhash64(item, {len(levels)}), {-(-num_pending // task_items)})) AS bucket"
        bucketed = items.selectExpr("item", "size", bucket_expr)
        unbundled = bucketed.filter("bucket = 0").selectExpr(
            "item", "size", "item AS bundle", "true AS held"
        )
        bundled = _partition_buckets(
            bucketed.filter("bucket > 0"), 2 * num_shards
        ).selectExpr("item", "size", "bundle", "false")
        levels.append(materialize(unbundled.union(bundled)))
        bundles = (
            levels[-1]
            .groupBy(col("bundle").alias("item"), "held")
            .agg(F.sum("size").alias("size"))
        )
        items, num_pending = materialize_and_count(bundles, "NOT held")

    final_level = _partition_buckets(items.withColumn("bucket", lit(0)), num_shards)
    assignments = materialize(final_level.selectExpr("item", "part AS shard"))
    for level in reversed(levels):
        assignments = lookup_join(
            level, assignments.toDF("bundle", "shard"), "bundle"
        ).select("item", "shard")
    return assignments


def with_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    order: Column,
    task_items: int = 20_000,
) -> DataFrame:
    """Add a ``shard`` from 0 to ``num_shards - 1`` and a ``slot``, the zero-based row number in it by ``order``.

    Rows with the same ``group``, including null, share a shard, and total ``size`` is balanced across shards
    as far as the groups allow. A null size counts as 0. Some shards stay empty if there are too few groups.
    Rows that tie on ``order`` get adjacent slots. The assignment depends on the group sizes and on
    ``task_items``, the approximate number of items per task, but not on input row order or partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    fields = {
        "row": struct("*"),
        "item": xxhash64(group),
        "size": size.cast("bigint"),
        "order": order,
    }
    rows = ensure_materialized(
        df.select(*(value.alias(name) for name, value in fields.items()))
    )
    groups = rows.groupBy("item").agg(zeroifnull(F.sum("size")).alias("size"))
    sharded = lookup_join(
        rows,
        _assign_shards(groups, num_shards, max(task_items, 8 * num_shards)),
        "item",
    )
    numbered = number_rows(sharded.drop("size"), ["shard"], ["order", "item"], "slot")
    original_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(*original_cols, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``with_shards`` as Parquet, partitioned by shard and sorted by slot within each file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

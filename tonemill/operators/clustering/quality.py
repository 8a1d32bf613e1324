"""Summarize and compare flat clusterings, given as rows of ``group``, ``linkage``, ``id`` and ``cluster_id``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, expr, greatest, row_number

from tonemill.functions.numbers import safe_divide, round_for_comparison
from tonemill.functions.vectors import to_matrix
from tonemill.operators.clustering.linkage import LINKAGES
from tonemill.operators.clustering.matrix import pairwise_distances
from tonemill.operators.clustering.points import Points
from tonemill.plans.grouped import GroupBatch, map_groups, build_schema, with_columns
from tonemill.plans.joins import lookup_join
from tonemill.plans.scratch import materialize
from tonemill.plans.tiling import TILE_COLUMNS, replicate_to_tiles, assign_blocks

_ASSIGNMENT_COLUMNS = ["group", "linkage", "id", "cluster_id"]


def with_cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Add the ``cluster_size`` of each point's cluster."""
    assignments = materialize(assignments)
    sizes = assignments.groupBy("linkage", "cluster_id").agg(
        expr("count(*) AS cluster_size")
    )
    return lookup_join(assignments, sizes, ["linkage", "cluster_id"])


def cluster_summary(
    assignments: DataFrame,
    source_df: DataFrame,
    id_column: str,
    coordinates: Sequence[str],
) -> DataFrame:
    """Return each cluster's ``size``, centroid and bounding box over the ``coordinates`` of ``source_df``."""
    members = assignments.join(
        source_df.select(col(id_column).alias("id"), *coordinates), "id"
    )
    return members.groupBy("linkage", "cluster_id", "group").agg(
        expr("count(*) AS size"),
        *(avg(axis).alias(f"center_{axis}") for axis in coordinates),
        *(
            expr(f"{bound}(`{axis}`)").alias(f"{bound}_{axis}")
            for axis in coordinates
            for bound in ("min", "max")
        ),
    )


def linkage_agreement(
    assignments: DataFrame, linkages: Sequence[str] = LINKAGES
) -> DataFrame:
    """Compute the Rand index per group and linkage pair from contingency counts, skipping single-point groups."""
    cluster_columns = [
        expr(f"max(cluster_id) FILTER (WHERE linkage = '{linkage}') AS {linkage}")
        for linkage in linkages
    ]
    comparisons = [
        f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(linkages), 2)
    ]
    stack_sql = f"stack({len(comparisons)}, {', '.join(comparisons)}) AS (linkage_a, linkage_b, in_a, in_b)"
    memberships = (
        assignments.groupBy("group", "id")
        .agg(*cluster_columns)
        .selectExpr("group", stack_sql)
    )

    keys = ["group", "linkage_a", "linkage_b"]
    contingency = memberships.groupingSets(
        [keys, [*keys, "in_a"], [*keys, "in_b"], [*keys, "in_a", "in_b"]],
        *keys,
        "in_a",
        "in_b",
    )
    pair_counts = contingency.agg(expr("count(*) * (count(*) - 1) div 2 AS pairs"))
    # Agreeing pairs = all pairs - co-clustered in A - co-clustered in B + 2 * co-clustered in both.
    coefficient_sql = "CASE WHEN in_a IS NULL AND in_b IS NULL THEN 1 WHEN in_a IS NULL OR in_b IS NULL THEN -1 ELSE 2 END"
    totals = pair_counts.groupBy(*keys).agg(
        expr("max(pairs) AS n_pairs"),
        expr(f"sum(pairs * {coefficient_sql}) AS n_agree"),
    )
    return totals.filter("n_pairs > 0").selectExpr(
        "*", "n_agree / n_pairs AS rand_index"
    )


def _distance_sums(tiles: GroupBatch) -> Iterator[pa.Table]:
    """Yield each point's ``total`` distance to the ``n`` points of each cluster in the tile's opposite block."""
    features = to_matrix(tiles.rows["features"])
    cluster_ids = tiles.rows["cluster_id"].to_numpy()
    in_low_block, in_high_block = (
        tiles.rows["block"].to_numpy() == tiles.rows[column].to_numpy()
        for column in TILE_COLUMNS
    )
    partial_sums = []

    def append_sums(
        source_idx: np.ndarray, target_idx: np.ndarray, distances: np.ndarray
    ) -> None:
        unique_ids, starts, sizes = np.unique(
            cluster_ids[target_idx], return_index=True, return_counts=True
        )
        totals = np.add.reduceat(distances, starts, axis=1)
        partial_sums.append(
            (
                source_idx.repeat(len(unique_ids)),
                np.tile(unique_ids, len(source_idx)),
                totals.ravel(),
                np.tile(sizes, len(source_idx)),
            )
        )

    for tile_idx in np.split(np.arange(len(features)), tiles.starts[1:]):
        low_idx = tile_idx[in_low_block[tile_idx]]
        high_idx = tile_idx[in_high_block[tile_idx]]
        if len(low_idx) and len(high_idx):
            distances = pairwise_distances(features[low_idx], features[high_idx])
            append_sums(low_idx, high_idx, distances)
            if low_idx[0] != high_idx[0]:
                append_sums(high_idx, low_idx, distances.T)
    if partial_sums:
        source_idx, target_clusters, totals, sizes = map(
            np.concatenate, zip(*partial_sums)
        )
        yield with_columns(
            tiles.rows.select(_ASSIGNMENT_COLUMNS).take(source_idx),
            other=target_clusters,
            total=totals,
            n=sizes,
        )


def silhouette_scores(
    assignments: DataFrame, points: Points, min_points: int = 4
) -> DataFrame:
    """Return the mean ``silhouette`` per group and linkage, with ``is_best`` marking each group's top linkage."""
    members = assignments.drop("group").join(
        assign_blocks(points.rows, ["group"], "id"), "id"
    )
    schema = build_schema(
        members, _ASSIGNMENT_COLUMNS, "other bigint, total double, n bigint"
    )
    distance_sums = map_groups(
        replicate_to_tiles(members),
        ["group", "linkage", *TILE_COLUMNS],
        "cluster_id",
        _distance_sums,
        schema,
    )

    mean_distances = distance_sums.groupBy(*_ASSIGNMENT_COLUMNS, "other").agg(
        expr("try_divide(sum(total), sum(n) - int(other = cluster_id)) AS mean")
    )
    point_distances = mean_distances.groupBy(*_ASSIGNMENT_COLUMNS).agg(
        expr("min(mean) FILTER (WHERE other = cluster_id) AS within"),
        expr("min(mean) FILTER (WHERE other != cluster_id) AS nearest"),
    )
    silhouette = safe_divide(expr("nearest - within"), greatest("within", "nearest"))
    scores = point_distances.groupBy("group", "linkage").agg(
        round_for_comparison(avg(silhouette)).alias("silhouette"), expr("count(*) AS n")
    )
    rank_window = Window.partitionBy("group").orderBy(desc("silhouette"), "linkage")
    return (
        scores.filter(f"n >= {min_points}")
        .drop("n")
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )

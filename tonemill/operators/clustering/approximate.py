"""Approximate linkage for 2D points, in time roughly linear in the number of points."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from tonemill.functions.numbers import COMPARISON_DECIMALS
from tonemill.functions.vectors import from_matrix, to_matrix
from tonemill.operators.clustering.linkage import without_last_links
from tonemill.operators.clustering.matrix import agglomerate, pairwise_distances
from tonemill.operators.clustering.merging import merge_links
from tonemill.operators.clustering.points import LINK_SCHEMA, DistinctLocations, Points
from tonemill.operators.clustering.regions import Region, IterativeRegionPass
from tonemill.operators.clustering.trees import number_leaves, number_named_links
from tonemill.operators.graph import with_components
from tonemill.plans.grouped import GroupBatch, map_groups, with_columns
from tonemill.plans.joins import lookup_join
from tonemill.plans.ranking import number_rows
from tonemill.plans.scratch import materialize, materialize_and_count
from tonemill.plans.tiling import group_by_tile, assign_blocks

# A pass that merges less than this fraction of its clusters is considered blocked by region boundaries.
_BLOCKED_THRESHOLD = 0.05
_SUMMARY_LINK_SCHEMA = f"{LINK_SCHEMA}, mean_square double, size bigint, size_b bigint, name_a bigint, name_b bigint"


def _require_2d_points(points: Points) -> None:
    if points.dimensions != 2:
        raise ValueError("Approximate linkage takes points with two coordinates.")


def _mean_squared_distances(centers: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return the mean squared distance between the points of each pair of clusters."""
    return pairwise_distances(centers, centers) ** 2 + (variances[:, None] + variances)


def _extract_moments(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    covariances = to_matrix(rows["covariance"]).reshape(-1, 2, 2)
    return (
        to_matrix(rows["center"]),
        covariances,
        np.trace(covariances, axis1=1, axis2=2),
    )


def _with_exact_clearance(clusters: DataFrame) -> DataFrame:
    """Set each cluster's ``clearance`` to the mean squared distance to its nearest neighbor across all regions."""

    def compute_tile_clearances(tile: pa.Table) -> pa.Table:
        centers, _, variances = _extract_moments(tile)
        squared_distances = _mean_squared_distances(centers, variances)
        np.fill_diagonal(squared_distances, np.inf)
        return pa.table({"id": tile["id"], "clearance": squared_distances.min(axis=1)})

    with_blocks = assign_blocks(clusters, ["group"], "id")
    tile_clearances = group_by_tile(with_blocks, ["group"]).applyInArrow(
        compute_tile_clearances, "id bigint, clearance double"
    )
    clearances = tile_clearances.groupBy("id").agg(expr("min(clearance) AS clearance"))
    return materialize(clusters.drop("clearance").join(clearances, "id"))


def _merge_cluster_summaries(
    rows: pa.Table, region: Region
) -> tuple[pa.Table, pa.Table]:
    """Run average linkage on squared distances for clusters summarized by weight, center and covariance."""
    # Any tie-breaking order is valid here. Hash order keeps evenly spaced chains from merging one pair at a time.
    rows = rows.sort_by("ticket")
    weights = rows["weight"].to_numpy().astype(float)
    centers, covariances, variances = _extract_moments(rows)
    boundary_mean_squares = np.maximum(region.margin(centers), 0) ** 2 + variances
    reach = np.maximum(
        boundary_mean_squares,
        rows["clearance"].to_numpy() * (1 + 1e-12) + 10.0**-COMPARISON_DECIMALS,
    )
    links, is_mergeable = agglomerate(
        _mean_squared_distances(centers, variances),
        weights,
        "average",
        rounded=True,
        reach=reach,
    )

    levels = rows["level"].to_numpy().copy()
    sizes = np.empty((2, len(links.a)), np.int64)
    min_ids = rows["smallest"].to_numpy().copy()
    cluster_ids = np.empty_like(sizes)
    heights, mean_squares = np.empty((2, len(links.a)))
    for step, (a, b, mean_square) in enumerate(zip(*links)):
        offset = centers[b] - centers[a]
        fraction = weights[b] / (weights[a] + weights[b])
        # The variance of the distances is roughly the clusters' variance along the line between their centers.
        projected_variance = (
            offset @ (covariances[a] + covariances[b]) @ offset / (offset @ offset or 1)
        )
        heights[step] = math.sqrt(max(mean_square - projected_variance, 0))
        covariances[a] = (1 - fraction) * (
            covariances[a] + fraction * offset[:, None] * offset
        ) + fraction * covariances[b]
        centers[a] += fraction * offset
        weights[a] += weights[b]
        sizes[:, step] = weights[a], weights[b]
        cluster_ids[:, step] = min_ids[a], min_ids[b]
        min_ids[a] = min(min_ids[a], min_ids[b])
        # Keep levels monotonic: rounding must not place a merge below its child merges.
        mean_squares[step] = levels[a] = max(mean_square, levels[a], levels[b])

    links_with_ids = with_columns(
        links.named(rows["id"].to_numpy()), name_a=cluster_ids[0], name_b=cluster_ids[1]
    )
    new_links = with_columns(
        links_with_ids,
        height=heights,
        mean_square=mean_squares,
        size=sizes[0],
        size_b=sizes[1],
    )
    merged_clusters = with_columns(
        rows,
        weight=weights.astype(np.int64),
        center=from_matrix(centers),
        covariance=from_matrix(covariances.reshape(-1, 4)),
        level=levels,
    )
    return new_links, merged_clusters.filter(is_mergeable)


def _replay_tied_merges(ties: GroupBatch) -> Iterator[pa.Table]:
    columns = "mean_square", "a", "b", "size", "size_b", "name_a", "name_b"
    links = list(zip(*(ties.rows[column].to_pylist() for column in columns)))
    cluster_states = {}
    parents = {}
    replayed_links = []
    for level, a, b, size, size_b, name_a, name_b in links:
        for endpoint, state in ((a, (size - size_b, name_a)), (b, (size_b, name_b))):
            cluster_states[level, endpoint] = min(
                state, cluster_states.get((level, endpoint), state)
            )
    for level, a, b, *_ in links:
        while (level, a) in parents:
            a = parents[level, a]
        parents[level, b] = a
        (size_a, name_a), (size_b, name_b) = (
            cluster_states[level, a],
            cluster_states[level, b],
        )
        cluster_states[level, a] = size_a + size_b, min(name_a, name_b)
        replayed_links.append((a, size_a + size_b, name_a, name_b))
    yield with_columns(
        ties.rows,
        **dict(zip(("a", "size", "name_a", "name_b"), np.array(replayed_links).T)),
    )


def _reorder_tied_merges(links: DataFrame) -> DataFrame:
    """Recompute links in ``turn`` order wherever a cluster merges more than once at the same ``mean_square``."""
    keyed_links = links.selectExpr(
        "*", *(f"xxhash64(mean_square, {side}) AS end_{side}" for side in "ab")
    )
    endpoint_counts = (
        keyed_links.selectExpr("explode(array(end_a, end_b)) AS end")
        .groupBy("end")
        .count()
    )
    shared_endpoints, n_shared = materialize_and_count(
        endpoint_counts.filter("count > 1")
    )
    if not n_shared:
        return links
    for side in "ab":
        keyed_links = lookup_join(
            keyed_links,
            shared_endpoints.toDF(f"end_{side}", f"uses_{side}"),
            f"end_{side}",
            "left",
        )
    is_tied = coalesce("uses_a", "uses_b").isNotNull()
    tied_links = materialize(keyed_links.filter(is_tied))
    edges = tied_links.filter("uses_a IS NOT NULL AND uses_b IS NOT NULL").selectExpr(
        "end_a AS a", "end_b AS b"
    )
    components = with_components(
        tied_links.selectExpr("*", "nvl2(uses_a, end_a, end_b) AS shared"),
        "shared",
        edges,
    )
    replayed_links = map_groups(
        components,
        ["component"],
        "turn",
        _replay_tied_merges,
        tied_links.select(*links.columns).schema,
    )
    return (
        keyed_links.filter(~is_tied)
        .select(*links.columns)
        .union(materialize(replayed_links))
    )


def approximate_average_tree(points: Points) -> DataFrame:
    """Return the merges of a dendrogram that approximates average linkage.

    Clusters are merged by root-mean-square distance, which can be computed exactly from per-cluster summary
    statistics and exceeds the mean distance between neighboring clusters by a few percent. ``height`` is that
    value corrected towards the mean, so it may decrease slightly from one step to the next.
    """
    _require_2d_points(points)
    locations = DistinctLocations.of(points)
    clusters = locations.rows.withColumnRenamed("features", "center").selectExpr(
        "*",
        "xxhash64(id) AS ticket",
        "array_repeat(0D, 4) AS covariance",
        "0D AS clearance",
        "0D AS level",
        "id AS smallest",
    )
    region_pass = IterativeRegionPass(
        clusters,
        locations.count,
        "center",
        2,
        _merge_cluster_summaries,
        links=_SUMMARY_LINK_SCHEMA,
    )
    while region_pass.n_rows:
        if (
            region_pass.advance() < _BLOCKED_THRESHOLD * region_pass.n_rows
            and not region_pass.widen()
        ):
            region_pass.rows = _with_exact_clearance(region_pass.rows)
    links = number_rows(
        materialize(locations.links), ["a"], ["b"], "position"
    ).selectExpr(
        *locations.links.columns,
        "position + 2 AS size",
        "a AS name_a",
        "b AS name_b",
        "-1D AS mean_square",
        "struct(a, b) AS turn",
        "position > 0 AS follows",
        "position + 1 < group_rows AS followed",
    )
    if region_pass.links:
        region_links = reduce(DataFrame.unionByName, region_pass.links).withColumn(
            "turn", struct("a", "b")
        )
        links = links.unionByName(
            _reorder_tied_merges(region_links), allowMissingColumns=True
        )
    return number_named_links(
        number_leaves(points), links, order=("mean_square", "turn")
    )


def _compute_grids(coordinates: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Compute a grid per group, with a cell ``side`` of at most ``tolerance`` times the lowest link the cut removes.

    Farthest-first traversal selects ``k - 1`` centers. Together with the location at the largest ``gap`` from
    them, this gives ``k`` locations at least that far apart, two of which the lowest removed link puts in the
    same cluster. Every location is within that gap of a center, which bounds the number of occupied cells.
    """
    distances = coordinates.select("group", "x", "y", lit(math.inf).alias("gap"))
    for _ in range(k - 1):
        centers = materialize(
            distances.groupBy("group").agg(
                expr("max(struct(gap, x + y AS along, x, y)) AS pick")
            )
        )
        min_distance_expr = "least(gap, hypot(x - pick.x, y - pick.y)) AS gap"
        distances = materialize(
            lookup_join(distances, centers, "group").selectExpr(
                "group", "x", "y", min_distance_expr
            )
        )
    cell_size = (
        expr("least(greatest(max(x) - min(x), max(y) - min(y)), nullif(max(gap), 0))")
        * tolerance
    )
    return distances.groupBy("group").agg(
        F.min("x").alias("left"), F.min("y").alias("bottom"), cell_size.alias("side")
    )


def approximate_complete_clusters(
    points: Points, k: int = 3, tolerance: float = 0.01
) -> DataFrame:
    """Approximate complete linkage with ``k`` clusters per group, or one per point if there are fewer than ``k``.

    Each group is downsampled on a grid. The cell size is at most ``tolerance`` times both the group's extent and
    the cut height, so outliers do not coarsen the grid. The extreme locations of each cell are clustered
    exactly, using as many tasks as needed, and the rest are assigned to the nearest of them. The distance
    error is therefore at most two cell diagonals, regardless of the number of points or the task limits.
    """
    _require_2d_points(points)
    locations = DistinctLocations.of(points)
    coordinates = locations.rows.selectExpr(
        "group", "id", "features", "features[0] AS x", "features[1] AS y"
    )
    grids = _compute_grids(coordinates, k, tolerance)
    cell_expr = "struct(group, floor(try_divide(x - left, side)) AS i, floor(try_divide(y - bottom, side)) AS j) AS cell"
    binned = lookup_join(coordinates, grids, "group").selectExpr(
        *coordinates.columns, cell_expr
    )

    extremes_expr = ", ".join(
        f"min(struct({direction} AS along, id, x, y))"
        for direction in ("x", "-x", "y", "-y")
    )
    cell_extremes = binned.groupBy("cell").agg(
        expr(f"array({extremes_expr}) AS outline")
    )
    nearest_expr = "array_min(transform(outline, o -> struct(hypot(x - o.x, y - o.y) AS height, o.id AS a)))"
    assignments = lookup_join(binned, cell_extremes, "cell").selectExpr(
        "group", "id", "features", f"inline(array({nearest_expr}))"
    )
    assignments = materialize(assignments)

    representatives = replace(
        points, rows=assignments.filter("id = a").select("group", "id", "features")
    )
    intra_cell_links = assignments.filter("id != a").selectExpr(
        "group", "a", "id AS b", "height"
    )
    links = reduce(
        DataFrame.unionByName,
        [merge_links(representatives, "complete"), intra_cell_links, locations.links],
    )
    return without_last_links(points, links, k)

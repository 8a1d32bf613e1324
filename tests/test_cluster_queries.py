"""Compare the built-in clustering queries with brute-force results on small edge-case point sets."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_rows, table
from tests.point_sets import POINT_SETS, points_table
from tonemill.queries import clusters

ALL_POINTS = {
    point_id: coords
    for points in POINT_SETS.values()
    for point_id, coords in points.items()
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("points")
    points_table(spark, POINT_SETS).write.parquet(f"{path}/map_points.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (clusters.linkage_single, "single"),
        (clusters.linkage_complete, "complete"),
        (clusters.linkage_average, "average"),
    ],
)
def test_merge_trees_match_brute_force(spark, folder, query, name):
    expected = [
        (set_id, *row)
        for set_id, points in POINT_SETS.items()
        for row in brute_force.merges(points, name)
    ]
    assert_rows(query(spark, folder), expected)


def test_global_queries_match_brute_force(spark, folder):
    edges = [
        (a, b, step, distance)
        for step, (a, b, distance) in enumerate(brute_force.spanning_tree(ALL_POINTS))
    ]
    assert_rows(clusters.global_spanning_tree(spark, folder), edges)
    assert_rows(
        clusters.complete_linkage_height_cut(spark, folder),
        brute_force.complete_linkage_clusters(ALL_POINTS, 25),
    )
    single, complete = (
        brute_force.with_cluster_size_rows(brute_force.cut(ALL_POINTS, linkage))
        for linkage in ("single", "complete")
    )
    assert_rows(clusters.global_single_clusters(spark, folder), single)
    assert_rows(clusters.approx_global_complete_clusters(spark, folder), complete)
    tree = clusters.approx_global_average_tree(spark, folder).orderBy("step").collect()
    brute_force.assert_close_to_average_linkage(ALL_POINTS, tree)

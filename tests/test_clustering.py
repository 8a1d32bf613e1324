import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import with_cluster_size_rows
from tests.helpers import assert_rows
from tests.point_sets import POINT_SETS, landscape, points_table, assign_random_ids
from tonemill.operators.clustering import approximate, matrix
from tonemill.operators.clustering.points import pair_distances, to_points
from tonemill.plans.limits import BLOCK_ROWS, MATRIX_POINTS, REGION_POINTS, TASK_ROWS
from tonemill.sources.tables import read_table

MERGE_COLUMNS = ("step", "left_node", "right_node", "height", "size")


def make_grouped_points(spark, point_sets=POINT_SETS):
    return to_points(points_table(spark, point_sets), "point_id", ["x", "y"], "set_id")[
        0
    ]


def make_ungrouped_points(spark, points):
    return to_points(points_table(spark, {0: points}), "point_id", ["x", "y"])[0]


@pytest.fixture
def tiny_tasks(set_limit):
    for limit, value in (
        (MATRIX_POINTS, 20),
        (REGION_POINTS, 12),
        (BLOCK_ROWS, 16),
        (TASK_ROWS, 60),
    ):
        set_limit(limit, value)


@pytest.fixture(params=["one task", "many tasks"])
def either_plan(request):
    if request.param == "many tasks":
        request.getfixturevalue("tiny_tasks")


def test_pair_distances_cover_each_pair_once(spark, tiny_tasks):
    assert_rows(
        pair_distances(make_grouped_points(spark)).select("a", "b", "distance"),
        [
            (a, b, math.dist(points[a], points[b]))
            for points in POINT_SETS.values()
            for a, b in combinations(sorted(points), 2)
        ],
    )


POINT_LAYOUTS = {
    "landscape": landscape(260, 7),
    "two rows": assign_random_ids(
        [(7 * i, 1000 * j) for i in range(40) for j in range(2)], 8
    ),
}


@pytest.mark.parametrize("shape", POINT_LAYOUTS)
def test_approximate_tree_stays_close_to_average_linkage(spark, tiny_tasks, shape):
    tree = approximate.approximate_average_tree(
        make_ungrouped_points(spark, POINT_LAYOUTS[shape])
    )
    brute_force.assert_close_to_average_linkage(
        POINT_LAYOUTS[shape], tree.orderBy("step").collect()
    )


def test_approximate_complete_clusters_find_well_separated_blobs(spark, tiny_tasks):
    rng = random.Random(10)
    blobs = [
        (x + rng.randrange(60), y + rng.randrange(60))
        for x, y in [(0, 0), (900, 50), (-300, 700)] * 50
    ]
    points = assign_random_ids(blobs, 10)
    assert_rows(
        approximate.approximate_complete_clusters(make_ungrouped_points(spark, points)),
        with_cluster_size_rows(brute_force.cut(points, "complete")),
    )


def test_approximate_complete_clusters_are_exact_with_one_location_per_grid_cell(spark):
    points = POINT_LAYOUTS["landscape"]
    assert_rows(
        approximate.approximate_complete_clusters(make_ungrouped_points(spark, points)),
        with_cluster_size_rows(brute_force.cut(points, "complete")),
    )


def random_points(n, seed):
    rng = random.Random(seed)
    return assign_random_ids(
        [(rng.randrange(900), rng.randrange(600)) for _ in range(n)], seed
    )


def max_cluster_diameter(points, assignments):
    coords_by_cluster = {}
    for point_id, cluster_id in assignments.select("id", "cluster_id").collect():
        coords_by_cluster.setdefault(cluster_id, []).append(points[point_id])
    assert len(coords_by_cluster) == 3
    return max(
        matrix.pairwise_distances(*[np.array(coords, float)] * 2).max()
        for coords in coords_by_cluster.values()
    )


def test_outlier_does_not_coarsen_approximate_complete_clusters(spark):
    rng = random.Random(13)
    coords = [(20 * rng.randrange(45), 20 * rng.randrange(30)) for _ in range(120)]
    points = assign_random_ids([*coords, (10**6, 10**6)], 13)
    assert_rows(
        approximate.approximate_complete_clusters(make_ungrouped_points(spark, points)),
        with_cluster_size_rows(brute_force.cut(points, "complete")),
    )


@pytest.mark.parametrize(
    ("places", "clusters"), [([(0, 0), (9, 9)] * 5, 3), ([(4, 4)] * 2, 2)]
)
def test_approximate_complete_clusters_split_duplicates_when_too_few_distinct_points(
    spark, places, clusters
):
    result = approximate.approximate_complete_clusters(
        make_ungrouped_points(spark, assign_random_ids(places, 12))
    )
    assert len({row.cluster_id for row in result.collect()}) == clusters


def test_approximate_tree_is_independent_of_region_size(spark, data_dir, set_limit):
    points = to_points(
        read_table(spark, data_dir, "map_points"), "point_id", ["x", "y"]
    )[0]
    single_region_tree = (
        approximate.approximate_average_tree(points).select(*MERGE_COLUMNS).collect()
    )
    set_limit(REGION_POINTS, 250)
    assert_rows(
        approximate.approximate_average_tree(points).select(*MERGE_COLUMNS),
        single_region_tree,
    )


def test_approximate_tree_shuffle_stays_bounded_when_input_exceeds_task_limit(
    spark, set_limit, shuffling
):
    rng = random.Random(14)
    points = assign_random_ids(
        [(rng.randrange(40), rng.randrange(40)) for _ in range(300)] + [(7, 7)] * 30, 14
    )
    single_task_tree, baseline_shuffle = shuffling(
        lambda: approximate.approximate_average_tree(
            make_ungrouped_points(spark, points)
        )
    )
    set_limit(TASK_ROWS, 42)
    tree, actual_shuffle = shuffling(
        lambda: approximate.approximate_average_tree(
            make_ungrouped_points(spark, points)
        )
    )
    brute_force.assert_close_to_average_linkage(
        points, sorted(tree, key=lambda merge: merge.step)
    )
    assert_rows(tree, single_task_tree)
    assert actual_shuffle < 1.25 * baseline_shuffle


def line(spark, n, step):
    return to_points(
        spark.range(n).selectExpr("id", f"{step} * id AS x", "0 AS y"), "id", ["x", "y"]
    )[0]

"""Small point sets with distance ties, duplicate points, and extreme or null coordinates."""

import random

from tests.helpers import table

INT_MAX = 2**31 - 1


def assign_random_ids(coordinates, seed):
    return dict(
        zip(
            random.Random(seed).sample(range(-(2**40), 2**40), len(coordinates)),
            coordinates,
        )
    )


def landscape(n, seed):
    """Generate points with many distance ties: blobs, a grid, an evenly spaced row, duplicates and outliers."""
    rng = random.Random(seed)
    centers = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(6)]
    coordinates = [
        (round(rng.gauss(x, 12)), round(rng.gauss(y, 12)))
        for x, y in rng.choices(centers, k=n - 67)
    ]
    coordinates += [(400 + 5 * i, 5 * j) for i in range(5) for j in range(5)] + [
        (10 * i, -400) for i in range(25)
    ]
    return assign_random_ids(
        coordinates + [(7, 7)] * 15 + [(90_000, 4), (-5, -70_000)], seed
    )


POINT_SETS = {
    1: assign_random_ids([(3, 3)], 1),
    2: assign_random_ids([(0, 0), (3, 4)], 2),
    3: assign_random_ids([(5, 5)] * 6, 3),
    4: assign_random_ids(
        [(i, j) for i in range(5) for j in range(4)] + [(2, 2)] * 2, 4
    ),
    5: assign_random_ids(
        [
            (-INT_MAX - 1, -INT_MAX - 1),
            (INT_MAX, INT_MAX),
            (0, 1),
            (1, 0),
            (INT_MAX, 0),
        ],
        5,
    ),
    6: landscape(110, 6),
}


def points_table(spark, point_sets):
    rows = [
        (point_id, set_id, x, y)
        for set_id, points in point_sets.items()
        for point_id, (x, y) in points.items()
    ]
    return table(spark, "map_points", [*rows, (1, 4, None, 2), (2, 99, 1, None)])

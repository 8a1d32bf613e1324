import math

import numpy as np
import pyarrow as pa
import pytest
from tonemill.operators.clustering import matrix
from tonemill.operators.clustering.points import to_points

LINKAGES = ("complete", "average")


def full_matrix_links(coords, sizes, linkage, max_height=math.inf):
    links, _ = matrix.agglomerate(
        matrix.pairwise_distances(coords, coords),
        sizes,
        linkage,
        True,
        max_height=max_height,
    )
    return list(zip(*(column.tolist() for column in links)))


@pytest.mark.parametrize(
    ("offset", "spread", "centers"),
    [(0, 1, 200), (1e6, 1, 200), (0, 1e-7, 10), (0, 0, 2)],
)
def test_fast_pairwise_distances_preserve_precision_for_offset_and_near_identical_vectors(
    offset, spread, centers
):
    rng = np.random.default_rng(2)
    coords = (
        offset
        + rng.choice(rng.normal(size=(centers, 64)), 200)
        + spread * rng.normal(size=(200, 64))
    )
    actual = matrix.fast_pairwise_distances(coords[:150], coords[50:], rounded=True)
    np.testing.assert_allclose(
        actual, matrix.pairwise_distances(coords[:150], coords[50:]), rtol=1e-13, atol=0
    )

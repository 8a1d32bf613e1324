"""Point sets used as the input to all clustering operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, call_function, col, expr, lit, size, struct

from tonemill.functions.numbers import COMPARISON_DECIMALS
from tonemill.functions.vectors import euclidean
from tonemill.plans.joins import lookup_join
from tonemill.plans.scratch import materialize_and_count
from tonemill.plans.tiling import tiled_self_join, assign_blocks

#: Schema of a link, excluding its ``group`` column.
LINK_SCHEMA = "a bigint, b bigint, height double"


@dataclass(frozen=True)
class Points:
    """Rows with a ``group``, a unique ``id`` and ``features``. Each group is clustered independently.

    ``group`` wraps the caller's column in a struct so that null is a valid grouping and join key;
    ``select("group.*")`` unwraps it. If ``rounded`` is set, all distances are compared at nine decimals,
    which suits measured values. Otherwise only means are rounded, and ties require exactly equal distances.
    """

    rows: DataFrame
    dimensions: int
    rounded: bool = False


def to_points(
    df: DataFrame,
    id_column: str,
    coordinates: Sequence[str] | str,
    group: str | None = None,
    dimensions: int | None = None,
    rounded: bool = False,
) -> tuple[Points, DataFrame]:
    """Split a DataFrame into valid points and rejected rows.

    ``coordinates`` names one numeric column per dimension, or one array column of length
    ``dimensions``. A row is valid if all its coordinates are non-null and finite.
    """
    if isinstance(coordinates, str):
        if dimensions is None:
            raise ValueError("An array column needs its number of dimensions.")
        features = col(coordinates).cast("array<double>")
    else:
        features = array(*coordinates).cast("array<double>")
        dimensions = len(coordinates)
    all_finite = call_function("forall", features, expr("x -> abs(x) < double('inf')"))
    is_valid = ((size(features) == dimensions) & all_finite).eqNullSafe(True)
    valid_df = df.filter(is_valid).select(
        struct(group or lit(0).alias("everything")).alias("group"),
        col(id_column).cast("bigint").alias("id"),
        features.alias("features"),
    )
    return Points(valid_df, dimensions, rounded), df.filter(~is_valid)


def pair_distances(points: Points) -> DataFrame:
    """Return the ``distance`` for every pair of points ``a < b`` within each group.

    The output size is quadratic, so large groups are split into tiles across tasks. The
    clustering operators never compute this table.
    """
    pairs = tiled_self_join(
        assign_blocks(points.rows, ["group"], "id"), ["group"], "a.id < b.id"
    )
    distance = euclidean("a.features", "b.features", points.dimensions).alias(
        "distance"
    )
    return pairs.select("group", expr("a.id AS a"), expr("b.id AS b"), distance)


@dataclass(frozen=True)
class DistinctLocations:
    """Points deduplicated by location, so that duplicates cost no more to cluster than a single point."""

    #: One row per location: ``group``, ``features``, the smallest ``id`` and the point count as ``weight``.
    rows: DataFrame
    count: int
    #: Zero-height links from the smallest id at each location to its duplicates.
    links: DataFrame

    @classmethod
    def of(cls, points: Points) -> DistinctLocations:
        location_sql = (
            f"transform(features, x -> round(x, {COMPARISON_DECIMALS + 3}))"
            if points.rounded
            else "features"
        )
        keyed_df = points.rows.selectExpr("*", f"{location_sql} AS place")
        features_sql = "min_by(features, id)" if points.rounded else "place"
        locations, count = materialize_and_count(
            keyed_df.groupBy("group", "place").agg(
                expr(f"{features_sql} AS features"),
                expr("min(id) AS id"),
                expr("count(*) AS weight"),
            )
        )
        shared_locations = locations.filter("weight > 1").selectExpr(
            "group", "place", "id AS a"
        )
        duplicates = lookup_join(keyed_df, shared_locations, ["group", "place"]).filter(
            "id != a"
        )
        return cls(
            locations.drop("place"),
            count,
            duplicates.selectExpr("group", "a", "id AS b", "0D AS height"),
        )

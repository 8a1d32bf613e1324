"""Spatially partition points into regions of bounded size and process each region locally.

A task has every point inside its region's bounding box, so it can determine which local results are
valid globally. Unresolved rows carry over to the next pass, where fewer rows give larger regions.
Each pass rotates the axes so that new region boundaries do not line up with the previous ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tonemill.functions.vectors import dot, literal_vector, to_matrix
from tonemill.operators.clustering.points import LINK_SCHEMA
from tonemill.plans.grouped import build_schema
from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import MATRIX_POINTS, REGION_POINTS, TASK_ROWS
from tonemill.plans.scratch import materialize_and_count


@dataclass(frozen=True)
class Region:
    """A bounding box along two orthogonal ``axes``. A bound is infinite if no points lie beyond it."""

    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def margin(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on each point's distance to the boundary; negative outside the region."""
        projected = points @ self.axes.T
        rounding_error = 2e-9 + 1e-12 * np.abs(points).max(axis=-1)
        return (
            np.minimum(projected - self.low, self.high - projected).min(axis=-1)
            - rounding_error
        )


#: Takes a region's rows and bounds, and returns its links and the unresolved rows for the next pass.
RegionFunction = Callable[[pa.Table, Region], tuple[pa.Table, pa.Table]]


def max_single_region_rows(df: DataFrame) -> int:
    """Return the size up to which a group is not split across tasks, so that one task can finish it."""
    return 4 * REGION_POINTS.of(df)


def _bisect_region(
    projected: np.ndarray, indices: np.ndarray, region: Region, max_rows: int
) -> Iterator[tuple[np.ndarray, Region]]:
    """Recursively split a region at the median of its longer axis until each part has at most ``max_rows`` rows."""
    extent = np.ptp(projected[indices], axis=0)
    if len(indices) <= max_rows or not extent.any():
        yield indices, region
        return
    axis = extent.argmax()
    values = projected[indices, axis]
    median = np.median(values)
    is_lower = values < median if median > values.min() else values <= median
    axis_mask = np.arange(2) == axis
    yield from _bisect_region(
        projected,
        indices[is_lower],
        replace(region, high=np.where(axis_mask, median, region.high)),
        max_rows,
    )
    yield from _bisect_region(
        projected,
        indices[~is_lower],
        replace(region, low=np.where(axis_mask, median, region.low)),
        max_rows,
    )


def _split_into_regions(
    rows: pa.Table, axes: np.ndarray, max_rows: int
) -> Iterator[tuple[np.ndarray, Region]]:
    """Split a partition into regions. Its bounding box for each group and strip overlaps no other partition's."""
    projected = np.column_stack([rows["_u"].to_numpy(), rows["_v"].to_numpy()])
    extents = to_matrix(rows["_extent"])
    keys = np.stack([rows["_first_id"].to_numpy(), rows["_strip"].to_numpy()])
    order = np.lexsort(keys)
    for indices in np.split(
        order, np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
    ):
        low = projected[indices].min(axis=0)
        high = projected[indices].max(axis=0)
        group_low, group_high = extents[indices[0]].reshape(2, 2)
        region = Region(
            axes,
            np.where(low <= group_low, -np.inf, low),
            np.where(high >= group_high, np.inf, high),
        )
        yield from _bisect_region(projected, indices, region, max_rows)


class IterativeRegionPass:
    """Iteratively apply ``region_fn`` to rows with a ``group``, an ``id`` and the vector column named by ``place``."""

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        place: str,
        dimensions: int,
        region_fn: RegionFunction,
        links: str = LINK_SCHEMA,
    ):
        #: Rows that are still unresolved.
        self.rows = rows
        self.n_rows = n_rows
        #: Links found so far, one DataFrame per pass.
        self.links: list[DataFrame] = []
        self.region_points = REGION_POINTS.of(rows)
        self._place = place
        self._dimensions = dimensions
        self._work = region_fn
        self._columns = rows.columns
        self._schema = build_schema(rows, rows.columns, links)

    def advance(self) -> int:
        """Run one pass and return the number of links found."""
        directions = np.random.default_rng(len(self.links)).normal(
            size=(max(self._dimensions, 2), 2)
        )
        axes = np.linalg.qr(directions)[0][: self._dimensions].T
        region_fn = self._work
        columns = self._columns
        max_rows = self.region_points
        empty_table = to_arrow_schema(self._schema).empty_table()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if input_batches := list(batches):
                table = pa.Table.from_batches(input_batches).combine_chunks()
                for indices, region in _split_into_regions(table, axes, max_rows):
                    region_rows = table.select(columns).take(indices)
                    links, unresolved = region_fn(region_rows, region)
                    links = links.append_column(
                        "group", region_rows["group"][: len(links)]
                    )
                    combined = pa.concat_tables(
                        [empty_table, links, unresolved], promote_options="default"
                    )
                    yield from combined.cast(empty_table.schema).to_batches()

        result_df = self._dealt_to_tasks(axes).mapInArrow(
            process_partition, self._schema
        )
        result_df, n_links, self.n_rows = materialize_and_count(
            result_df, "a IS NOT NULL", "a IS NULL"
        )
        self.links.append(
            result_df.where("a IS NOT NULL").select(
                "group", *result_df.columns[len(columns) :]
            )
        )
        self.rows = result_df.where("a IS NULL").select(*columns)
        return n_links

    def widen(self) -> bool:
        """Increase the region size for later passes, up to the per-task limit, and return whether it grew."""
        previous_size = self.region_points
        self.region_points = max(
            previous_size, min(4 * previous_size, MATRIX_POINTS.of(self.rows))
        )
        return self.region_points > previous_size

    def continue_with(self, region_fn: RegionFunction) -> None:
        """Switch to a ``region_fn`` that needs no distance matrix, and raise the region size to ``TASK_ROWS``."""
        self._work, self.region_points = region_fn, max(
            self.region_points, TASK_ROWS.of(self.rows)
        )

    def _dealt_to_tasks(self, axes: np.ndarray) -> DataFrame:
        """Add the projected coordinates ``_u`` and ``_v`` and each group's ``_extent``, then range-partition the rows."""
        split_threshold = max(max_single_region_rows(self.rows), self.region_points)
        u, v = (
            dot(self._place, literal_vector(axis), self._dimensions) for axis in axes
        )
        projected_df = self.rows.withColumns({"_u": u, "_v": v})
        group_stats = projected_df.groupBy("group").agg(
            expr("min(id) AS _first_id"),
            expr(f"count(*) > {split_threshold} AS _divided"),
            expr("array(min(_u), min(_v), max(_u), max(_v)) AS _extent"),
        )
        # Map groups that are too small to split to the origin, which keeps each in a single unbounded region.
        keyed_df = lookup_join(projected_df, group_stats, "group").selectExpr(
            *self._columns,
            "_first_id",
            "if(_divided, _u, 0D) AS _u",
            "if(_divided, _v, 0D) AS _v",
            "if(_divided, _extent, array_repeat(0D, 4)) AS _extent",
        )
        parallelism = min(
            self.rows.sparkSession.sparkContext.defaultParallelism,
            self.n_rows // split_threshold,
        )
        n_partitions = max(
            1, parallelism, math.ceil(self.n_rows / TASK_ROWS.of(self.rows))
        )
        # Use one strip of the plane per partition, unless the strips would be much narrower than a region.
        strips_too_narrow = (
            self.n_rows > split_threshold
            and n_partitions**2 > 4 * self.n_rows / self.region_points
        )
        n_strips = math.isqrt(n_partitions) if strips_too_narrow else n_partitions
        partitioned_df = keyed_df.repartitionByRange(
            n_strips, "_first_id", "_u"
        ).withColumn("_strip", spark_partition_id())
        return (
            partitioned_df
            if n_strips == n_partitions
            else partitioned_df.repartitionByRange(
                n_partitions, "_strip", "_first_id", "_v"
            )
        )

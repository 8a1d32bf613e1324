"""Apply NumPy functions to bounded groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from tonemill.plans.sizing import compute_parallelism


def group_for_compute(df: DataFrame, *keys: str) -> GroupedData:
    """Group for a compute-heavy function, repartitioning so AQE does not coalesce the small shuffle into few tasks."""
    return df.repartition(compute_parallelism(df.sparkSession), *keys).groupBy(*keys)


@dataclass(frozen=True)
class GroupBatch:
    """A batch of complete, contiguous groups and the start offset of each."""

    rows: pa.Table
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.rows))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[GroupBatch], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Like ``applyInArrow``, but pass ``func`` many groups (thousands of rows) at once, each sorted by ``order_by``.

    When most groups are small, the overhead of one call per group would exceed the computation itself.
    """
    input_columns = df.columns
    output_columns = schema.names

    def apply_func(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if any(batch.num_rows for batch in batches):
            table = pa.Table.from_batches(batches).combine_chunks()
            for result in func(
                GroupBatch(
                    table.select(input_columns), np.flatnonzero(table["_opens_group"])
                )
            ):
                yield from result.select(output_columns).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            starts = np.flatnonzero(batch["_opens_group"])
            if len(starts):
                yield from apply_func([*pending, batch[: starts[-1]]])
                pending = [batch[starts[-1] :]]
            else:
                pending.append(batch)
        yield from apply_func(pending)

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(order_by)) == 1
    flagged_df = df.repartition(compute_parallelism(df.sparkSession), *keys).withColumn(
        "_opens_group", is_first
    )
    return flagged_df.mapInArrow(process_partition, schema)


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Return ``table`` with ``columns`` added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def build_schema(
    df: DataFrame, keep_columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from the ``keep_columns`` of ``df``, followed by the fields defined in ``extra_ddl``."""
    return StructType(
        [*df.select(*keep_columns).schema.toNullable(), *StructType.fromDDL(extra_ddl)]
    )

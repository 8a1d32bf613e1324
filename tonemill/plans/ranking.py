"""Ranking and row numbering that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from tonemill.plans.joins import lookup_join
from tonemill.plans.scratch import materialize


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` per group before the shuffle.
    """
    if not by:
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
        )
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(f"rank <= {k}")


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 0-based row number within each group, sorted by ``order_by``, and the group size as ``group_rows``.

    Rows are range-partitioned and sorted, then offset by the group's row count in the preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(*by, "_range")
        .agg(expr("count(*) AS _rows"), expr("min(_serial) AS _first"))
        .withColumns(
            {
                "_shift": preceding_rows - col("_first"),
                "group_rows": F.sum("_rows").over(group_window),
            }
        )
    )
    joined_df = lookup_join(sorted_df, offsets_df, [*by, "_range"])
    return joined_df.select(
        *df.columns, expr("_serial + _shift").alias(name), "group_rows"
    )

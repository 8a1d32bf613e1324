"""Block-wise pairwise comparison within groups, which splits a large group into many small tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, count, expr, pmod, xxhash64

from tonemill.plans.grouped import group_for_compute
from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import BLOCK_ROWS
from tonemill.plans.sizing import compute_parallelism

TILE_COLUMNS = ("low_block", "high_block")


def assign_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    block_size: int | None = None,
) -> DataFrame:
    """Hash-partition each group on ``hash_col`` into ``blocks`` blocks, averaging at most ``block_size`` rows."""
    num_blocks = ceil(count("*") / (block_size or BLOCK_ROWS.of(df))).alias("blocks")
    large_groups_df = df.groupBy(*group_cols).agg(num_blocks).filter("blocks > 1")
    joined_df = lookup_join(df, large_groups_df, group_cols, "left").withColumn(
        "blocks", expr("coalesce(blocks, 1)")
    )
    return joined_df.withColumn("block", pmod(xxhash64(hash_col), "blocks"))


def replicate_to_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate each row to every tile containing its block. A tile is a block pair, ``low_block <= high_block``."""
    return blocked_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS _partner"
    ).selectExpr(
        "* EXCEPT (_partner)",
        "least(block, _partner) AS low_block",
        "greatest(block, _partner) AS high_block",
    )


def group_by_tile(blocked_df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Group by ``group_cols`` and tile, so that each group contains the rows of both of the tile's blocks."""
    return group_for_compute(replicate_to_tiles(blocked_df), *group_cols, *TILE_COLUMNS)


def tiled_self_join(
    blocked_df: DataFrame, group_cols: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Self-join each group tile by tile, returning the row pairs ``a`` and ``b`` that satisfy the SQL ``condition``."""
    join_keys = [*group_cols, "_block_a", "_block_b"]

    def build_join_side(alias: str, other_alias: str) -> DataFrame:
        replicated_df = blocked_df.selectExpr(
            "*",
            f"block AS _block_{alias}",
            f"explode(sequence(0, blocks - 1)) AS _block_{other_alias}",
        )
        return (
            replicated_df.drop("block", "blocks")
            .repartition(compute_parallelism(blocked_df.sparkSession), *join_keys)
            .alias(alias)
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .filter(condition)
    )

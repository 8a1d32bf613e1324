"""Joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tonemill.plans.limits import BROADCAST_BYTES
from tonemill.plans.scratch import materialize, ensure_materialized
from tonemill.plans.sizing import estimate_bytes, measure_size, compute_parallelism

# Size estimates are based on compressed files, so trust one only when it differs from the limit by this factor.
_SIZE_ESTIMATE_SAFETY_FACTOR = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of the materialized ``df`` is within the broadcast limit."""
    limit = BROADCAST_BYTES.of(df)
    return (
        estimate_bytes(df) <= limit * _SIZE_ESTIMATE_SAFETY_FACTOR
        and measure_size(df).bytes <= limit
    )


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` derives from files small enough for Spark to broadcast it automatically."""
    auto_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_bytes(df) <= min(
        auto_threshold, BROADCAST_BYTES.of(df) / _SIZE_ESTIMATE_SAFETY_FACTOR
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    A lookup table derived from tiny files is left to Spark's planner. Otherwise it is broadcast if its
    measured size fits the limit, and joined on salted keys if not. ``how`` is inner, left, semi or anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _is_auto_broadcast(lookup_df):
        return fact_df.join(lookup_df, keys, how)
    lookup_df = ensure_materialized(lookup_df)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), keys, how)
    return salted_join(ensure_materialized(fact_df), lookup_df, keys, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    rows: str | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key over several tasks, salting by a hash of the fact row.

    Keys are counted first, so ``fact_df`` is read twice unless ``rows`` names a column of ``lookup_df``
    with the counts. A key is hot if it exceeds half the average rows per task. It gets a proportional number
    of salts, and only the lookup rows of hot keys are replicated. There are fewer than twice as many hot keys
    as tasks, which bounds the broadcast. Fact rows with a null key never match and are spread over all tasks.
    """
    parallelism = compute_parallelism(fact_df.sparkSession)
    if rows:
        counts = lookup_df.select(*keys, col(rows).alias("_rows"))
        total = lookup_df.agg(F.sum(rows))
    else:
        counts = fact_df.groupBy(*keys).agg(count("*").alias("_rows"))
        total = fact_df.agg(count("*"))
    hot_keys = counts.select(
        *keys, ceil(2 * parallelism * col("_rows") / total.scalar()).alias("_salts")
    )
    hot_keys = broadcast(materialize(hot_keys.filter("_salts > 1").repartition(1)))

    n_salts = coalesce("_salts", lit(1))
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    row_hash = xxhash64(
        *(name for name, dtype in fact_df.dtypes if "map<" not in dtype)
    )
    salt = pmod(row_hash, when(has_null_key, parallelism).otherwise(n_salts))
    salted_df = fact_df.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")

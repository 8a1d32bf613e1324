"""Look up every element of an array column in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tonemill.plans.joins import salted_join
from tonemill.plans.limits import BROADCAST_BYTES
from tonemill.plans.projection import evaluate_once
from tonemill.plans.scratch import (
    materialize_and_count,
    materialize_for_application,
    materialize_with_row_ids,
)
from tonemill.plans.sizing import ROW_BYTES_SQL, measure_size

# Maximum size of a large table's hot-key entries. Their number is also capped, which bounds the total broadcast size.
_COMMON_ENTRY_BYTES = 200


class LookupTable:
    """A table with unique keys, such as a model's terms, that maps arrays of keys to arrays of values.

    A table within the broadcast limit is broadcast and probed locally, so texts are scored without
    a shuffle and without leaving the JVM. For a larger table, only the referenced keys are broadcast.
    If those also exceed the limit, the hot keys are broadcast and the rare ones use a shuffle join.

    If the lookup is reused, for example across streaming micro-batches, its packed hash table is materialized.
    """

    def __init__(self, lookup_df: DataFrame, key: str, value: Column):
        self._entries = lookup_df.select(col(key).alias("_key"), value.alias("_value"))
        self._size = measure_size(self._entries)
        self._packed = (
            _pack_hash_buckets(self._entries, self._size.rows)
            if self._size.bytes <= BROADCAST_BYTES.of(lookup_df)
            else None
        )
        self._uses = 0

    def attach(self, df: DataFrame, keys: Column, name: str) -> DataFrame:
        """Add the array column ``name`` with the value for each element of ``keys``, or null if not found."""
        self._uses += 1
        keyed_df = evaluate_once(df, "_keys", keys)
        if self._packed is None:
            return self._probe_and_join(keyed_df, name).drop("_keys")
        if self._uses == 2:
            self._packed = materialize_for_application(self._packed)
        return _probe_hash_buckets(keyed_df, self._packed, self._size.rows, name).drop(
            "_keys"
        )

    def _probe_and_join(self, df: DataFrame, name: str) -> DataFrame:
        rows = materialize_with_row_ids(df, "_row")
        distinct_keys = rows.selectExpr("explode(_keys) AS _key").distinct()
        size = measure_size(distinct_keys)
        if (
            size.bytes + size.rows * self._size.bytes / self._size.rows
            <= BROADCAST_BYTES.of(df)
        ):
            matched_entries = self._entries.join(
                broadcast(distinct_keys), "_key", "semi"
            ).repartition(1)
            return _probe_hash_buckets(
                rows, _pack_hash_buckets(matched_entries, size.rows), size.rows, name
            ).drop("_row")

        hot_entries, n_hot = self._common_entries(rows)
        probed_df = _probe_hash_buckets(
            rows, _pack_hash_buckets(hot_entries, n_hot), n_hot, "_common"
        )
        indexed_keys_sql = (
            "transform(_keys, (key, i) -> struct(i AS _position, key AS _key))"
        )
        misses_sql = f"filter({indexed_keys_sql}, (key, i) -> _common[i] IS NULL)"
        rare_df = (
            salted_join(
                probed_df.selectExpr("_row", f"inline({misses_sql})"),
                self._entries,
                ["_key"],
                "inner",
            )
            .groupBy("_row")
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(_position, _value))) AS _rare"
                )
            )
        )
        values = expr(
            "transform(_common, (entry, i) -> coalesce(entry._value, try_element_at(_rare, i)))"
        )
        return (
            probed_df.join(rare_df.hint("merge"), "_row", "left")
            .withColumn(name, values)
            .drop("_row", "_common", "_rare")
        )

    def _common_entries(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the entries for the most frequent keys in ``rows``, and the number of entries.

        Values are wrapped in a struct so that a hot key missing from the table still counts as resolved.
        """
        max_entries = BROADCAST_BYTES.of(rows) // _COMMON_ENTRY_BYTES
        total_count = rows.selectExpr("double(sum(array_size(_keys)))").scalar()
        key_counts = rows.selectExpr("explode(_keys) AS _key").groupBy("_key").count()
        hot_keys = (
            key_counts.filter(col("count") / total_count * max_entries >= 1)
            .select("_key")
            .dropna()
        )
        entries = hot_keys.join(self._entries, "_key", "left").selectExpr(
            "_key", "struct(_value) AS _value"
        )
        sized_entries = entries.selectExpr("*", f"{ROW_BYTES_SQL} AS bytes")
        return materialize_and_count(
            sized_entries.filter(f"bytes <= {_COMMON_ENTRY_BYTES}").drop("bytes")
        )


def _buckets(n_entries: int) -> int:
    return n_entries // 2 + 1


def _pack_hash_buckets(entries: DataFrame, n_entries: int) -> DataFrame:
    """Pack size-bounded ``entries`` into one array of small maps, bucketed by hash because Spark scans maps linearly."""
    n_buckets = _buckets(n_entries)
    return (
        entries.selectExpr(
            f"pmod(xxhash64(_key), {n_buckets}) AS id", "struct(_key, _value) AS entry"
        )
        .unionByName(
            entries.sparkSession.range(n_buckets, numPartitions=1),
            allowMissingColumns=True,
        )
        .coalesce(1)
        .groupBy("id")
        .agg(expr("collect_list(entry) AS entries"))
        .selectExpr(
            "transform(sort_array(collect_list(struct(id, entries))), b -> map_from_entries(b.entries))"
        )
        .toDF("packed")
    )


def _probe_hash_buckets(
    df: DataFrame, packed_df: DataFrame, n_entries: int, name: str
) -> DataFrame:
    """Look up ``_keys`` in the hash buckets of ``packed_df``, which are sent to tasks as a scalar subquery result."""
    n_buckets = _buckets(n_entries)
    # A lambda cannot contain a subquery directly, so reference a column that the optimizer then inlines.
    values = expr(
        f"transform(_keys, k -> try_element_at(_buckets[int(pmod(xxhash64(k), {n_buckets}))], k))"
    )
    probed_df = (
        df.withColumn("_buckets", packed_df.scalar())
        .withColumn(name, values)
        .drop("_buckets")
    )
    return evaluate_once(probed_df, name, col(name))

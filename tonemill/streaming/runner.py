"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tonemill.plans.scratch import scratch_folder, scratch_scope
from tonemill.plans.sizing import compute_parallelism
from tonemill.sources.folders import Folder
from tonemill.sources.tables import stream_parquet

DEFAULT_TRIGGER_INTERVAL = "3 seconds"
#: Pass as ``interval`` to process all available input and then stop.
TRIGGER_AVAILABLE_NOW = None

# Counts never expire, so keep state on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for keys unset in the session. A query retains the config it starts with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    output: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``on_batch``, resuming from ``output/checkpoint``.

    After a failure Spark replays the last batch with the same id, so ``on_batch`` must be idempotent.
    """
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            on_batch(batch, batch_id)

    trigger = (
        {"availableNow": True}
        if interval is TRIGGER_AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(run_batch)
    )
    with _apply_default_conf(
        spark,
        {
            **_ROCKSDB_STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(compute_parallelism(spark)),
        },
    ):
        return writer.start(checkpointLocation=f"{output}/checkpoint")


def replay_in_batches(df: DataFrame, deliveries: int) -> Iterator[DataFrame]:
    """Hash-partition ``df`` and move each partition to a landing folder, yielding the folder's stream after each move."""
    spark = df.sparkSession
    root = Folder(spark, scratch_folder(spark))
    staging = root / "waiting"
    landing = root / "landing"
    partitioned = df.withColumn(
        "delivery", pmod(xxhash64(*df.columns), lit(deliveries))
    )
    partitioned.write.parquet(staging.path, partitionBy="delivery")
    for name in staging.names():
        if name.startswith("delivery="):
            (staging / name).move_to(landing / name.replace("=", "-"))
            yield stream_parquet(spark, landing.path, df.schema.toDDL())

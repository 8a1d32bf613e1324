"""SparkSession setup for the CLI.

The library works with any session; none of these settings affect query results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each micro-batch and loop iteration reuses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines the master URL."""
    builder = SparkSession.builder.appName("tonemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

"""DataFrame helpers shared by corpus operators: joining results back to documents, and sampling labels."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tonemill.plans.joins import fits_broadcast
from tonemill.plans.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    ensure_materialized,
)
from tonemill.plans.sizing import spread
from tonemill.sources.tables import write_table


def doc_key() -> Column:
    """Return a composite key of id and text hash, which identifies a document even if ids are null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), F.hash("text").alias("text_hash")
    ).alias("doc")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_results(
    docs: DataFrame, compute_results: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``compute_results`` and delete the much larger intermediate tables it created."""
    folder = scratch_folder(docs.sparkSession)
    with scratch_scope():
        return write_table(compute_results(), f"{folder}/findings")


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add ``build_columns(result)`` to ``docs``, where ``result`` is the matching row of ``results`` or null.

    ``results`` must have at most one row per ``doc_key``. If small, it is broadcast to avoid shuffling the text.
    """
    result_col = temp_column_name()
    packed = ensure_materialized(results).select(struct("*").alias(result_col))
    joined = docs.join(
        broadcast(packed) if fits_broadcast(packed) else packed,
        col(result_col).doc == doc_key(),
        "left",
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(result_col)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 ``label`` per ``doc_id``, dropping nulls and other values. Conflicts resolve to 1."""
    valid = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .dropna()
        .filter("label IN (0, 1)")
    )
    return valid.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the ``max_rows`` labelled documents with the lowest id hashes."""
    matched_labels = clean_labels(labels).join(docs.select("doc_id"), "doc_id", "semi")
    return matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def attach_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one text to each id of a bounded ``sample`` and materialize it. An id with several texts gets the minimum."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return spread(
        materialize(joined.groupBy(*sample.columns).agg(F.min("text").alias("text")))
    )

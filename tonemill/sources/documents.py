"""Read and write directory trees of text files, one document per file.

Spark's built-in readers list all files in a single process and skip empty files, which would change the
corpus size. This module lists folders and reads files on the executors, using Arrow file systems.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tonemill.plans.scratch import materialize_and_count
from tonemill.plans.sizing import compute_parallelism
from tonemill.sources.folders import Folder

_FILES_PER_BATCH = 256
_ENTRIES_PER_BATCH = 10_000


def write_documents(documents_df: DataFrame, path: str) -> None:
    """Write each row's ``text`` to the UTF-8 file ``path/folder/name``. Task retries are idempotent."""
    uri = Folder(documents_df.sparkSession, path).arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["folder"].unique().to_pylist():
                file_system.create_dir(f"{root}/{folder}")
            for folder, name, text in zip(*batch.columns):
                with file_system.open_output_stream(
                    f"{root}/{folder}/{name}", compression=None
                ) as file:
                    file.write(text.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = documents_df.filter("text IS NOT NULL").selectExpr(
        "string(folder) AS folder", "string(name) AS name", "text"
    )
    files_df.mapInArrow(write_files, "files bigint").write.save(
        format="noop", mode="append"
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the relative ``path`` of every non-hidden file under ``uri``, scanning each directory level in parallel."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            all_entries = file_system.get_file_info(
                fs.FileSelector(posixpath.join(root, folder))
            )
            visible_entries = [
                entry for entry in all_entries if entry.base_name[0] not in "._"
            ]
            for start in range(0, len(visible_entries), _ENTRIES_PER_BATCH):
                entries = visible_entries[start : start + _ENTRIES_PER_BATCH]
                paths = [posixpath.join(folder, entry.base_name) for entry in entries]
                yield pa.record_batch(
                    {"path": paths, "is_file": [entry.is_file for entry in entries]}
                )

    file_dfs = []
    folders_df = spark.sql("SELECT '' AS path")
    n_folders = 1
    while n_folders:
        repartitioned_df = folders_df.repartition(
            min(n_folders, compute_parallelism(spark)), "path"
        )
        entries_df = repartitioned_df.mapInArrow(
            list_folders, "path string, is_file boolean"
        )
        entries_df, n_folders = materialize_and_count(entries_df, "NOT is_file")
        file_dfs.append(entries_df.filter("is_file").select("path"))
        folders_df = entries_df.filter("NOT is_file")
    return reduce(DataFrame.union, file_dfs)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row of ``folder`` (relative to ``path``), ``name`` and ``text``.

    ``text`` is the empty string for empty files and null for invalid UTF-8. As elsewhere in Spark,
    names that start with a dot or an underscore are skipped.
    """
    uri = Folder(spark, path).arrow_uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)

        def read_file(file_path: str) -> dict:
            folder, name = posixpath.split(file_path)
            with file_system.open_input_file(posixpath.join(root, file_path)) as file:
                return {"folder": folder, "name": name, "content": file.read()}

        for batch in batches:
            paths = batch["path"].to_pylist()
            for start in range(0, len(paths), _FILES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    list(map(read_file, paths[start : start + _FILES_PER_BATCH]))
                )

    files_df = list_files(spark, uri).repartition(compute_parallelism(spark), "path")
    contents_df = files_df.mapInArrow(
        read_files, "folder string, name string, content binary"
    )
    return contents_df.selectExpr(
        "folder", "name", "try_validate_utf8(string(content)) AS text"
    )

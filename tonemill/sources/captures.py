"""Reader for feed capture files that preserves each line's file name and line number.

Spark's text reader cannot number lines when it splits a file. This reader makes one fast pass per file
to count newlines and split the file into sections, which tasks can then read independently.
"""

from __future__ import annotations

import codecs
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tonemill.plans.sizing import compute_parallelism
from tonemill.sources.folders import Folder
from tonemill.sources.tables import max_batch_bytes

_COMPRESSED_SUFFIXES = (".bz2", ".gz", ".zst")
_SECTION_SCHEMA = (
    "uri string, modified bigint, start bigint, length bigint, first_line bigint"
)
_LINE_SCHEMA = "file_name string, line_number bigint, modified bigint, line binary"


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@"))


def _read_blocks(uri: str, block_bytes: int) -> Iterator[bytes]:
    """Yield a file's content in line-aligned blocks, inferring compression from the file extension."""
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_stream(path) as file:
        remainder = b""
        while chunk := file.read(block_bytes):
            complete_lines, newline, remainder = (remainder + chunk).rpartition(b"\n")
            if newline:
                yield complete_lines + newline
        if remainder:
            yield remainder


def _split_into_sections(file_info: dict, section_bytes: int) -> Iterator[dict]:
    """Split a file into line-aligned sections. Compressed files are not splittable and yield one of length -1."""
    if file_info["uri"].endswith(_COMPRESSED_SUFFIXES):
        yield {**file_info, "start": 0, "length": -1, "first_line": 1}
        return
    start, first_line = 0, 1
    for block in _read_blocks(file_info["uri"], section_bytes):
        yield {
            **file_info,
            "start": start,
            "length": len(block),
            "first_line": first_line,
        }
        start = start + len(block)
        first_line = first_line + block.count(b"\n")


def _read_section_lines(
    section: dict, root: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_uri(section["uri"])
    file_name = (
        path.removeprefix(f"{root}/")
        if path.startswith(f"{root}/")
        else posixpath.basename(path)
    )
    if section["length"] < 0:
        blocks = _read_blocks(section["uri"], block_bytes)
    else:
        with file_system.open_input_file(path) as file:
            blocks = [file.read_at(section["length"], section["start"])]
    line_number = section["first_line"]
    for block in blocks:
        block = block.removeprefix(codecs.BOM_UTF8) if line_number == 1 else block
        lines = block.replace(b"\r\n", b"\n").removesuffix(b"\n").split(b"\n")
        columns = {
            "file_name": pa.repeat(file_name, len(lines)),
            "line_number": np.arange(line_number, line_number + len(lines)),
            "modified": pa.repeat(section["modified"], len(lines)),
            "line": lines,
        }
        yield pa.record_batch(columns)
        line_number += len(lines)


def read_captures(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    section_bytes: int = 8 << 20,
) -> DataFrame:
    """Read all lines under ``path`` as ``file_name``, 1-based ``line_number``, ``received_at`` and ``raw_line``.

    ``file_name`` is relative to ``path``, so with ``line_number`` it forms a stable key even if the folder
    moves. ``received_at`` is the file's modification time. Only LF and CRLF are treated as line endings.
    """
    root_uri = Folder(spark, path).arrow_uri()

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in (row for batch in batches for row in batch.to_pylist()):
            if sections := list(_split_into_sections(file_info, section_bytes)):
                yield pa.RecordBatch.from_pylist(sections)

    def read_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = _resolve_uri(root_uri)[1]
        for section in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_section_lines(section, root, section_bytes)

    reader = (
        spark.readStream.option("maxBytesPerTrigger", max_batch_bytes(spark))
        if streaming
        else spark.read
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.load(path, "binaryFile", schema, recursiveFileLookup=True)
    metadata_df = files_df.selectExpr(
        "_metadata.file_path AS uri", "unix_micros(modificationTime) AS modified"
    )
    lines_df = (
        metadata_df.mapInArrow(split_files, _SECTION_SCHEMA)
        .repartition(compute_parallelism(spark), "uri", "start")
        .mapInArrow(read_sections, _LINE_SCHEMA)
    )
    return lines_df.selectExpr(
        "file_name",
        "line_number",
        "timestamp_micros(modified) AS received_at",
        "string(line) AS raw_line",
    )

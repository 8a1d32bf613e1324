"""Distributed reader and writer for WARC 1.1 archives, with revisit records for duplicate payloads.

An archive is a directory of ``.warc.gz`` files with one gzip member per record, plus a Parquet ``manifest``
that lists them. Each task attempt writes uniquely named files and Spark commits the manifest, so
files left by failed or duplicate attempts are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    expr,
    lit,
    nullif,
    octet_length,
    sha1,
    struct,
    timestamp_seconds,
    try_to_timestamp,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.functions.clock import utc_timestamp_ntz
from tonemill.llm.texts import map_text_batches
from tonemill.plans.joins import lookup_join
from tonemill.plans.sizing import compute_parallelism
from tonemill.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:\s*(\d+)", re.IGNORECASE)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BUFFER_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20
_MANIFEST_SCHEMA = "name string, records bigint, bytes bigint"
_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, refers_to_record string, "
    "page_id bigint, url string, captured_at string, payload_digest string, payload_bytes bigint, payload binary"
)


def _build_gzipped_record(fields: dict, block: bytes, compression_level: int) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join([header, block, b"\r\n\r\n"]), compression_level, _GZIP_WBITS
    )


def _target_uri(capture: dict) -> str:
    return quote(capture["url"] or "about:blank", safe=string.punctuation)


def _record_id(capture: dict, digest: bytes) -> str:
    record_key = (
        f"{capture['page_id']} {capture['date']} {digest.hex()} {capture['url']}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _build_page_record(row: dict, compression_level: int) -> bytes:
    capture = row["capture"]
    original = row["original"]
    digest = row["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = original["date"]
    return _build_gzipped_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(row["payload"])
        + (b"" if original else row["payload"]),
        compression_level,
    )


def _write_file(
    uri: str,
    first_row: dict,
    remaining_rows: Iterator[dict],
    file_bytes: int,
    compression_level: int,
) -> dict:
    """Write rows to a new WARC file until it reaches ``file_bytes``, and return its manifest entry."""
    file_id = uuid.uuid4()
    file_name, n_records = f"{file_id.hex}.warc.gz", 0
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": first_row["capture"]["date"],
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    file_system, folder = fs.FileSystem.from_uri(uri)
    with file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
    ) as file:
        bytes_written = file.write(
            _build_gzipped_record(
                warcinfo_fields,
                b"software: tonemill\r\nformat: WARC File Format 1.1\r\n",
                compression_level,
            )
        )
        for row in chain([first_row], remaining_rows):
            bytes_written, n_records = (
                bytes_written + file.write(_build_page_record(row, compression_level)),
                n_records + 1,
            )
            if bytes_written >= file_bytes:
                break
    return {"name": file_name, "records": n_records, "bytes": bytes_written}


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``, optionally ``captured_at``) to a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    the response record and the others become revisit records. Ties are broken by latest timestamp, then
    largest URL. Exact duplicate rows produce duplicate records.

    A null ``html`` is written as an empty payload, a null ``url`` as ``about:blank`` and a missing timestamp
    as the Unix epoch. A null ``page_id`` sorts lowest. Spaces, control characters and non-ASCII characters in
    URLs are percent-encoded. Other columns are ignored. ``compression_level`` is the gzip level.
    """
    folder = Folder(pages.sparkSession, path)
    folder.make()
    uri = folder.arrow_uri()

    captured_at = (
        col("captured_at")
        if dict(pages.dtypes).get("captured_at") == "timestamp"
        else lit(None)
    )
    warc_date = date_format(
        utc_timestamp_ntz(coalesce(captured_at, timestamp_seconds(lit(0)))),
        "yyyy-MM-dd'T'HH:mm:ss'Z'",
    )
    capture = struct(
        expr("bigint(page_id) AS page_id"),
        warc_date.alias("date"),
        expr("make_valid_utf8(url) AS url"),
    )
    rows = pages.select(
        capture.alias("capture"), expr("coalesce(binary(html), X'') AS payload")
    )
    rows = rows.withColumn("digest", unhex(sha1("payload")))
    originals = (
        rows.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    rows = lookup_join(rows, originals.drop("n"), "digest", "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in row_iter:
            yield pa.RecordBatch.from_pylist(
                [_write_file(uri, first_row, row_iter, file_bytes, compression_level)]
            )

    manifest = map_text_batches(
        rows.withColumn("original", nullif("original", "capture")),
        write_partition,
        _MANIFEST_SCHEMA,
        "payload",
    )
    manifest.write.parquet((folder / "manifest").path)


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI of each ``file`` in an archive written by ``write_archive``."""
    folder = Folder(spark, path)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((folder / "manifest").path)
    return manifest.select(concat(lit(f"{folder.arrow_uri()}/"), "name").alias("file"))


def _parse_record(stream: BinaryIO) -> tuple[dict, bytes] | None:
    """Return the next record's header fields (names lowercased) and content block, or None at end of stream."""
    if not (version := stream.readline()):
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a record, found {version[:20]!r}")
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    block = stream.read(int(fields["content-length"]))
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError("a record does not end where its length says")
    return fields, block


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    pending = b""
    while pending := pending or file.read(_READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (compressed := pending or file.read(_READ_BUFFER_BYTES)):
                raise ValueError("the file ends within a record")
            chunks.append(decompressor.decompress(compressed))
            pending = decompressor.unused_data
            length += len(compressed) - len(pending)
        yield length, b"".join(chunks)


def _iter_records_with_offsets(
    file: BinaryIO,
) -> Iterator[tuple[int, int, dict, bytes]]:
    """Yield ``(offset, length, fields, block)`` for each record, starting at the current file position."""
    offset = file.tell()
    if file.peek(1)[:1] == b"\x1f":
        for length, content in _iter_gzip_members(file):
            member = io.BytesIO(content)
            while record := _parse_record(member):
                yield offset, length, *record
            offset += length
    else:
        while record := _parse_record(file):
            yield offset, file.tell() - offset, *record
            offset = file.tell()


def _extract_record_metadata(fields: dict, block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if fields.get("warc-type") == "revisit":
        payload, payload_bytes = None, (
            int(length_match[1])
            if (length_match := _CONTENT_LENGTH_PATTERN.search(http_header))
            else None
        )
    else:
        payload_hash = hashlib.sha1(payload)
        declared_digest = digest
        digest = base64.b32encode(payload_hash.digest()).decode()
        payload_bytes = len(payload)
        if algorithm == "SHA1" and declared_digest not in (
            digest,
            payload_hash.hexdigest().upper(),
        ):
            raise ValueError("a payload does not match its digest")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _read_file(uri: str, record_offset: int | None) -> Iterator[dict]:
    file_system, path = fs.FileSystem.from_uri(uri)
    with io.BufferedReader(
        file_system.open_input_file(path),
        _BATCH_BYTES if record_offset is None else _READ_BUFFER_BYTES,
    ) as file:
        position = file.seek(record_offset or 0)
        try:
            for offset, length, fields, block in _iter_records_with_offsets(file):
                yield {
                    "file": uri,
                    "offset": offset,
                    "length": length,
                    **_extract_record_metadata(fields, block),
                }
                if record_offset is not None:
                    return
                position = offset + length
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{uri} is damaged at byte {position}: {error}") from error


def _read_locations(locations: DataFrame, payloads: bool) -> DataFrame:
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(_RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for location in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_file(location["file"], location["offset"]):
                records.append(record)
                buffered_bytes += record["length"] + len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    repartitioned = locations.where("file IS NOT NULL").repartition(
        compute_parallelism(locations.sparkSession)
    )
    return repartitioned.mapInArrow(read_partition, schema).withColumn(
        "captured_at", try_to_timestamp("captured_at")
    )


def read_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Stream all records from each ``file``, with their ``offset`` and ``length``.

    Files may be gzipped per record or uncompressed. ``payload_digest`` is the base32 SHA-1 of the full
    payload and ``payload_bytes`` is its size. This also holds for revisit records, whose ``payload`` is null.
    A truncated record or a digest mismatch fails the job with the file URI and byte offset.
    """
    return _read_locations(files.selectExpr("file", "bigint(NULL) AS offset"), payloads)


def fetch_records(locations: DataFrame) -> DataFrame:
    """Read the single record at each ``file`` and ``offset``, typically taken from an index."""
    return _read_locations(locations.select("file", "offset").dropna(), payloads=True)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``, the ``page_id`` of the response that a revisit references, if present in ``records``."""
    referenced_ids = (
        records.selectExpr("refers_to_record AS record_id").dropna().distinct()
    )
    responses = lookup_join(
        records.select("record_id", "page_id"), referenced_ids, "record_id", "semi"
    )
    responses = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to")
    )
    return lookup_join(records.drop("refers_to"), responses, "refers_to_record", "left")

"""Tests that the archive holds each post exactly once across replays, upserts and compaction."""

import shutil
from datetime import timedelta

import pyarrow as pa
import pytest

from tests.helpers import NOON, assert_rows
from tonemill.cli import main
from tonemill.jobs.feed import compact_closed_partitions
from tonemill.sources.appends import staged_partitions
from tonemill.sources.archive import (
    FORMATS,
    RECORD_SCHEMA,
    Archive,
    _ArchiveStreamReader,
)
from tonemill.sources.folders import Folder
from tonemill.streaming.runner import TRIGGER_AVAILABLE_NOW, start

TEXTS = ["", " two\nlines\t", "é😀"]


def rows(ids, sentiment="Neutral"):
    """Build post rows distributed round-robin across three ingest dates."""
    timestamps = {
        i: NOON.replace(tzinfo=None) + timedelta(days=i % 3, microseconds=i)
        for i in ids
    }
    return [
        (i, None, TEXTS[i // 3 % 3], sentiment, "spark", time, time.date())
        for i, time in timestamps.items()
    ]


def records(spark, *args):
    return spark.createDataFrame(
        rows(*args), f"{RECORD_SCHEMA}, ingest_date date"
    ).coalesce(2)


def read_streamed_rows(archive, output_dir):
    streamed = []
    start(
        archive.follow(),
        output_dir,
        lambda batch, _: streamed.extend(batch.collect()),
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    return sorted((row.line_id, row.ingested_at) for row in streamed)


@pytest.mark.parametrize("file_format", FORMATS)
def test_closed_partitions_compact_to_one_file_without_redelivery(
    spark, tmp_path, file_format
):
    path = tmp_path / "archive"
    consumer_dir = f"{tmp_path}/consumer"
    archive = Archive(spark, str(path), file_format)
    archive.append(records(spark, range(6)), 0)
    streamed = read_streamed_rows(archive, consumer_dir)
    archive.append(records(spark, range(6, 12)), 1)
    archive.upsert(records(spark, [0, 1, 2, 99], "Negative"))
    archive.upsert(records(spark, [0], "Positive"))
    compact_closed_partitions(archive)

    assert_rows(archive.append(records(spark, range(6, 12)), 1), rows(range(6, 12)))
    archive.append(records(spark, [12]), 2)
    expected = rows(range(3, 13)) + rows([0], "Positive") + rows([1, 2, 99], "Negative")
    assert_rows(archive.read(), expected)
    for _ in range(2):
        report_df, superseded_dirs = compact_closed_partitions(
            Archive(spark, str(path), file_format)
        )
        assert_rows(
            report_df.selectExpr("day(ingest_date)", "is_closed", "n_files"),
            [(5, 1, 1), (6, 1, 1), (7, 0, 3)],
        )
        assert superseded_dirs == []
    assert_rows(archive.read(), expected)
    partition_df = (
        spark.read.format(file_format)
        .load(f"{path}/ingest_date=2024-03-05")
        .select("line_id", "sentiment")
    )
    assert_rows(partition_df, [(row[0], row[3]) for row in expected if row[0] % 3 == 0])
    assert streamed + read_streamed_rows(archive, consumer_dir) == [
        (row[0], row[5]) for row in rows(range(13))
    ]


@pytest.mark.parametrize("step", ["publish", "discard"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step
):
    archive = Archive(spark, str(tmp_path))
    archive.append(records(spark, range(6)), 0)
    archive.upsert(records(spark, [0, 1], "Positive"))
    expected = rows(range(2, 6)) + rows([0, 1], "Positive")
    original_method = getattr(Folder, step)
    calls = []

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("interrupted")
        original_method(*args)

    monkeypatch.setattr(Folder, step, fail_on_second_call)
    with pytest.raises(OSError, match="interrupted"):
        compact_closed_partitions(archive)
    assert_rows(archive.read(), expected)
    assert [row.n_files for row in compact_closed_partitions(archive)[0].collect()] == [
        1,
        1,
        1,
    ]
    assert_rows(archive.read(), expected)


def test_compaction_by_size_scans_sorts_and_shuffles_once(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_stage(df, *args):
        df.explain()
        return staged_partitions(df, *args)

    archive = Archive(spark, str(tmp_path))
    archive.append(records(spark, range(6)), 0)
    archive.upsert(records(spark, [0, 1], "Positive"))
    monkeypatch.setattr("tonemill.sources.archive.staged_partitions", explain_and_stage)
    archive.compact(archive.dates(), bytes_per_file=1 << 20)
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("FileScan", "Sort [", "Exchange")
    ] == [2, 1, 1]
    assert [row.n_files for row in archive.file_counts().collect()] == [1, 1, 1]


@pytest.mark.parametrize("size", [{"rows_per_file": 200}, {"bytes_per_file": 4_000}])
def test_large_partition_with_nulls_and_duplicates_is_compacted_in_parallel(
    spark, tmp_path, set_limit, size
):
    def with_nulls(df):
        return df.selectExpr(
            "nullif(line_id, 0) AS line_id",
            "nullif(text, '') AS text",
            "* EXCEPT (line_id, text)",
        )

    archive = Archive(spark, str(tmp_path))
    ids = range(0, 9_000, 3)
    archive.append(with_nulls(records(spark, ids)), 0)
    archive.append(with_nulls(records(spark, [0, 3, 3, 6])), 1)
    archive.upsert(with_nulls(records(spark, [0, 6, 9, 9_000], None)))
    set_limit("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive.compact(archive.dates(), **size)

    updated_rows = [
        (None, None, None, 1),
        (3, TEXTS[1], "Neutral", 1),
        (6, TEXTS[2], None, 1),
        (9, None, None, 0),
    ]
    unchanged_rows = [(row[0], row[2] or None, "Neutral", 0) for row in rows(ids[4:])]
    partition_df = spark.read.parquet(f"{tmp_path}/ingest_date=2024-03-05").select(
        "line_id", "text", "sentiment", "batch_id"
    )
    assert_rows(
        partition_df, [*updated_rows, *unchanged_rows, (9_000, None, None, None)]
    )
    assert len(partition_df.inputFiles()) > 3


def test_superseded_directories_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, capsys
):
    Archive(spark, f"{tmp_path}/first").append(records(spark, range(2)), 0)
    shutil.copytree(tmp_path / "first", tmp_path / "inherited")
    main(f"compact --input {tmp_path}/inherited --first-open 2024-03-06".split())
    superseded = tmp_path / "inherited" / "ingest_date=2024-03-05" / "batch=0"
    assert (
        f"superseded: {superseded}\n" in capsys.readouterr().out and superseded.exists()
    )
    assert_rows(Archive(spark, f"{tmp_path}/inherited").read(), rows(range(2)))


def test_stream_reader_uses_bounded_memory_for_large_file(spark, tmp_path):
    # Use hash digests as synthetic text so that the file does not compress.
    posts = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS line_id", "sha2(string(id), 512) AS text"
    )
    posts.selectExpr("*", "0L AS batch_id").write.parquet(
        f"{tmp_path}/ingest_date=2024-03-05/batch=0"
    )
    reader = _ArchiveStreamReader(
        tmp_path.as_uri(),
        "parquet",
        pa.schema({"line_id": pa.int64(), "text": pa.string()}),
    )
    (partition,) = reader.partitions({"batch": -1}, {"batch": 0})
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    line_ids = []
    for batch in reader.read(partition):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        line_ids += batch["line_id"].to_pylist()
    assert line_ids == list(range(300_000))
    assert max(allocated_bytes) < 8 << 20

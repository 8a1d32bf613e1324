import csv
import io
import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import NOON, assert_rows, table
from tonemill.jobs.feed import upsert_rescored_records
from tonemill.plans.limits import WHOLE_FILE_BYTES
from tonemill.plans.scratch import materialize
from tonemill.sources import csv_files
from tonemill.sources.archive import Archive, to_archive_records
from tonemill.sources.documents import list_files, read_documents, write_documents
from tonemill.sources.folders import Folder
from tonemill.sources.tables import write_table
from tonemill.sources.versioned import CountTable, MinimumTable, VersionedTable


def parse_with_stdlib_csv(files):
    return [
        (file_id, *record[:4])
        for file_id, content in files
        for record in csv.reader(io.StringIO(content, newline=None))
        if len(record) >= 4 and record[2]
    ]


def select_valid_records(records):
    return records.filter("reason IS NULL").select(
        "file_id", *csv_files.LABELED_SCHEMA.names
    )


def test_csv_records_match_stdlib_parser(spark):
    # Synthetic input: random strings of CSV punctuation, and one very long quoted field.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('ab ,,,,""\n\r\\é', k=rng.randrange(60)))
        for _ in range(3_000)
    ]
    texts.append('1,"' + 'a""\n' * 30_000 + '",neutral,t')
    records = csv_files.csv_records(table(spark, "corpus_files", enumerate(texts)))
    assert_rows(select_valid_records(records), parse_with_stdlib_csv(enumerate(texts)))


def test_large_csv_file_is_split_across_tasks(spark, tmp_path, set_limit):
    # Synthetic input: random CSV punctuation around a quoted field that spans several splits.
    set_limit("spark.sql.files.maxPartitionBytes", 2_000)
    set_limit(WHOLE_FILE_BYTES, 100)
    noise = "".join(random.Random(1).choices('ab ,,,,""\n\ré', k=15_000))
    contents = {
        "large": '1,"' + "line\n" * 1_500 + '",neutral,t\r\n' + noise,
        "again": noise,
        "small": "2,x,neutral,t",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    chunks = csv_files.read_csv_files(spark, str(tmp_path))
    assert chunks.filter("length(csv_text) > 8000").isEmpty()
    records = csv_files.csv_records(
        chunks.selectExpr("substring_index(file_id, '/', -1) AS file_id", "csv_text")
    )
    assert_rows(select_valid_records(records), parse_with_stdlib_csv(contents.items()))


@pytest.mark.parametrize("limit", [1, 1_000])
def test_strips_byte_order_mark_at_any_file_size(spark, tmp_path, set_limit, limit):
    set_limit(WHOLE_FILE_BYTES, limit)
    (tmp_path / "marked.csv").write_text(
        '"1",\ufeffa,neutral,t\n', encoding="utf-8-sig"
    )
    records = csv_files.csv_records(csv_files.read_csv_files(spark, str(tmp_path)))
    assert_rows(
        select_valid_records(records).drop("file_id"),
        [("1", "\ufeffa", "neutral", "t")],
    )


def test_invalid_csv_records_are_quarantined_with_file_id(spark, tmp_path):
    files = table(
        spark, "corpus_files", [(7, "1,ok,neutral,\n\n2,short\n3,text,,topic")]
    )
    assert_rows(
        csv_files.read_labeled_csv(files, f"{tmp_path}/records"),
        [(7, "1", "ok", "neutral", "")],
    )
    quarantined = spark.read.parquet(f"{tmp_path}/records/status=quarantined").select(
        "file_id", "reason", "record"
    )
    assert_rows(
        quarantined, [(7, "short", "2,short"), (7, "unlabeled", "3,text,,topic")]
    )


def test_scored_csv_appends_and_preserves_values(spark, tmp_path):
    rows = [
        ("Positive", ""),
        ("Negative", 'a, "b" \\'),
        ("Neutral", "\x00 x \x01"),
        ("Neutral", "null"),
    ]
    for _ in range(2):
        csv_files.write_scored_csv(
            spark.createDataFrame(rows, csv_files.SCORED_SCHEMA), str(tmp_path)
        )
    assert_rows(csv_files.read_scored_csv(spark, str(tmp_path)), rows * 2)


def test_documents_round_trip_through_files(spark, tmp_path):
    root_dir = tmp_path / "my mail"
    rows = [
        ("a", "1", ""),
        ("a", "2.gz", "﻿ x\r\n😀\n"),
        ("b/deep", "1", "same"),
        ("", "top", "same"),
    ]
    write_documents(
        spark.createDataFrame(
            [*rows, ("a", "unreadable", None)], ["folder", "name", "text"]
        ),
        str(root_dir),
    )
    (root_dir / "_SUCCESS").touch()
    (root_dir / "a" / ".hidden").mkdir()
    (root_dir / "a" / ".hidden" / "index").touch()
    (root_dir / "a" / "binary").write_bytes(b"\xff\xfe")
    assert_rows(read_documents(spark, str(root_dir)), [*rows, ("a", "binary", None)])


def test_file_listing_is_parallel_under_single_top_level_directory(spark, tmp_path):
    for i in range(40):
        (tmp_path / "top" / str(i)).mkdir(parents=True)
        (tmp_path / "top" / str(i) / "mail").touch()
    listing = list_files(spark, tmp_path.as_uri())
    assert_rows(listing, [(f"top/{i}/mail",) for i in range(40)])
    assert len(listing.inputFiles()) > 6


def counts(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, n bigint")


def test_upsert_overwrites_existing_version(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "key string, n bigint", keys=["key"]
    )
    versioned_table.upsert(counts(spark), 0)
    assert versioned_table.versions() == [] and versioned_table.read().isEmpty()
    versioned_table.upsert(counts(spark, a=1, b=1), 1)
    versioned_table.upsert(counts(spark, b=9, c=9), 2)
    versioned_table.upsert(counts(spark, b=2), 2)
    assert_rows(versioned_table.read(), [("a", 1, 1), ("b", 2, 2)])
    assert_rows(versioned_table.read(before=2), [("a", 1, 1), ("b", 1, 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "key string, n bigint")
    versioned_table.replace(counts(spark, a=1), 0)
    with pytest.raises(Exception, match="lost"):
        versioned_table.replace(
            spark.range(8).selectExpr(
                "if(id < 7, 'x', raise_error('lost')) AS key", "id AS n"
            ),
            1,
        )
    assert_rows(versioned_table.read(), [("a", 1, 0)])


def test_counts_are_added_exactly_once_across_replays_and_compaction(spark, tmp_path):
    CountTable(spark, f"{tmp_path}/first", "key string, n bigint", keys=["key"]).upsert(
        counts(spark, a=100), 0
    )
    shutil.copytree(tmp_path / "first", tmp_path, dirs_exist_ok=True)
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    count_table = CountTable(
        spark, str(tmp_path), "key string, n bigint", keys=["key"], fan_in=2
    )
    for version in [1, 2, 2, 3, 3, 4, 5, 6, 7, 7, 8, 8]:
        count_table.upsert(counts(spark, a=1, b=version), version)
        assert_rows(
            count_table.read().drop("version"),
            [("a", 100 + version), ("b", sum(range(version + 1)))],
        )
    assert_rows(count_table.read(before=7).drop("version"), [("a", 106), ("b", 21)])
    assert count_table.versions() == [0, 3, 5, 6, 7, 8] and previous_run_dir.exists()


def test_lookup_keys_are_not_rematerialized_when_table_is_smaller(
    spark, tmp_path, set_limit
):
    set_limit("spark.sql.autoBroadcastJoinThreshold", 50_000)
    min_table = MinimumTable(
        spark, str(tmp_path), "key bigint, value bigint", keys=["key"]
    )
    for version in range(2):
        rows = spark.range(1_000, numPartitions=1).selectExpr(
            "nullif(id, 0) AS key", f"id - {version} AS value"
        )
        min_table.upsert(rows, version)
    few_keys, many_keys = (
        materialize(spark.range(0, n, 2, 1).selectExpr("nullif(id, 0) AS key"))
        for n in (6, 200_000)
    )
    assert_rows(min_table.read_keys(few_keys.distinct()), [(2, 1, 1), (4, 3, 1)])
    actual = min_table.read_keys(many_keys.distinct())
    assert_rows(actual, [(key, key - 1, 1) for key in range(2, 1_000, 2)])
    assert set(many_keys.inputFiles()) <= set(actual.inputFiles())


def test_old_versions_expire_when_table_is_reopened_for_each_write(spark, tmp_path):
    for version in range(6):
        versioned_table = VersionedTable(
            spark, str(tmp_path), "key string, n bigint", fan_in=2
        )
        versioned_table.replace(counts(spark, a=version), version)
    assert versioned_table.versions() == [3, 4, 5]


def scored_posts(spark, sentiments):
    rows = [
        (i, i, "text", sentiment, "spark", NOON + timedelta(days=i))
        for i, sentiment in sentiments.items()
    ]
    return spark.createDataFrame(
        rows, ["line_id", "post_id", "full_text", "sentiment", "keyword", "received_at"]
    )


def test_replayed_batch_restores_missing_partition_without_duplicates(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    records = to_archive_records(scored_posts(spark, {0: "Positive", 1: "Negative"}))
    archive.append(records, 0)
    shutil.rmtree(tmp_path / "ingest_date=2024-03-06")
    assert_rows(archive.append(records, 0), records.collect())
    assert_rows(archive.read(), records.collect())


def test_rescoring_is_idempotent(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.append(
        to_archive_records(scored_posts(spark, {0: "Neutral", 1: "Neutral"})), 0
    )
    updates = to_archive_records(scored_posts(spark, {1: "Positive", 2: "Negative"}))
    expected_report = [
        (0, "Neutral", "Neutral", "kept"),
        (1, "Positive", "Neutral", "updated"),
        (2, "Negative", None, "inserted"),
    ]
    assert_rows(upsert_rescored_records(archive, updates), expected_report)
    upsert_rescored_records(archive, updates)
    assert_rows(
        archive.read().select("line_id", "sentiment"),
        [row[:2] for row in expected_report],
    )


def test_existing_folders_are_never_removed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.make()
    with pytest.raises(PermissionError):
        folder.discard()
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))

import base64
import gzip
import hashlib
import random
import shutil
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows
from tests.llm.corpora import edge_case_rows, with_conflicting_columns
from tonemill.llm import queries, warc
from tonemill.llm.capture_index import build_capture_index, merge_runs, url_key
from tonemill.llm.inputs import SCHEMAS
from tonemill.plans.limits import TASK_ROWS

# A synthetic page whose content itself looks like a WARC record.
NESTED_WARC_RECORD = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(2)


def read_archive_records(spark, path):
    return warc.read_records(warc.list_archive_files(spark, str(path))).filter(
        "record_type != 'warcinfo'"
    )


def expected_rows(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    last_id_by_payload = dict(
        (payload, page_id)
        for page_id, payload in sorted(payloads, key=lambda row: row[0] or 0)
    )
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]


def test_query_reports_each_page_after_round_trip(spark, tmp_path, either_plan):
    rows = [
        (page_id, f"http://example.org/{page_id} é\r\nWARC-Type: x", html)
        for page_id, html in edge_case_rows()
    ]
    rows += [(page_id, None, NESTED_WARC_RECORD) for page_id in range(100, 130)]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result = queries.archived_pages(spark, str(tmp_path))
    assert [
        dtype for _, dtype in result.dtypes[:5]
    ] == "bigint bigint string string bigint".split()
    assert_rows(
        result[
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ],
        expected_rows(rows),
    )


def test_empty_input_returns_empty_index(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_payloads_round_trip_by_scan_and_by_offset(spark, tmp_path):
    rows = [
        (page_id, "http://example.org/", html)
        for page_id, html in [
            *edge_case_rows(),
            (50, NESTED_WARC_RECORD),
            (51, NESTED_WARC_RECORD),
        ]
    ]
    warc.write_archive(
        with_conflicting_columns(pages(spark, rows)),
        str(tmp_path),
        min_revisit_bytes=50,
        file_bytes=1_000,
    )
    files = sorted(tmp_path.glob("*.warc.gz"))
    assert len(files) > 2 and gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo"
    )
    # Simulate an orphaned file left by a failed task.
    shutil.copy(files[0], tmp_path / "unlisted.warc.gz")

    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_rows(read_archive_records(spark, tmp_path)["page_id", "payload"], expected)
    assert_rows(
        warc.fetch_records(read_archive_records(spark, tmp_path))["page_id", "payload"],
        expected,
    )


def test_reads_uncompressed_files_from_other_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    records = warc.read_records(
        spark.createDataFrame([((tmp_path / "plain.warc").as_uri(),)], "file string")
    )
    expected = [
        (offset, len(record), "resource", "a b", b"abc") for offset in (0, len(record))
    ]
    assert_rows(records["offset", "length", "record_type", "url", "payload"], expected)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda content: content[:-9], "ends within a record"),
        (
            lambda content: gzip.compress(
                gzip.decompress(content).replace(b"hello", b"jello")
            ),
            "match its digest",
        ),
    ],
)
def test_corrupt_file_fails_the_job(spark, tmp_path, damage, complaint):
    warc.write_archive(
        pages(spark, [(1, "http://example.org/", "hello")]), str(tmp_path)
    )
    [file] = tmp_path.glob("*.warc.gz")
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(Exception, match=f"{file.name} is damaged.*{complaint}"):
        read_archive_records(spark, tmp_path).collect()


@given(st.lists(st.lists(st.binary(max_size=2), max_size=8), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(map(sorted, runs))) == sorted(sum(runs, []))


def test_url_key_canonicalizes_url_variants(spark):
    expected_keys = {
        "https://www.Example.org:443/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@example.org": "org,example)/",
        "m.example.org:8080/a b": "org,example,m:8080)/a%20b",
        None: ")/",
    }
    urls = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_rows(urls.select("url", url_key("url")), expected_keys.items())


def test_capture_index_is_sorted_across_runs_and_ranges(spark, tmp_path, set_limit):
    set_limit(TASK_ROWS, 100)
    rng = random.Random(6)
    start = datetime(2024, 3, 9, 23, tzinfo=UTC)
    captures = [
        (rng.choice(["hot", f"p{n % 50}", f"q{n}"]), rng.randrange(300))
        for n in range(600)
    ]
    rows = [
        (n, f"http://example.org/{path}", path, start + timedelta(minutes=minute))
        for n, (path, minute) in enumerate(captures)
    ]
    warc.write_archive(
        spark.createDataFrame(rows, f"{SCHEMAS['pages']}, captured_at timestamp"),
        str(tmp_path),
    )
    index = (
        build_capture_index(
            with_conflicting_columns(read_archive_records(spark, tmp_path))
        )
        .orderBy("position")
        .collect()
    )

    expected = sorted(
        (f"org,example)/{path}", f"{time:%Y%m%d%H%M%S}") for _, _, path, time in rows
    )
    keys = [key for key, _ in expected]
    assert [
        (row.position, row.url_key, row.timestamp, row.capture_number, row.n_captures)
        for row in index
    ] == [
        (position, key, time, position - keys.index(key) + 1, keys.count(key))
        for position, (key, time) in enumerate(expected)
    ]

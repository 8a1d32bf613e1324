"""Tests that captured lines retain their source file name and line number."""

import gzip
import shutil

from tests.helpers import assert_rows, post
from tonemill.jobs.feed import audit_capture_lines
from tonemill.sources.captures import read_captures
from tonemill.sources.lines import read_posts
from tonemill.streaming.runner import TRIGGER_AVAILABLE_NOW, start

LINES = ["same", "", "same", "a b\x85c\rd é", "x" * 500, *map(str, range(200)), ""]


def test_line_numbers_are_consistent_across_batch_and_streaming_reads(spark, tmp_path):
    capture_dir = tmp_path / "my captures"
    (capture_dir / "é").mkdir(parents=True)
    content = "".join(f"{line}\n" for line in LINES).encode()
    files = {
        "a": content,
        "é/a": b"\xef\xbb\xbf" + content.replace(b"\n", b"\r\n"),
        "b.gz": gzip.compress(content),
    }
    for name, data in {**files, "empty": b"", "open": b"last"}.items():
        (capture_dir / name).write_bytes(data)
    expected = [
        (name, *numbered_line)
        for name in files
        for numbered_line in enumerate(LINES, 1)
    ] + [("open", 1, "last")]

    assert_rows(
        read_captures(spark, str(capture_dir), section_bytes=64).drop("received_at"),
        expected,
    )
    streamed = []
    stream = read_posts(spark, str(capture_dir), streaming=True).select(
        "line_id", "raw_line"
    )
    query = start(
        stream,
        f"{tmp_path}/out",
        lambda batch, _: streamed.extend(batch.collect()),
        TRIGGER_AVAILABLE_NOW,
    )
    query.awaitTermination()
    assert len(dict(streamed)) == len(expected)
    shutil.copytree(capture_dir, tmp_path / "elsewhere")
    assert_rows(
        read_posts(spark, f"{tmp_path}/elsewhere").select("line_id", "raw_line"),
        streamed,
    )


def test_rejected_lines_are_quarantined_with_file_name_and_line_number(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines = [post("fine", id=1), '{"text": "cut', '{"id": 2}', post(None, id=3)]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    audit_df = audit_capture_lines(spark, f"{tmp_path}/feed.jsonl", f"{tmp_path}/out")
    outcomes = [
        (1, "accepted", 1),
        (2, "malformed", None),
        (3, "control", None),
        (4, "missing_text", 3),
    ]
    assert_rows(audit_df, [("feed.jsonl", *outcome) for outcome in outcomes])
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/outcome=malformed").select(
        "file_name", "line_number", "raw_line"
    )
    assert_rows(quarantined_df, [("feed.jsonl", 2, lines[1])])

"""Tests that streams give the same results after restarts and batch replays as in an uninterrupted run."""

import json
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import NOON, assert_rows, feed, post, table
from tonemill.operators.counts import split_lines
from tonemill.operators.naive_bayes import NaiveBayesModel
from tonemill.operators.spam import SPAM_VOCABULARY, SpamModel
from tonemill.plans.limits import BROADCAST_BYTES
from tonemill.plans.scratch import materialize
from tonemill.queries import streams, streams_sql
from tonemill.sources.archive import Archive
from tonemill.sources.lines import read_label_stream, read_posts
from tonemill.sources.tables import stream_parquet
from tonemill.sources.versioned import CountTable
from tonemill.streaming import dashboard, deletions, hashtags, models, sentiment
from tonemill.streaming.runner import TRIGGER_AVAILABLE_NOW


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that appends rows to the landing directory and runs a job on all available input.

    With ``crash``, the last batch's checkpoint commit is then deleted, so the next run replays that batch.
    """

    def run(df, start_query, *args, crash=False, **kwargs):
        df.coalesce(1).write.parquet(f"{tmp_path}/landing", mode="append")
        stream = stream_parquet(spark, f"{tmp_path}/landing", df.schema.toDDL())
        query = start_query(stream, *args, output, TRIGGER_AVAILABLE_NOW, **kwargs)
        query.awaitTermination()
        if crash:
            for name in (
                f"{query.lastProgress.batchId}",
                f".{query.lastProgress.batchId}.crc",
            ):
                (tmp_path / "output" / "checkpoint" / "commits" / name).unlink()

    return run


def label_lines(spark, *lines, keyword="a", minute=0):
    return table(
        spark,
        "label_lines",
        [(NOON + timedelta(minutes=minute), keyword, line) for line in lines],
    )


def with_line_splitting(start_query):
    return lambda lines, *args, **kwargs: start_query(
        split_lines(lines), *args, **kwargs
    )


def test_live_sentiment_job(spark, deliver, output, classifier):
    ranking = sentiment.ranking_table(spark, output)
    # The truncated line is synthetic test data.
    deliver(
        feed(spark, ['{"text": "cut o', post("off topic")]),
        sentiment.start_live_sentiment,
        classifier,
    )
    assert ranking.versions() == []

    deliver(
        feed(spark, [post("spark good"), post("spark bad"), "{}"], first_id=2),
        sentiment.start_live_sentiment,
        classifier,
        crash=True,
    )
    deliver(
        feed(
            spark,
            [post("spark dull")],
            first_id=5,
            received_at=NOON - timedelta(days=1),
        ),
        sentiment.start_live_sentiment,
        classifier,
    )
    assert_rows(
        ranking.read(), [("spark", "Negative", 2, 1, 2), ("spark", "Positive", 1, 2, 2)]
    )
    assert_rows(
        sentiment.get_archive(spark, output)
        .read()
        .selectExpr("line_id", "day(ingest_date)"),
        [(2, 5), (3, 5), (5, 4)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/rejected").select("line_id", "reason"),
        [(0, "malformed"), (4, "control")],
    )


def test_duplicate_json_lines_get_unique_ids_across_batches(
    spark, classifier, tmp_path, output
):
    (tmp_path / "captures").mkdir()
    for name in "ab":
        (tmp_path / "captures" / name).write_text((post("spark") + "\n") * 3)
        lines = read_posts(spark, f"{tmp_path}/captures", "spark", streaming=True)
        sentiment.start_producer(
            lines, classifier, output, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    (tmp_path / "captures" / "c").write_text((post("spark") + "\n") * 3)
    sentiment.start_producer(
        lines, classifier, output, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    assert (
        sentiment.get_archive(spark, output).read().select("line_id").distinct().count()
        == 9
    )


def test_producer_feeds_both_consumers(spark, deliver, output, classifier, tmp_path):
    def run_consumers():
        labels = split_lines(read_label_stream(spark, path=f"{output}/labels"))
        dashboard.start_top_labels(
            labels, f"{tmp_path}/top", TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
        records = sentiment.get_archive(spark, output).follow()
        sentiment.start_distinct_counts(
            records, f"{tmp_path}/distinct", TRIGGER_AVAILABLE_NOW
        ).awaitTermination()

    lines = [post("spark good", id=1), post("spark good", id=1), post("spark bad")]
    deliver(feed(spark, lines), sentiment.start_producer, classifier, crash=True)
    run_consumers()
    deliver(feed(spark, lines, first_id=3), sentiment.start_producer, classifier)
    run_consumers()
    assert_rows(
        dashboard.snapshot_table(spark, f"{tmp_path}/top").read(),
        [(["Positive", "Negative"], [4, 2], 1)],
    )
    counts = (
        sentiment.distinct_count_table(spark, f"{tmp_path}/distinct")
        .read()
        .drop("version")
    )
    assert_rows(counts, [("spark", "Positive", 4, 1), ("spark", "Negative", 2, 2)])


def test_late_posts_update_their_event_time_window(spark, deliver, output, classifier):
    line = post("spark good", timestamp_ms=int(NOON.timestamp() * 1000))
    for first_id, delay in enumerate([timedelta(minutes=10), timedelta(days=30)]):
        deliver(
            feed(spark, [line], first_id=first_id, received_at=NOON + delay),
            sentiment.start_windowed_sentiment,
            classifier,
            crash=True,
        )
    assert_rows(
        sentiment.windowed_count_table(spark, output).read(),
        [("spark", NOON.replace(tzinfo=None), "Positive", 2, 1, 1)],
    )


def test_label_entering_top_k_keeps_cumulative_count(spark, deliver, output):
    job = with_line_splitting(dashboard.start_top_labels)
    snapshot = dashboard.snapshot_table(spark, output)
    deliver(label_lines(spark, None), job, k=2)
    assert snapshot.versions() == []
    deliver(label_lines(spark, "a\na", "b\nb", "c"), job, k=2, crash=True)
    assert_rows(snapshot.read(), [(["a", "b"], [2, 2], 1)])
    deliver(label_lines(spark, "c", "c"), job, k=2)
    assert_rows(snapshot.read(), [(["c", "a"], [3, 2], 2)])


def test_processing_time_trigger_publishes_while_running(spark, tmp_path, output):
    (tmp_path / "lines").mkdir()
    query = dashboard.start_top_labels(
        split_lines(read_label_stream(spark, path=f"{tmp_path}/lines")),
        output,
        "100 milliseconds",
    )
    try:
        for version in range(2):
            (tmp_path / "next").write_text("Positive\n")
            (tmp_path / "next").rename(tmp_path / "lines" / str(version))
            query.processAllAvailable()
            assert_rows(
                dashboard.snapshot_table(spark, output).read(),
                [(["Positive"], [version + 1], version)],
            )
    finally:
        query.stop()


def test_restart_without_input_leaves_counts_unchanged(
    spark, deliver, output, tmp_path
):
    job = with_line_splitting(dashboard.start_running_counts)
    lines = label_lines(spark, "x", "y")
    deliver(lines, job, crash=True)
    deliver(label_lines(spark, "x"), job)
    job(
        stream_parquet(spark, f"{tmp_path}/landing", lines.schema.toDDL()),
        output,
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    assert_rows(
        dashboard.count_table(spark, output).read(),
        [("a", "x", 2, 1), ("a", "y", 1, 0)],
    )


def test_only_changed_keywords_get_a_new_snapshot(spark, deliver, output):
    job = with_line_splitting(dashboard.start_keyword_snapshots)
    deliver(
        label_lines(spark, "x", minute=5).union(label_lines(spark, "x", keyword="b")),
        job,
        crash=True,
    )
    deliver(label_lines(spark, "y\ny", minute=1), job)
    snapshots = dashboard.keyword_snapshot_table(spark, output).read()
    noon = NOON.replace(tzinfo=None)
    assert_rows(
        snapshots,
        [
            ("a", ["y", "x"], [2, 1], noon + timedelta(minutes=5), 1),
            ("b", ["x"], [1], noon, 0),
        ],
    )


def test_latest_snapshots_match_batch_result(spark, data_dir, run_sql):
    assert_rows(
        streams.latest_snapshot(spark, data_dir).drop("version"),
        run_sql(streams_sql.KEYWORD_TOP_LABELS, data_dir)[1],
    )


def test_streamed_reviews_update_saved_model(spark, deliver, output, classifier):
    classifier.model.save(output)
    deliver(
        table(spark, "training_reviews", [(5, "good good news", "positive")]),
        models.start_model_updates,
        crash=True,
    )
    deliver(
        table(spark, "training_reviews", [(6, None, "positive"), (7, "news", "other")]),
        models.start_model_updates,
    )
    model = NaiveBayesModel.load(spark, output)
    assert (model.n_pos, model.n_neg) == (4, 2)
    assert_rows(
        model.counts.filter("term IN ('good', 'news', 'bad')"),
        [("good", 3, 0), ("news", 1, 0), ("bad", 0, 2)],
    )


def test_replayed_mail_batch_is_counted_once(spark, deliver, output, stop_list):
    for mails in ([(1, 0, "free lunch"), (2, 0, "lunch")], [(3, 0, "lunch")]):
        deliver(
            table(spark, "mail_files", mails),
            models.start_frequency_updates,
            stop_list,
            crash=True,
        )
    frequencies = (
        models.document_frequency_table(spark, output)
        .read()
        .filter("term IN ('free', 'lunch')")
    )
    assert_rows(frequencies.drop("version"), [("free", 1), ("lunch", 3)])


def test_hashtag_counts_survive_a_restart(spark, deliver, output):
    deliver(
        feed(spark, [post("#a #b"), post("#A")]),
        hashtags.start_trending_hashtags,
        crash=True,
    )
    deliver(feed(spark, [post("#b #b #c")]), hashtags.start_trending_hashtags)
    assert_rows(
        dashboard.snapshot_table(spark, output).read(),
        [(["b", "a", "c"], [3, 2, 1], 1)],
    )


def notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id}}})


def test_deleted_posts_are_purged_and_subtracted_exactly_once(
    spark, deliver, output, classifier, monkeypatch
):
    def make_repost(post_id, original_id):
        return post(
            "",
            id=post_id,
            retweeted_status={"id": original_id, "text": "spark good secret"},
        )

    first_batch = [
        post("spark good secret", id=1),
        make_repost(2, 1),
        post("spark bad", id=3),
        post("spark good"),
        notice(5),
    ]
    deliver(feed(spark, first_batch, first_id=10), deletions.start_purging, classifier)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="compact"):
        patched.delattr(Archive, "compact")
        second_batch = [
            notice(1),
            notice(1),
            post("spark bad secret", id=5),
            notice(77),
        ]
        deliver(
            feed(spark, second_batch, first_id=20), deletions.start_purging, classifier
        )
    deliver(
        feed(spark, [notice(2), make_repost(6, 1)]), deletions.start_purging, classifier
    )

    tombstones = [(10, None, 20), (11, None, 0), (22, None, 14), (1, None, 20)]
    archived = (
        deletions.purged_archive(spark, output)
        .read()
        .select("line_id", "sentiment", "notice_line_id")
    )
    assert_rows(archived, [*tombstones, (12, "Negative", None), (13, "Positive", None)])
    assert_rows(
        deletions.read_counts_excluding_deleted(spark, output),
        [("spark", "Negative", 1), ("spark", "Positive", 1)],
    )
    files = Path(output, "archive").rglob("*.parquet")
    texts = {text for file in files for text in pq.read_table(file)["text"].to_pylist()}
    assert texts == {None, "spark bad", "spark good"}


def test_purging_materializes_text_once_before_archiving(
    spark, deliver, classifier, monkeypatch
):
    values = []

    def spy_materialize(df):
        materialized = materialize(df)
        values.extend(str(value) for row in materialized.collect() for value in row)
        return materialized

    monkeypatch.setattr(deletions, "materialize", spy_materialize)
    deliver(
        feed(spark, [post("spark good", id=1), notice(2)]),
        deletions.start_purging,
        classifier,
    )
    assert sum("spark good" in value for value in values) == 1


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_purging_with_invalid_lines_recovers_from_failed_count_upsert(
    spark, deliver, output, classifier, monkeypatch, set_limit, broadcast_bytes
):
    def failing_upsert(*_):
        raise OSError("interrupted")

    set_limit(BROADCAST_BYTES, broadcast_bytes)
    # The malformed and empty lines are synthetic test data.
    invalid_lines = [None, "", "{}", '{"text": "cut o', notice(None), post(None, id=1)]
    first_batch = [
        post("spark good", id=1),
        post("spark good", id=1),
        post("spark bad"),
        notice(3),
        *invalid_lines,
    ]
    deliver(feed(spark, first_batch), deletions.start_purging, classifier)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="interrupted"
    ):
        patched.setattr(CountTable, "upsert", failing_upsert)
        second_batch = [
            notice(1),
            post("spark good", id=1),
            post("spark good", id=2),
            post("spark bad", id=3),
        ]
        deliver(
            feed(spark, second_batch, first_id=20), deletions.start_purging, classifier
        )
    deliver(
        feed(spark, invalid_lines, first_id=30), deletions.start_purging, classifier
    )

    tombstones = [(0, None, 20), (1, None, 20), (21, None, 20), (23, None, 3)]
    archived = (
        deletions.purged_archive(spark, output)
        .read()
        .select("line_id", "sentiment", "notice_line_id")
    )
    assert_rows(archived, [*tombstones, (2, "Negative", None), (22, "Positive", None)])
    assert_rows(
        deletions.read_counts_excluding_deleted(spark, output),
        [("spark", "Negative", 1), ("spark", "Positive", 1)],
    )


def test_replay_does_not_duplicate_spam_scores(spark, deliver, output, stop_list):
    model = SpamModel(
        SPAM_VOCABULARY,
        SPAM_VOCABULARY.counts_of({"free": 1}),
        n_docs=1,
        df=[0] * len(SPAM_VOCABULARY),
    )
    deliver(
        feed(spark, [post("FREE")]),
        models.start_spam_scoring,
        model,
        stop_list,
        crash=True,
    )
    deliver(
        feed(spark, [post("lunch")], first_id=1),
        models.start_spam_scoring,
        model,
        stop_list,
    )
    assert_rows(models.read_spam_scores(spark, output), [(0, 1.0), (1, 0.0)])


def test_hashtag_summary_stays_within_size_and_error_bounds(spark, deliver, output):
    rng, true_counts = random.Random(0), Counter()
    for batch in range(3):
        tags = [f"t{int(rng.paretovariate(0.5)) + batch}" for _ in range(600)]
        true_counts.update(tags)
        deliver(
            feed(spark, [post(f"#{tag}") for tag in tags]),
            hashtags.start_frequent_hashtags,
            counters=20,
            crash=batch == 1,
        )
    reported = hashtags.get_frequent_hashtags(
        hashtags.hashtag_summary_table(spark, output).read(), min_share=0
    ).collect()
    estimates = Counter({row.hashtag: row.estimate for row in reported})
    assert len(estimates) <= 20 < len(true_counts) and {
        row.total for row in reported
    } == {true_counts.total()}
    assert all(
        0 <= true_counts[tag] - estimates[tag] < true_counts.total() / 20
        for tag in true_counts
    )


def test_frequent_hashtags_match_exact_counts_on_sample_feed(spark, data_dir, run_sql):
    true_counts = dict(run_sql(streams_sql.HASHTAG_COUNTS, data_dir)[1])
    total = sum(true_counts.values())
    assert_rows(
        streams.approx_trending_hashtags(spark, data_dir),
        [(tag, n, total) for tag, n in true_counts.items() if n >= total / 1000],
    )

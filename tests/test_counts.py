import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import lit, timestamp_micros, unix_seconds

from tests.helpers import assert_rows, table
from tonemill.functions.clock import HOUR, period_start, utc_date
from tonemill.operators import counts

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = timestamp_micros(lit(-1))
    rounded = spark.range(1).select(
        utc_date(timestamp), unix_seconds(period_start(timestamp, HOUR))
    )
    assert_rows(rounded, [(date(1969, 12, 31), -HOUR)])


def test_counts_view_is_registered_under_given_name(spark):
    lines = table(
        spark, "label_lines", [(EPOCH, "k", line) for line in ("a\na\n", None, "a\r")]
    )
    counts.register_counts_view(
        counts.label_counts(counts.split_lines(lines), "label"), "my_counts"
    )
    assert_rows(spark.sql("SELECT * FROM my_counts"), [("a", 2), ("", 1), ("a\r", 1)])


def test_snapshot_history_matches_full_recount_after_each_batch(spark):
    # Use several days of sparse batches with many labels, so labels leave and re-enter the top k across time buckets.
    rng = random.Random(0)
    seconds = rng.sample(range(-100_000, 300_000), 60)
    events = [(rng.choice(seconds), f"label{rng.randrange(25)}") for _ in range(500)]
    expected = []
    for batch_id in {second // 3 for second, _ in events}:
        cumulative_counts = Counter(
            label for second, label in events if second // 3 <= batch_id
        )
        top_k = sorted(
            cumulative_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:3]
        expected += [(batch_id, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    lines = table(
        spark,
        "label_lines",
        [(EPOCH + timedelta(seconds=second), "k", label) for second, label in events],
    )
    assert_rows(counts.snapshot_history(counts.split_lines(lines), k=3), expected)

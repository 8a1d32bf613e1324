import json
import random

from tests.helpers import assert_rows, feed, post
from tonemill.operators import posts


def test_full_text_source_depends_only_on_truncated_and_repost_flags(spark):
    expected = {"full_text": "T"}
    decoy = {"full_text": "decoy"}
    cases = [
        (post("T", extended_tweet=decoy), "text"),
        (
            post("decoy", truncated=True, extended_tweet=expected),
            "extended_tweet.full_text",
        ),
        (
            post("decoy", retweeted_status={"text": "T", "extended_tweet": decoy}),
            "retweeted_status.text",
        ),
        (
            post(
                "decoy",
                retweeted_status={"truncated": True, "extended_tweet": expected},
            ),
            "retweeted_status.extended_tweet.full_text",
        ),
        (
            post(
                "decoy", truncated=True, retweeted_status={"extended_tweet": expected}
            ),
            "retweeted_status.extended_tweet.full_text",
        ),
        (post("T", retweeted_status=None, quoted_status={"text": "decoy"}), "text"),
    ]
    resolved = posts.resolve_full_text(
        posts.parse_lines(feed(spark, [line for line, _ in cases]))
    )
    assert_rows(
        resolved.select("line_id", "source_field", "full_text"),
        [(i, field, "T") for i, (_, field) in enumerate(cases)],
    )


def expected_parse(line):
    """Return the expected ``(reason, post_id, user_id, lon, is_repost)``, using Python's JSON parser as a reference."""

    def get_field(value, path, *types):
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) in types else None

    try:
        value = json.loads(line)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return "malformed", None, None, None, False
    truncated = get_field(value, "truncated", bool)
    original = get_field(value, "retweeted_status", dict)
    path = (
        "extended_tweet.full_text"
        if truncated or get_field(original, "truncated", bool)
        else "text"
    )
    has_text = get_field(value if original is None else original, path, str) is not None
    reason = "control" if truncated is None else None if has_text else "missing_text"
    lon = get_field(value, "lon", int, float)
    ids = get_field(value, "id", int), get_field(value, "user.id", int)
    return reason, *ids, None if lon is None else float(lon), original is not None


def test_parse_lines_matches_strict_parser_on_corrupt_input(spark):
    # Fuzz the parser with synthetic posts that have random type mismatches and corrupted characters.
    rng = random.Random(0)

    def fuzz_value(value):
        return (
            value
            if rng.random() < 0.75
            else rng.choice([None, 5, 1.5, "", "7", "true", True, [], [{"id": 1}], {}])
        )

    def random_post(depth):
        fields = {
            "id": 2**53 + 1,
            "truncated": rng.random() < 0.3,
            "text": 'a"é',
            "lon": 3,
            "other": [1, {"k": "v"}],
        }
        fields |= {
            "user": {"id": fuzz_value(4)},
            "extended_tweet": {"full_text": fuzz_value("long")},
        }
        if depth and rng.random() < 0.5:
            fields["retweeted_status"] = random_post(0)
        return {
            key: fuzz_value(value)
            for key, value in rng.sample(list(fields.items()), len(fields) - 1)
        }

    lines = []
    for _ in range(6_000):
        line = json.dumps(random_post(1), ensure_ascii=False)
        line = line.replace("{", '{"k":1,"k":2,', rng.choice([0, 0, 1, 9]))
        offset = rng.choice([0, len(line), *rng.sample(range(len(line)), 4)])
        noise = rng.choice([*"{}[],:\"'\\ x", "", "5,", ",{}", "] "])
        lines.append(
            line
            if rng.random() < 0.4
            else line[:offset] + noise + line[offset + rng.randrange(2) :]
        )
    parsed = posts.parse_lines(feed(spark, lines)).select(
        "raw_line", "reason", "post_id", "user_id", "lon", "is_repost"
    )
    assert_rows(parsed, [(line, *expected_parse(line)) for line in lines])


def test_duplicate_unknown_keys_are_ignored(spark):
    parsed = posts.parse_lines(
        feed(spark, ['{"truncated":false,"text":"a","id":"x","k":1,"k":2}'])
    )
    assert_rows(parsed.select("reason", "full_text", "post_id"), [(None, "a", None)])


def test_delete_notices_require_control_message_with_bigint_id(spark):
    notices = [
        json.dumps({"delete": {"status": {"id": value}}})
        for value in (2**63 - 1, "7", 7.0, 2**63, None)
    ]
    parsed = posts.parse_lines(
        feed(
            spark, [*notices, post("a", delete={"status": {"id": 7}}), notices[0] + "x"]
        )
    )
    assert_rows(posts.delete_notices(parsed), [(2**63 - 1, 0)])


def test_out_of_range_numbers_parse_as_null(spark):
    parsed = posts.parse_posts(feed(spark, [post("a", id=2**70, timestamp_ms=2**62)]))
    assert_rows(parsed.select("post_id", "created_at", "text"), [(None, None, "a")])


def test_filters_accept_custom_parameters(spark):
    parsed = posts.parse_lines(
        feed(
            spark,
            [
                post("hola spark", lang="es", lon=1, lat=2),
                post("flink", lon=1.5, lat=2),
            ],
        )
    )
    assert_rows(posts.filter_language(parsed, "es").select("line_id"), [(0,)])
    assert_rows(posts.filter_track(parsed, "FLINK").select("line_id"), [(1,)])
    assert_rows(posts.filter_bbox(parsed, (0, 2, 1, 2)).select("line_id"), [(0,)])

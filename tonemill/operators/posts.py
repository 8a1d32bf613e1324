"""Parse raw feed lines into posts, resolve their full text and apply subscription filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    when,
)

from tonemill.functions.clock import utc_date
from tonemill.functions.tracking import (
    matches_track,
    parse_track_phrases,
    extract_track_words,
)
from tonemill.plans.joins import lookup_join
from tonemill.plans.projection import evaluate_once

# Text fields are read as variants, because a string field would also accept numbers and objects.
_TEXT_FIELDS = (
    "truncated: boolean, text: variant, extended_tweet: struct<full_text: variant>"
)
POST_SCHEMA = f"""struct<
    id: bigint, timestamp_ms: bigint, user: struct<id: bigint>, lang: variant, lon: double, lat: double,
    {_TEXT_FIELDS}, retweeted_status: struct<id: bigint, {_TEXT_FIELDS}>>"""
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

POST_COLUMNS = (
    "post_id",
    "created_at",
    "user_id",
    "lang",
    "truncated",
    "text",
    "lon",
    "lat",
    "is_repost",
    "original_id",
)
#: West, south, east and north bounds of the default location filter, in degrees.
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)
#: Possible outcomes for a feed line, in evaluation order.
OUTCOMES = (
    "malformed",
    "control",
    "missing_text",
    "other_language",
    "off_topic",
    "tracked",
)

_VALID_EPOCH_MS_RANGE = "BETWEEN -62135596800000 AND 253402300799999"


def _json_string_sql(variant: str) -> str:
    """Build the SQL that extracts a variant's value if it is a string, the only JSON type that casts to binary."""
    return f"string(try_cast({variant} AS binary))"


def _with_json_object(lines: DataFrame) -> DataFrame:
    """Add ``post``: the line parsed with ``POST_SCHEMA``, or null unless it is exactly one valid JSON object.

    ``from_json`` ignores trailing content after a complete value, so the line is wrapped in an array
    that ends with a sentinel object. It also returns partial results after an error, which is fine
    for type mismatches but not for invalid syntax. The few corrupt records are therefore parsed
    again with a schema that matches none of their fields, so that only syntax errors can fail.
    """
    wrapped = expr(
        """concat('{"values":[', raw_line, ',{"id":', xxhash64(raw_line), '}]}')"""
    )
    parsed = from_json(
        wrapped, f"values array<{POST_SCHEMA}>, flawed string", _JSON_OPTIONS
    )
    is_single_value = expr(
        "array_size(_frame.values) = 2 AND get(_frame.values, 1).id = xxhash64(raw_line)"
    )
    is_valid = from_json(
        "_frame.flawed", "absent int, flawed string", _JSON_OPTIONS
    ).flawed.isNull()
    post = when(is_single_value & is_valid, expr("_frame.values[0]"))
    return evaluate_once(evaluate_once(lines, "_frame", parsed), "post", post).drop(
        "_frame"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, adding the post's fields, ``full_text`` and a rejection ``reason`` if it has no text.

    The text's ``source_field`` depends only on the truncation and repost flags; there is no fallback.
    """
    with_source_field = _with_json_object(lines).selectExpr(
        "*",
        """CASE WHEN post.retweeted_status IS NULL THEN if(post.truncated, 'extended_tweet.full_text', 'text')
                WHEN post.truncated OR post.retweeted_status.truncated THEN 'retweeted_status.extended_tweet.full_text'
                ELSE 'retweeted_status.text' END AS source_field""",
    )
    paths = (
        "text",
        "extended_tweet.full_text",
        "retweeted_status.text",
        "retweeted_status.extended_tweet.full_text",
    )
    source_value_sql = (
        "CASE source_field "
        + " ".join(f"WHEN '{path}' THEN post.{path}" for path in paths)
        + " END"
    )
    resolved = evaluate_once(
        with_source_field, "full_text", expr(_json_string_sql(source_value_sql))
    )
    return resolved.selectExpr(
        "* EXCEPT (post)",
        "post.id AS post_id",
        f"timestamp_millis(if(post.timestamp_ms {_VALID_EPOCH_MS_RANGE}, post.timestamp_ms, NULL)) AS created_at",
        "post.user.id AS user_id",
        f"{_json_string_sql('post.lang')} AS lang",
        "post.truncated AS truncated",
        f"{_json_string_sql('post.text')} AS text",
        "post.lon AS lon",
        "post.lat AS lat",
        "post.retweeted_status IS NOT NULL AS is_repost",
        "post.retweeted_status.id AS original_id",
        """CASE WHEN post IS NULL THEN 'malformed'
                WHEN post.truncated IS NULL THEN 'control'
                WHEN full_text IS NULL THEN 'missing_text' END AS reason""",
    )


def drop_control_messages(parsed: DataFrame) -> DataFrame:
    """Keep the parsed lines that are posts, identified by a non-null ``truncated`` flag."""
    return parsed.filter("truncated IS NOT NULL")


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the posts, including those without text."""
    return drop_control_messages(parse_lines(lines))


def resolve_full_text(parsed: DataFrame) -> DataFrame:
    """Keep the parsed lines that have a ``full_text``, dropping the raw text and ``reason`` columns."""
    return parsed.filter("reason IS NULL").drop("reason", "raw_line", "text")


def rejected_posts(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have no text, with their rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "keyword", "reason", "raw_line"
    )


def delete_notices(parsed: DataFrame) -> DataFrame:
    """Extract delete notices from control messages: the deleted ``post_id`` and the notice's ``line_id``."""
    notice = from_json(
        "raw_line", "delete struct<status: struct<id: bigint>>", _JSON_OPTIONS
    )
    notices = evaluate_once(
        parsed.filter("reason = 'control'"), "post_id", notice.delete.status.id
    )
    return notices.filter("post_id IS NOT NULL").select("post_id", "line_id")


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Keep the posts whose language code exactly matches ``lang``."""
    return posts.filter(col("lang") == lang)


def filter_track(posts: DataFrame, track: str | None = None) -> DataFrame:
    """Keep the posts whose text matches ``track``, which defaults to each row's ``keyword``."""
    return posts.filter(
        matches_track("full_text", "keyword" if track is None else lit(track))
    )


def filter_bbox(
    posts: DataFrame, bbox: tuple[float, float, float, float] = DEFAULT_BOX
) -> DataFrame:
    """Keep the posts inside the bounding box ``(west, south, east, north)``, bounds inclusive."""
    west, south, east, north = bbox
    return posts.filter(
        col("lon").between(west, east) & col("lat").between(south, north)
    )


def tracked_posts(parsed: DataFrame) -> DataFrame:
    """Return the English posts that match their subscription keyword."""
    return filter_track(filter_language(resolve_full_text(parsed)))


def match_watchlist(
    posts: DataFrame, rules: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each post with the rules (``rule_id``, ``track``) that it matches and count the matching phrases.

    Posts and phrases are joined on individual words; a phrase matches if the post contains all of its words.
    The result has ``rule_id``, ``line_id``, the post columns listed in ``keep``, and ``n_phrases``.
    """
    phrases = rules.select(
        "rule_id", posexplode(parse_track_phrases("track")).alias("phrase", "words")
    )
    phrase_words = phrases.selectExpr(
        "rule_id", "phrase", "size(words) AS n_words", "explode(words) AS word"
    )
    post_words = posts.select(
        "line_id",
        *keep,
        explode(array_distinct(extract_track_words("full_text"))).alias("word"),
    )
    word_matches = lookup_join(post_words, phrase_words, "word").repartition("line_id")
    phrase_matches = (
        word_matches.groupBy("rule_id", "line_id", *keep, "phrase", "n_words")
        .count()
        .filter("count = n_words")
    )
    return phrase_matches.groupBy("rule_id", "line_id", *keep).agg(
        expr("int(count(*)) AS n_phrases")
    )


def intake_report(parsed: DataFrame) -> DataFrame:
    """Count lines by outcome for each subscription keyword and UTC day."""
    outcome = coalesce(
        "reason",
        when(expr("lang IS DISTINCT FROM 'en'"), "other_language")
        .when(matches_track("full_text", "keyword"), "tracked")
        .otherwise("off_topic"),
    )
    daily_groups = evaluate_once(parsed, "outcome", outcome).groupBy(
        "keyword", utc_date("received_at").alias("received_date")
    )
    return daily_groups.agg(
        expr("count(*) AS n_lines"),
        *(expr(f"count_if(outcome = '{o}') AS n_{o}") for o in OUTCOMES),
    )

"""DuckDB equivalents of the feed queries. Names ending in ``_CTES`` are lists of common table expressions."""

WORD_CHARACTER = r"[\pL\pN_]"


def _json_typed_value(path: str, json_types: str, sql_type: str) -> str:
    cast_sql = f"try_cast(json_extract_string(post, {path}) AS {sql_type})"
    return f"CASE WHEN json_type(post, {path}) IN ({json_types}) THEN {cast_sql} END"


def json_integer(field: str) -> str:
    return _json_typed_value(f"'$.{field}'", "'BIGINT', 'UBIGINT'", "BIGINT")


def _json_number(field: str) -> str:
    return _json_typed_value(f"'$.{field}'", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _json_boolean(field: str) -> str:
    return _json_typed_value(f"'$.{field}'", "'BOOLEAN'", "BOOLEAN")


def _json_string(path: str) -> str:
    return _json_typed_value(path, "'VARCHAR'", "VARCHAR")


def unicode_lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB's ``lower`` mishandles the dotted capital I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def _words(text: str) -> str:
    return f"regexp_extract_all({unicode_lower(text)}, '{WORD_CHARACTER}+')"


def _track_phrases(track: str) -> str:
    return f"list_filter([{_words('phrase')} FOR phrase IN string_split({track}, ',')], lambda phrase: len(phrase) > 0)"


FEED_CTES = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS post
    FROM feed_lines),
fields AS (
    SELECT *, {json_integer("id")} AS post_id, epoch_ms({json_integer("timestamp_ms")}) AS created_at,
        {json_integer("user.id")} AS user_id, {_json_string("'$.lang'")} AS lang, {_json_boolean("truncated")} AS truncated,
        {_json_string("'$.text'")} AS text, {_json_number("lon")} AS lon, {_json_number("lat")} AS lat,
        coalesce(json_type(post, '$.retweeted_status') = 'OBJECT', false) AS is_repost,
        {json_integer("retweeted_status.id")} AS original_id,
            {_json_boolean("retweeted_status.truncated")} AS original_truncated,
        make_timestamp(epoch_us(received_at)) AS received_utc
    FROM objects),
sources AS (
    SELECT *, if(is_repost, 'retweeted_status.', '')
        || if(truncated OR original_truncated, 'extended_tweet.full_text', 'text') AS source_field
    FROM fields),
lines AS (
    SELECT *, {_json_string("'$.' || source_field")} AS full_text,
        CASE WHEN post IS NULL THEN 'malformed' WHEN truncated IS NULL THEN 'control'
             WHEN full_text IS NULL THEN 'missing_text' END AS reason
    FROM sources),
resolved AS (SELECT * FROM lines WHERE reason IS NULL),
english AS (SELECT *, {_words("full_text")} AS words FROM resolved WHERE lang = 'en'),
tracked AS (
    SELECT * FROM english WHERE list_bool_or([list_has_all(words, phrase) FOR phrase IN {_track_phrases("keyword")}]))"""

PARSE_POSTS = f"""WITH {FEED_CTES}
SELECT line_id, post_id, created_at, user_id, lang, truncated, text, lon, lat, is_repost, original_id
FROM lines WHERE truncated IS NOT NULL"""

RESOLVE_FULL_TEXT = (
    f"WITH {FEED_CTES} SELECT line_id, source_field, full_text FROM resolved"
)

REJECTED_POSTS = f"WITH {FEED_CTES} SELECT line_id, keyword, reason, raw_line FROM lines WHERE reason IS NOT NULL"

TRACKED_POSTS = f"WITH {FEED_CTES} SELECT line_id, keyword, full_text FROM tracked"

WATCHLIST_MATCHES = f"""WITH {FEED_CTES},
phrases AS (SELECT rule_id, unnest({_track_phrases("track")}) AS phrase FROM watchlist)
SELECT rule_id, line_id, count(*)::INT AS n_phrases
FROM (SELECT line_id, words, unnest(list_distinct(words)) AS word FROM english) JOIN phrases ON word = phrase[1]
WHERE list_has_all(words, phrase) GROUP BY ALL"""

POSTS_IN_BOX = f"""WITH {FEED_CTES}
SELECT line_id, post_id, lon, lat FROM lines
WHERE truncated IS NOT NULL AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50"""

FEED_INTAKE_REPORT = f"""WITH {FEED_CTES},
outcomes AS (
    SELECT *, coalesce(reason, CASE WHEN line_id IN (SELECT line_id FROM tracked) THEN 'tracked'
        WHEN lang = 'en' THEN 'off_topic' ELSE 'other_language' END) AS outcome
    FROM lines)
SELECT keyword, received_utc::DATE AS received_date, count(*) AS n_lines,
    count(*) FILTER (outcome = 'malformed') AS n_malformed, count(*) FILTER (outcome = 'control') AS n_control,
    count(*) FILTER (outcome = 'missing_text') AS n_missing_text,
    count(*) FILTER (outcome = 'other_language') AS n_other_language,
    count(*) FILTER (outcome = 'off_topic') AS n_off_topic, count(*) FILTER (outcome = 'tracked') AS n_tracked
FROM outcomes GROUP BY ALL"""

"""DuckDB SQL that computes the final results of the streaming queries."""

from tonemill.queries.feed_sql import FEED_CTES, json_integer
from tonemill.queries.mail_sql import FULL_TFIDF, POST_SPAM_CTES
from tonemill.queries.sentiment_sql import HASHTAGS, MODEL_CTES, SCORED_CTES

_SPLIT_LABELS_CTE = """pieces AS (
    SELECT keyword, make_timestamp(epoch_us(received_at)) AS received_utc,
        unnest(string_split(raw_line, chr(10))) AS label
    FROM label_lines)"""

LIVE_SENTIMENT_JOB = f"""WITH {SCORED_CTES}
SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, sentiment)::INT AS rank
FROM (SELECT keyword, sentiment, count(*) AS n FROM classified GROUP BY ALL)"""

SCORE_FEED_TO_ARCHIVE = f"""WITH {SCORED_CTES}
SELECT line_id, full_text AS text, sentiment, keyword, received_utc AS ingested_at, received_utc::DATE AS ingest_date
FROM classified"""

PURGE_DELETED_POSTS = f"""WITH {SCORED_CTES},
notices AS (
    SELECT {json_integer("delete.status.id")} AS id, min(line_id) AS notice
    FROM lines WHERE reason = 'control' GROUP BY ALL),
noticed AS (
    SELECT classified.*, least(own.notice, original.notice) AS notice_line_id
    FROM classified LEFT JOIN notices own ON own.id = post_id LEFT JOIN notices original ON original.id = original_id)
SELECT line_id, keyword, if(notice_line_id IS NULL, full_text, NULL) AS text,
    if(notice_line_id IS NULL, sentiment, NULL) AS sentiment, notice_line_id
FROM noticed"""

WINDOWED_SENTIMENT = f"""WITH {SCORED_CTES}
SELECT keyword, date_trunc('hour', coalesce(created_at, received_utc)) AS window_start, sentiment, count(*) AS n,
    count(*) FILTER (received_utc > created_at + INTERVAL 10 MINUTE) AS n_late
FROM classified GROUP BY ALL"""

DISTINCT_POST_COUNTS = f"""WITH {SCORED_CTES}
SELECT keyword, sentiment, count(*) AS n_lines, count(DISTINCT post_id) + count(*) - count(post_id) AS n_posts
FROM classified GROUP BY ALL"""

#: The exact counts that ``approx_trending_hashtags`` estimates.
HASHTAG_COUNTS = f"""WITH {FEED_CTES}
SELECT hashtag, count(*) AS n FROM (SELECT unnest({HASHTAGS}) AS hashtag FROM resolved) GROUP BY hashtag"""

TRENDING_HASHTAGS = f"""
SELECT row_number() OVER (ORDER BY n DESC, hashtag)::INT AS rank, * FROM ({HASHTAG_COUNTS}) QUALIFY rank <= 10"""

STREAM_SPAM_SCORES = f"WITH {FEED_CTES}, {POST_SPAM_CTES} SELECT * FROM post_scores"

NB_STREAMING_UPDATE = (
    f"WITH {MODEL_CTES} SELECT term, df_pos, df_neg, n_pos, n_neg FROM model"
)

STREAMING_IDF_UPDATE = f"""
SELECT *, ln((1 + n_docs) / (1 + df)) + 1 AS idf
FROM (SELECT term, count(*) AS df, (SELECT count(*) FROM mail_files) AS n_docs FROM ({FULL_TFIDF}) GROUP BY term)"""

LABEL_COUNTS_VIEW = (
    f"WITH {_SPLIT_LABELS_CTE} SELECT label, count(*) AS n FROM pieces GROUP BY label"
)

LABEL_DASHBOARD_JOB = f"""
SELECT row_number() OVER (ORDER BY n DESC, label)::INT AS rank, * FROM ({LABEL_COUNTS_VIEW}) QUALIFY rank <= 10"""

RESUMED_COUNTS = f"WITH {_SPLIT_LABELS_CTE} SELECT keyword, label, count(*) AS n FROM pieces GROUP BY ALL"

#: ``latest_snapshot`` without the ``version`` column, which depends on micro-batch boundaries.
KEYWORD_TOP_LABELS = f"""WITH {_SPLIT_LABELS_CTE}
SELECT keyword, list(label ORDER BY n DESC, label)[:10] AS labels, list(n ORDER BY n DESC)[:10] AS counts,
    max(latest) AS last_received_at
FROM (SELECT keyword, label, count(*) AS n, max(received_utc) AS latest FROM pieces GROUP BY ALL) GROUP BY keyword"""

SNAPSHOT_HISTORY = f"""WITH {_SPLIT_LABELS_CTE},
running AS (
    SELECT batch_id, label, (sum(count(*)) OVER (PARTITION BY label ORDER BY batch_id))::BIGINT AS n
    FROM (SELECT floor(epoch(received_utc) / 3)::BIGINT AS batch_id, label FROM pieces) GROUP BY batch_id, label),
grid AS (SELECT batch_id, unnest((SELECT list(DISTINCT label) FROM running)) AS label
    FROM (SELECT DISTINCT batch_id FROM running))
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, label)::INT AS rank, label, n
FROM grid ASOF JOIN running USING (label, batch_id) QUALIFY rank <= 10"""

"""DuckDB SQL equivalents of the sentiment queries."""

from tonemill.queries.feed_sql import (
    FEED_CTES,
    WATCHLIST_MATCHES,
    WORD_CHARACTER,
    unicode_lower,
)
from tonemill.queries.mail_sql import POST_SPAM_CTES
from tonemill.queries.text_sql import STOP_WORDS, WORD_PATTERN, stream_tokens

HASHTAGS = rf"regexp_extract_all({unicode_lower('full_text')}, '(?:^|[^\pL\pN_])#({WORD_CHARACTER}+)', 1)"


def nb_terms_sql(text: str) -> str:
    """Build a SQL expression that extracts the distinct Naive Bayes terms from ``text``."""
    return f"list_distinct([w FOR w IN regexp_extract_all({unicode_lower(text)}, '{WORD_PATTERN}') IF len(w) >= 3])"


MODEL_CTES = f"""
reviews AS (SELECT review_id, label, {nb_terms_sql("text")} AS terms FROM training_reviews
    WHERE label IN ('positive', 'negative')),
classes AS (SELECT count(*) FILTER (label = 'positive') AS n_pos, count(*) FILTER (label = 'negative') AS n_neg
    FROM reviews),
model AS (
    SELECT *, ln((df_pos + 0.5) / (n_pos + 1)) AS log_p_pos, ln((df_neg + 0.5) / (n_neg + 1)) AS log_p_neg
    FROM (SELECT term, count(*) FILTER (label = 'positive') AS df_pos, count(*) FILTER (label = 'negative') AS df_neg,
              (SELECT n_pos FROM classes) AS n_pos, (SELECT n_neg FROM classes) AS n_neg
          FROM (SELECT label, unnest(terms) AS term FROM reviews) GROUP BY term))"""


def classification_ctes(source: str, text: str) -> str:
    """Build the CTEs for ``classified``, which adds ``sentiment`` to ``source``. Requires a unique ``line_id``."""
    return f"""{MODEL_CTES},
cleaned AS (
    SELECT * EXCLUDE (stop), {stream_tokens(text)} AS tokens FROM (SELECT *, {STOP_WORDS} AS stop FROM {source})),
termed AS (SELECT *, {nb_terms_sql("array_to_string(tokens, ' ')")} AS terms FROM cleaned),
evidence AS (
    SELECT line_id, count(*) AS known, sum(log_p_pos - log_p_neg) AS odds
    FROM (SELECT line_id, unnest(terms) AS term FROM termed) JOIN model USING (term) GROUP BY ALL),
margins AS (
    SELECT *, round((SELECT ln((n_pos + 0.5) / (n_neg + 0.5)) FROM classes) + coalesce(odds, 0), 9) AS margin
    FROM termed LEFT JOIN evidence USING (line_id)),
classified AS (
    SELECT *, CASE WHEN margin > 0 THEN 'Positive' WHEN margin < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment
    FROM margins)"""


def polarity_sql(source: str) -> str:
    """Build a subquery that adds lexicon ``polarity`` to ``source``. Requires ``tokens`` and a unique ``line_id``."""
    return f"""(
    WITH placed AS (
        SELECT *, token IN ('no', 'not', 'n''t', 'never') AS negates
        FROM (SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM {source})
        LEFT JOIN polarity_lexicon ON term = token),
    context AS (
        SELECT *, lead(term) OVER post AS next_term, lag(if(is_modifier, intensity, NULL)) OVER post AS factor,
            coalesce(lag(negates) OVER post OR (lag(is_modifier) OVER post AND lag(negates, 2) OVER post),
                false) AS negated
        FROM placed WINDOW post AS (PARTITION BY line_id ORDER BY pos)),
    means AS (
        SELECT line_id, avg(if(negated, -0.5, 1) * if(factor IS NULL, polarity,
            greatest(-1, least(1, if(negated AND factor != 0, polarity / factor, polarity * factor))))) AS mean
        FROM context WHERE term IS NOT NULL AND NOT (is_modifier AND next_term IS NOT NULL) GROUP BY ALL)
    SELECT * EXCLUDE (mean), round(coalesce(mean, 0), 9) AS polarity FROM {source} LEFT JOIN means USING (line_id))"""


SIGN_LABEL = "CASE WHEN polarity > 0 THEN 'Positive' WHEN polarity < 0 THEN 'Negative' ELSE 'Neutral' END"
_SENTIMENT_COUNT_COLUMNS = """count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral"""
_ALL_POSTS_CTES = f"{FEED_CTES}, {classification_ctes('resolved', 'full_text')}"
#: CTEs that define ``classified`` over the tracked posts.
SCORED_CTES = f"{FEED_CTES}, {classification_ctes('tracked', 'full_text')}"

SENTIMENT_COUNTS_BATCH = f"""WITH {_ALL_POSTS_CTES}
SELECT sentiment, n, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, sentiment)::INT AS rank
FROM (SELECT sentiment, count(*) AS n FROM classified WHERE lang = 'en' GROUP BY ALL)"""

NB_TRAIN = f"""WITH {MODEL_CTES}
SELECT term, df_pos, df_neg, log_p_pos, log_p_neg, (n_pos + 0.5) / (n_pos + n_neg + 1) AS prior_pos FROM model"""

NB_INFORMATIVE_TERMS = f"""WITH {MODEL_CTES},
odds AS (SELECT *, round(log_p_pos - log_p_neg, 9) AS log_odds, if(log_odds > 0, 'positive', 'negative') AS side
    FROM model)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY abs(log_odds) DESC, term)::INT AS rank, term, log_odds,
    df_pos, df_neg
FROM odds WHERE log_odds != 0 QUALIFY rank <= 50"""

CLASSIFY_POSTS = f"""WITH {_ALL_POSTS_CTES}
SELECT line_id, coalesce(known, 0)::INT AS n_known, 1 / (1 + exp(-margin)) AS p_pos, sentiment FROM classified"""

POLARITY_SIGN_LABELS = f"""WITH {_ALL_POSTS_CTES}
SELECT line_id, polarity, {SIGN_LABEL} AS sentiment FROM {polarity_sql("cleaned")}"""

MODEL_AGREEMENT = f"""WITH {SCORED_CTES},
counted AS (SELECT sentiment AS nb_sentiment, {SIGN_LABEL} AS lexicon_sentiment, count(*) AS n
    FROM {polarity_sql("classified")} GROUP BY ALL),
cells AS (
    SELECT *, unnest(['Positive', 'Negative', 'Neutral']) AS lexicon_sentiment
    FROM (SELECT unnest(['Positive', 'Negative', 'Neutral']) AS nb_sentiment))
SELECT nb_sentiment, lexicon_sentiment, coalesce(n, 0) AS n,
    coalesce(n / sum(n) OVER (PARTITION BY nb_sentiment), 0) AS share
FROM cells LEFT JOIN counted USING (nb_sentiment, lexicon_sentiment)"""

EXPORT_SCORED_CSV = f"""WITH {SCORED_CTES}
SELECT sentiment, coalesce(array_to_string(tokens, ' '), '') AS clean_text FROM classified"""

KEYWORD_SENTIMENT_DAILY = f"""WITH {SCORED_CTES},
daily AS (
    SELECT *, (n_positive - n_negative) / (n_positive + n_negative + n_neutral) AS balance
    FROM (SELECT keyword, received_utc::DATE AS received_date, {_SENTIMENT_COUNT_COLUMNS} FROM classified GROUP BY ALL))
SELECT today.*, round(today.balance - yesterday.balance, 9) AS balance_change
FROM daily today LEFT JOIN daily yesterday ON today.keyword = yesterday.keyword
    AND today.received_date = yesterday.received_date + 1"""

WATCHLIST_SENTIMENT = f"""WITH {_ALL_POSTS_CTES}
SELECT rule_id, {_SENTIMENT_COUNT_COLUMNS} FROM ({WATCHLIST_MATCHES}) JOIN classified USING (line_id) GROUP BY rule_id"""

HASHTAG_SENTIMENT = f"""WITH {SCORED_CTES}
SELECT hashtag, {_SENTIMENT_COUNT_COLUMNS} FROM (SELECT sentiment, unnest(list_distinct({HASHTAGS})) AS hashtag FROM classified)
GROUP BY ALL"""

TOP_TERMS_BY_SENTIMENT = f"""WITH {SCORED_CTES}
SELECT keyword, sentiment, row_number() OVER (PARTITION BY keyword, sentiment ORDER BY n DESC, term)::INT AS rank, term,
    n
FROM (SELECT *, count(*) AS n FROM (SELECT keyword, sentiment, unnest(terms) AS term FROM classified) GROUP BY ALL)
QUALIFY rank <= 10"""

REPOST_AMPLIFICATION = f"""WITH {SCORED_CTES},
totals AS (
    SELECT keyword, sentiment, count(*) AS n, count(*) FILTER (is_repost) AS n_reposts,
        count(DISTINCT original_id) AS n_originals
    FROM classified GROUP BY ALL),
leaders AS (
    SELECT * FROM (SELECT keyword, sentiment, original_id, count(*) AS reposts FROM classified
        WHERE original_id IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY keyword, sentiment ORDER BY reposts DESC, original_id) = 1)
SELECT totals.*, original_id AS top_original_id, coalesce(reposts, 0) AS top_reposts
FROM totals LEFT JOIN leaders USING (keyword, sentiment)"""

#: The exact distinct author counts that ``approx_sentiment_authors`` estimates.
EXACT_SENTIMENT_AUTHORS = f"""WITH {SCORED_CTES}
SELECT keyword, sentiment, count(*) AS n, count(DISTINCT user_id) AS authors FROM classified GROUP BY ALL"""

SENTIMENT_WITHOUT_SPAM = f"""WITH {SCORED_CTES}, {POST_SPAM_CTES}
SELECT keyword, sentiment, count(*) FILTER (round(score, 9) < 0.5) AS n_clean,
    count(*) FILTER (round(score, 9) >= 0.5) AS n_spam
FROM classified JOIN post_scores USING (line_id) GROUP BY ALL"""

GEO_SENTIMENT_CLUSTERS = f"""WITH RECURSIVE {SCORED_CTES},
located AS (
    SELECT line_id, sentiment, floor(4 * lon) AS x, floor(4 * lat) AS y, min(line_id) OVER (PARTITION BY x, y) AS cell
    FROM classified WHERE abs(lon) <= 180 AND abs(lat) <= 90),
cells AS (SELECT DISTINCT cell, x, y FROM located),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbor FROM cells a
    JOIN cells b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND abs(a.y - b.y) <= 1),
reached(cell, origin) AS (SELECT cell, cell FROM cells UNION SELECT neighbor, origin FROM reached
    JOIN touching USING (cell))
SELECT area_id, count(DISTINCT cell) AS n_cells, {_SENTIMENT_COUNT_COLUMNS}
FROM located JOIN (SELECT cell, min(origin) AS area_id FROM reached GROUP BY cell) USING (cell) GROUP BY area_id"""

"""DuckDB equivalents of the evaluation queries."""

from tonemill.queries.sentiment_sql import MODEL_CTES, classification_ctes, polarity_sql
from tonemill.queries.text_sql import CSV_CTES, STOP_WORDS, WORD_PATTERN, eval_tokens

_CLASSES = ["positive", "negative", "neutral"]
_RELEVANT_POSTS = "(SELECT * FROM labeled_posts WHERE label NOT IN ('', 'irrelevant'))"


def _predictions_sql(source: str, stop_words_sql: str = STOP_WORDS) -> str:
    return f"""(
    WITH cleaned AS MATERIALIZED (
        SELECT * EXCLUDE (stop), row_number() OVER () AS line_id, {eval_tokens("text")} AS tokens
        FROM (SELECT *, {stop_words_sql} AS stop FROM {source}))
    SELECT * EXCLUDE (line_id, tokens),
        CASE WHEN polarity > 0.4 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS predicted
    FROM {polarity_sql("cleaned")})"""


# Compute the ``per_class`` and ``summary`` metrics from ``outcomes(part, label, predicted)``, grouped by ``part``.
_METRIC_CTES = """
per_class AS (
    SELECT part, label, coalesce(g.n, 0) AS n_gold, coalesce(p.n, 0) AS n_predicted, coalesce(g.right_ones, 0) AS hits,
        if(n_predicted = 0, 0, hits / n_predicted) AS precision_score, if(n_gold = 0, 0, hits / n_gold) AS recall_score,
        2 * hits / (n_predicted + n_gold) AS f1_score
    FROM (SELECT part, label, count(*) AS n, count(*) FILTER (label = predicted) AS right_ones FROM outcomes
        GROUP BY ALL) g
    FULL JOIN (SELECT part, predicted AS label, count(*) AS n FROM outcomes GROUP BY ALL) p USING (part, label)),
summary AS (
    SELECT part, sum(n_gold)::BIGINT AS n, sum(hits) / sum(n_gold) AS accuracy,
        sum(if(label IN ('positive', 'negative', 'neutral'), f1_score, 0)) / 3 AS macro_f1,
        avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall
    FROM per_class GROUP BY part)"""

_CONFUSION_COLUMNS = ", ".join(
    f"count(*) FILTER (label = '{gold}' AND predicted = '{predicted}') AS {gold[:3]}_as_{predicted[:3]}"
    for gold in _CLASSES
    for predicted in _CLASSES
)
_REPORT_SQL = f"SELECT * EXCLUDE (part) FROM summary JOIN (SELECT part, {_CONFUSION_COLUMNS} FROM outcomes GROUP BY part) USING (part)"
_OUTCOMES_CTE = (
    f"outcomes AS (SELECT 0 AS part, * FROM {_predictions_sql(_RELEVANT_POSTS)})"
)

EVALUATE_CORPUS_JOB = f"""WITH {CSV_CTES},
outcomes AS (SELECT 0 AS part, * FROM {_predictions_sql("csv_posts")} WHERE label != 'irrelevant'),
    {_METRIC_CTES} {_REPORT_SQL}"""

EVALUATE_SENTIMENT = f"WITH {_OUTCOMES_CTE}, {_METRIC_CTES} {_REPORT_SQL}"

LEXICON_POLARITY = f"SELECT post_id, label, polarity, predicted FROM {_predictions_sql('labeled_posts')}"

CONFUSION_MATRIX = f"""WITH {_OUTCOMES_CTE},
cells AS (
    SELECT *, unnest({_CLASSES}) AS predicted, unnest([0, 1, 2]) AS predicted_idx
    FROM (SELECT unnest({_CLASSES}) AS label, unnest([0, 1, 2]) AS gold_idx))
SELECT label AS gold, predicted, gold_idx, predicted_idx, count(part) AS n
FROM cells LEFT JOIN outcomes USING (label, predicted) GROUP BY ALL"""

PER_CLASS_METRICS = (
    f"WITH {_OUTCOMES_CTE}, {_METRIC_CTES} SELECT * EXCLUDE (part) FROM per_class"
)

METRICS_BY_TOPIC = f"""WITH outcomes AS (SELECT {{'topic': topic}} AS part, * FROM {_predictions_sql(_RELEVANT_POSTS)}),
    {_METRIC_CTES}
SELECT part.topic, * EXCLUDE (part) FROM summary"""

CLASS_DISTRIBUTION = f"""WITH {_OUTCOMES_CTE}
SELECT 'gold' AS side, label, count(*) AS n FROM outcomes GROUP BY ROLLUP (label)
UNION ALL SELECT 'predicted', predicted, count(*) FROM outcomes GROUP BY ROLLUP (predicted)"""

POLARITY_THRESHOLD_SWEEP = f"""WITH
outcomes AS (
    SELECT [high, low]::INT[] AS part, label,
        CASE WHEN polarity > high / 10 THEN 'positive' WHEN polarity < low / 10 THEN 'negative'
            ELSE 'neutral' END AS predicted
    FROM (SELECT *, unnest(range(-5, 1)) AS low
        FROM (SELECT label, polarity, unnest(range(10)) AS high FROM {_predictions_sql(_RELEVANT_POSTS)}))),
{_METRIC_CTES}
SELECT part[1] AS upper_tenths, part[2] AS lower_tenths, accuracy, macro_f1,
    row_number() OVER (ORDER BY round(macro_f1, 9) DESC, part[1], part[2] DESC)::INT AS rank
FROM summary"""

_STOP_WORDS_WITHOUT_NEGATORS = "(SELECT coalesce(list(word), []) FROM stop_words WHERE word NOT IN ('no', 'not', 'n''t', 'never'))"

NEGATION_STOP_LIST_EFFECT = f"""WITH
standard AS (SELECT text, label, predicted AS usual FROM {_predictions_sql(_RELEVANT_POSTS)}),
outcomes AS (
    SELECT 'standard' AS part, label, usual, usual AS predicted FROM standard
    UNION ALL SELECT 'keep_negators', label, usual, predicted FROM {_predictions_sql("standard", _STOP_WORDS_WITHOUT_NEGATORS)}),
        {_METRIC_CTES}
SELECT part AS stop_list, * EXCLUDE (part)
FROM (SELECT part, count(*) FILTER (usual != predicted) AS n_changed FROM outcomes GROUP BY part)
JOIN summary USING (part)"""

NB_CORPUS_EVALUATION = f"""WITH
judged AS MATERIALIZED (SELECT *, row_number() OVER () AS line_id FROM {_RELEVANT_POSTS}),
    {classification_ctes("judged", "coalesce(text, '')")},
outcomes AS (SELECT 0 AS part, label, lower(sentiment) AS predicted FROM classified), {_METRIC_CTES}
SELECT * EXCLUDE (part) FROM summary"""

NB_CROSS_VALIDATION = f"""WITH {MODEL_CTES},
folded AS (SELECT *, ((review_id % 5 + 5) % 5)::INT AS fold FROM reviews),
training AS (SELECT label, terms, unnest([f FOR f IN range(5) IF f != folded.fold]) AS fold FROM folded),
sizes AS (SELECT fold, count(*) FILTER (label = 'positive') AS n_pos, count(*) FILTER (label = 'negative') AS n_neg
    FROM training GROUP BY fold),
counts AS (
    SELECT fold, term, count(*) FILTER (label = 'positive') AS df_pos, count(*) FILTER (label = 'negative') AS df_neg
    FROM (SELECT fold, label, unnest(terms) AS term FROM training) GROUP BY ALL),
evidence AS (
    SELECT review_id, sum(ln((df_pos + 0.5) / (n_pos + 1)) - ln((df_neg + 0.5) / (n_neg + 1))) AS odds
    FROM (SELECT review_id, fold, unnest(terms) AS term FROM folded) JOIN counts USING (fold, term)
    JOIN sizes USING (fold) GROUP BY ALL),
margins AS (
    SELECT fold, label, round(coalesce(ln((n_pos + 0.5) / (n_neg + 0.5)), 0) + coalesce(odds, 0), 9) AS margin
    FROM folded LEFT JOIN sizes USING (fold) LEFT JOIN evidence USING (review_id))
SELECT fold, count(*) AS n, count(*) FILTER (if(label = 'positive', margin > 0, margin < 0)) AS n_correct,
    count(*) FILTER (margin = 0) AS n_tied, n_correct / n AS accuracy
FROM margins GROUP BY fold"""

LEXICON_GAPS = f"""WITH sided AS (
    SELECT label, list_distinct({eval_tokens("text")}) AS tokens
    FROM (SELECT *, {STOP_WORDS} AS stop FROM labeled_posts WHERE label IN ('positive', 'negative'))),
totals AS (SELECT count(*) FILTER (label = 'positive') AS pos, count(*) FILTER (label = 'negative') AS neg FROM sided),
words AS (
    SELECT word, count(*) FILTER (label = 'positive') AS n_positive, count(*) FILTER (label = 'negative') AS n_negative
    FROM (SELECT label, unnest(tokens) AS word FROM sided)
    WHERE regexp_full_match(word, '{WORD_PATTERN}') AND word NOT IN (SELECT term FROM polarity_lexicon) GROUP BY word),
scored AS (
    SELECT words.*, ln((n_positive + 0.5) / (pos + 1)) - ln((n_negative + 0.5) / (neg + 1)) AS log_odds,
        log_odds / sqrt(1 / (n_positive + 0.5) + 1 / (n_negative + 0.5)) AS z_score
    FROM words, totals)
SELECT word, if(log_odds > 0, 'positive', 'negative') AS side, * EXCLUDE (word)
FROM scored WHERE abs(round(log_odds, 9)) >= 1 AND abs(round(z_score, 9)) >= 1.645"""

"""DuckDB SQL equivalents of the mail queries. The similarity queries compare all pairs, so use only on small tables."""

from tonemill.operators.spam import SPAM_VOCABULARY
from tonemill.queries.feed_sql import WORD_CHARACTER
from tonemill.queries.text_sql import MAIL_TEXTS, STEMMED_CTES

_TERM_CTES = f"""{STEMMED_CTES},
term_counts AS (
    SELECT *, count(*) AS tf
    FROM (SELECT kind, id, unnest(regexp_extract_all(stem, '{WORD_CHARACTER}{{2,}}')) AS term FROM stemmed)
    GROUP BY ALL)"""
_TEXTS_WITH_DICTIONARY = (
    f"{MAIL_TEXTS} UNION ALL SELECT 'dictionary', NULL, phrase FROM spam_dictionary"
)


def _spam_ctes(
    texts_sql: str = _TEXTS_WITH_DICTIONARY, extra_counts_sql: str = ""
) -> str:
    return f"""texts AS ({texts_sql}), {_TERM_CTES},
vocabulary AS (SELECT unnest({list(SPAM_VOCABULARY.terms)}) AS term, unnest(range(16))::INT AS term_idx),
spam_counts AS (
    SELECT * FROM (SELECT * FROM term_counts {extra_counts_sql}) JOIN vocabulary USING (term)
    WHERE term NOT IN ('call', 'out')),
spam_idf AS (
    SELECT *, ln((1 + n_docs) / (1 + df)) + 1 AS idf
    FROM (SELECT term, term_idx, count(*) FILTER (kind != 'post') AS df, (SELECT count(*) + 1 FROM mail_files) AS n_docs
          FROM vocabulary LEFT JOIN spam_counts USING (term, term_idx) GROUP BY term, term_idx)),
spam_weights AS (
    SELECT kind, id, term, tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY kind, id)) AS weight
    FROM spam_counts JOIN spam_idf USING (term)),
shares AS (
    SELECT own.kind, own.id, term, own.weight * coalesce(spam.weight, 0) AS share
    FROM spam_weights own LEFT JOIN (SELECT * FROM spam_weights WHERE kind = 'dictionary') spam USING (term)),
mail_scores AS (
    SELECT mail_id, folder_id, count(term)::INT AS n_terms, coalesce(sum(share), 0) AS score,
        first(term ORDER BY round(share, 9) DESC, term) AS top_term
    FROM mail_files LEFT JOIN shares ON kind = 'mail' AND id = mail_id GROUP BY ALL)"""


#: CTEs that define ``post_scores(line_id, score)``. Must come after ``FEED_CTES``.
POST_SPAM_CTES = f"""{_spam_ctes(_TEXTS_WITH_DICTIONARY + " UNION ALL SELECT 'post', line_id, full_text FROM resolved")},
post_scores AS (
    SELECT line_id, coalesce(sum(share), 0) AS score FROM resolved LEFT JOIN shares ON kind = 'post' AND id = line_id
    GROUP BY ALL)"""

_FULL_VOCABULARY_CTES = """
full_weights AS (
    SELECT mail_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY mail_id)) AS weight
    FROM (SELECT id AS mail_id, term, tf,
              tf * (ln((SELECT 1 + count(*) FROM mail_files) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
          FROM term_counts WHERE kind = 'mail' AND term NOT IN (SELECT word FROM stop_words))),
cosines AS (
    SELECT a.mail_id AS mail_a, b.mail_id AS mail_b, sum(a.weight * b.weight) AS cosine
    FROM full_weights a JOIN full_weights b USING (term) WHERE a.mail_id != b.mail_id GROUP BY ALL)"""
_CORPUS_CTES = f"texts AS ({MAIL_TEXTS}), {_TERM_CTES}, {_FULL_VOCABULARY_CTES}"


def _top_five_neighbors_sql(min_cosine: float) -> str:
    return f"""
SELECT mail_a AS mail_id, row_number() OVER (PARTITION BY mail_a ORDER BY round(cosine, 9) DESC, mail_b)::INT AS rank,
    mail_b AS neighbor_id, cosine
FROM cosines WHERE round(cosine, 9) >= {min_cosine} QUALIFY rank <= 5"""


SPAM_SIMILARITY_JOB = f"""WITH {_spam_ctes()},
members AS (
    SELECT *, count(*) OVER (PARTITION BY folder_id) AS n_docs
    FROM (SELECT folder_id, mail_id FROM mail_files UNION SELECT folder_id, NULL FROM mail_files)),
raw_weights AS (
    SELECT folder_id, mail_id, term,
        tf * (ln((1 + n_docs) / (1 + count(*) OVER (PARTITION BY folder_id, term))) + 1) AS raw
    FROM members JOIN spam_counts ON id IS NOT DISTINCT FROM mail_id),
weights AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY folder_id, mail_id)) AS weight FROM raw_weights)
SELECT folder_id, mail_a, mail_b, sum(product) AS cosine
FROM (SELECT folder_id, a.mail_id AS mail_a, b.mail_id AS mail_b, a.weight * b.weight AS product
      FROM weights a JOIN weights b USING (folder_id, term)
      UNION ALL SELECT folder_id, a.mail_id, b.mail_id, 0 FROM members a JOIN members b USING (folder_id))
GROUP BY ALL"""

SPAM_TERM_COUNTS = (
    f"WITH {_spam_ctes()} SELECT id AS mail_id, term, term_idx, tf FROM spam_counts"
)

SPAM_TERM_IDF = f"WITH {_spam_ctes()} SELECT * FROM spam_idf"

SPAM_TFIDF = f"WITH {_spam_ctes()} SELECT id AS mail_id, term, weight FROM spam_weights"

_WEIGHT_COLUMNS = ", ".join(
    f"coalesce(max(weight) FILTER (term = '{term}'), 0) AS w_{term}"
    for term in SPAM_VOCABULARY.terms
)

SPAM_TFIDF_WIDE = f"""WITH {_spam_ctes()}
SELECT mail_id, {_WEIGHT_COLUMNS}
FROM (SELECT mail_id FROM mail_files UNION ALL SELECT NULL) LEFT JOIN spam_weights ON id IS NOT DISTINCT FROM mail_id
GROUP BY mail_id"""

SPAM_SCORES = f"WITH {_spam_ctes()} SELECT * EXCLUDE (top_term) FROM mail_scores"

WEIGHTED_SPAM_SCORES = f"""WITH
{_spam_ctes(MAIL_TEXTS, "UNION ALL SELECT 'dictionary', NULL, term, if(term = 'pension', 2, 1) FROM vocabulary")}
SELECT mail_id, score FROM mail_scores"""

TOP_SPAM_PER_FOLDER = f"""WITH {_spam_ctes()}
SELECT folder_id, row_number() OVER (PARTITION BY folder_id ORDER BY round(score, 9) DESC, mail_id)::INT AS rank,
    mail_id, score, top_term
FROM mail_scores WHERE score > 0 QUALIFY rank <= 3"""

NEAREST_SPAM_PROFILES = f"""WITH {_spam_ctes()},
cosines AS (
    SELECT a.id AS mail_a, b.id AS mail_b, sum(a.weight * b.weight) AS cosine
    FROM spam_weights a JOIN spam_weights b USING (term) WHERE a.id != b.id GROUP BY ALL) {_top_five_neighbors_sql(0.8)}"""

FULL_TFIDF = f"WITH {_CORPUS_CTES} SELECT * FROM full_weights"

SIMILAR_MAIL_PAIRS = f"WITH {_CORPUS_CTES} SELECT * FROM cosines WHERE mail_a < mail_b AND round(cosine, 9) >= 0.8"

#: The exact nearest neighbors that ``approx_nearest_mails`` approximates.
EXACT_NEAREST_MAILS = f"WITH {_CORPUS_CTES} {_top_five_neighbors_sql(0.5)}"

MAIL_CAMPAIGNS = f"""WITH RECURSIVE {_spam_ctes()}, {_FULL_VOCABULARY_CTES},
links AS MATERIALIZED (SELECT mail_a, mail_b FROM cosines WHERE round(cosine, 9) >= 0.8),
reached(mail_id, origin) AS (
    SELECT mail_id, mail_id FROM mail_files UNION SELECT mail_b, origin FROM reached JOIN links ON mail_a = mail_id)
SELECT mail_id, campaign_id, count(*) OVER campaign AS n_mails, count(DISTINCT folder_id) OVER campaign AS n_folders,
    avg(score) OVER campaign AS mean_score
FROM mail_scores JOIN (SELECT mail_id, min(origin) AS campaign_id FROM reached GROUP BY mail_id) USING (mail_id)
WINDOW campaign AS (PARTITION BY campaign_id)"""

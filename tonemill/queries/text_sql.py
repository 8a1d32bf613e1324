"""DuckDB SQL equivalents of the text queries, with a stemmer implemented independently of the library's."""

from tonemill.queries.feed_sql import FEED_CTES, WORD_CHARACTER, unicode_lower

_NOT_SPACE = r"[^\pZ\x09-\x0D\x1C-\x1F\x{85}]"
WORD_PATTERN = f"{WORD_CHARACTER}+(?:[-''./]{WORD_CHARACTER}+)*"
_TOKEN_PATTERN = rf"{WORD_PATTERN}|\.\.\.|--|{_NOT_SPACE}"
STOP_WORDS = "(SELECT coalesce(list(word), []) AS stop FROM stop_words)"


def _tokenize(text: str) -> str:
    return f"regexp_extract_all({text}, '{_TOKEN_PATTERN}')"


def _mask_text(text: str) -> str:
    urls_masked = rf"regexp_replace({unicode_lower(text)}, '(www\.|https?://){_NOT_SPACE}+', 'URL', 'g')"
    return rf"regexp_replace(regexp_replace({urls_masked}, '@{_NOT_SPACE}+', 'AT_USER', 'g'), '#({_NOT_SPACE}+)', '\1', 'g')"


def _kept(tokens: str, drop_pattern: str) -> str:
    return f"[t FOR t IN {tokens} IF NOT list_contains(stop, t) AND NOT regexp_full_match(t, '{drop_pattern}')]"


def eval_tokens(text: str) -> str:
    """Build SQL that cleans and tokenizes ``text`` for evaluation. The stop word list ``stop`` must be in scope."""
    return _kept(_tokenize(_mask_text(text)), "URL|AT_USER|[[:punct:]]")


def stream_tokens(text: str) -> str:
    """Build SQL that cleans and tokenizes ``text`` for live scoring. The stop word list ``stop`` must be in scope."""
    ascii_text = rf"regexp_replace(replace({_mask_text(text)}, ':', ''), '[^\x00-\x7F]+', ' ', 'g')"
    return _kept(
        rf"regexp_extract_all({ascii_text}, '=(?:p|3|-3)\b|{_TOKEN_PATTERN}')",
        "URL|AT_USER|[[:punct:]]|=p|=3|=-3|xp|x-p",
    )


def _consonant_vowel_pattern(word: str) -> str:
    """Build SQL that maps vowels to ``v`` and consonants to ``c``. Consecutive ``y`` letters alternate between them."""
    partial_pattern = f"'v' || regexp_replace(regexp_replace({word}, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g')"
    resolve_y = "lambda shape, letter: shape || if(letter = 'y', if(shape[-1] = 'c', 'v', 'c'), letter)"
    return f"list_reduce(string_split({partial_pattern}, ''), {resolve_y})[2:]"


def _measure(word: str) -> str:
    return f"len(regexp_extract_all({_consonant_vowel_pattern(word)}, 'vc'))"


def _is_short_word(word: str) -> str:
    return f"(regexp_full_match({_consonant_vowel_pattern(word)}, 'c+vc') AND {word}[-1] NOT IN ('w', 'x', 'y'))"


def _suffix_step(source: str, suffixes: str, condition: str, replacement: str) -> str:
    return f"""(
    SELECT word, if(suffix != '' AND {condition}, base || {replacement}, s) AS s
    FROM (SELECT *, regexp_extract(s, '({suffixes})$') AS suffix, left(s, len(s) - len(suffix)) AS base
        FROM {source}))"""


_STEP_2_ENDING = """CASE WHEN suffix IN ('ational', 'ation', 'ator') THEN 'ate' WHEN suffix = 'tional' THEN 'tion'
    WHEN suffix IN ('enci', 'anci', 'abli') THEN suffix[:3] || 'e' WHEN suffix IN ('izer', 'ization') THEN 'ize'
    WHEN suffix IN ('alli', 'alism', 'aliti') THEN 'al' WHEN suffix = 'eli' THEN 'e'
    WHEN suffix = 'iviti' THEN 'ive' WHEN suffix = 'biliti' THEN 'ble' ELSE suffix[:3] END"""
_STEP_2_SUFFIXES = (
    "ational|tional|enci|anci|izer|abli|alli|entli|eli|ousli|"
    "ization|ation|ator|alism|iveness|fulness|ousness|aliti|iviti|biliti"
)
_STEP_3_ENDING = "if(suffix IN ('ative', 'ful', 'ness'), '', suffix[:2])"
_STEP_4_SUFFIXES = (
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize"
)
_STEP_4_CONDITION = (
    f"{_measure('base')} > 1 AND (suffix != 'ion' OR base[-1] IN ('s', 't'))"
)

# Porter stemmer CTEs that transform ``words(word)`` into ``stems(word, stem)``.
_PORTER_STEP_CTES = f"""
step_1a AS MATERIALIZED (
    SELECT word, CASE WHEN regexp_matches(word, '(ss|i)es$') THEN word[:-3]
        WHEN regexp_matches(word, '[^s]s$') THEN word[:-2] ELSE word END AS s
    FROM words),
step_1b AS MATERIALIZED (
    SELECT word, CASE
        WHEN s LIKE '%eed' THEN if({_measure("s[:-4]")} > 0, s[:-2], s)
        WHEN base = s OR {_consonant_vowel_pattern("base")} NOT LIKE '%v%' THEN s
        WHEN regexp_matches(base, '(at|bl|iz)$') OR {_is_short_word("base")} THEN base || 'e'
        WHEN base[-1] = base[-2] AND {_consonant_vowel_pattern("base")} LIKE '%c' AND base[-1] NOT IN ('l', 's', 'z') THEN base[:-2]
        ELSE base END AS s
    FROM (SELECT *, regexp_replace(s, '(ed|ing)$', '') AS base FROM step_1a)),
step_1c AS MATERIALIZED {_suffix_step("step_1b", "y", _consonant_vowel_pattern("base") + " LIKE '%_c'", "'i'")},
step_2 AS MATERIALIZED {_suffix_step("step_1c", _STEP_2_SUFFIXES, _measure("base") + " > 0", _STEP_2_ENDING)},
step_3 AS MATERIALIZED
    {_suffix_step("step_2", "icate|ative|alize|iciti|ical|ful|ness", _measure("base") + " > 0", _STEP_3_ENDING)},
step_4 AS MATERIALIZED {_suffix_step("step_3", _STEP_4_SUFFIXES, _STEP_4_CONDITION, "''")},
step_5 AS MATERIALIZED {_suffix_step("step_4", "e", _measure("base") + " > 0 AND NOT " + _is_short_word("base"), "''")},
stems AS (
    SELECT word, CASE WHEN len(word) <= 2 THEN word WHEN s LIKE '%ll' AND {_measure("s")} > 1 THEN s[:-2]
        ELSE s END AS stem
    FROM step_5)"""

#: CTEs that transform ``texts(kind, id, text)`` into ``stemmed(kind, id, pos, stem)``, removing stop words.
STEMMED_CTES = f"""
kept AS (
    SELECT kind, id, pos, {unicode_lower("token")} AS word
    FROM (SELECT kind, id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
          FROM (SELECT kind, id, {_tokenize("text")} AS tokens FROM texts))
    WHERE token NOT IN (SELECT word FROM stop_words)),
words AS (SELECT DISTINCT word FROM kept), {_PORTER_STEP_CTES},
stemmed AS (SELECT kind, id, pos, stem FROM kept JOIN stems USING (word))"""
MAIL_TEXTS = "SELECT 'mail' AS kind, mail_id AS id, text FROM mail_files"

_FIELD_PATTERN = r'"(?:[^"]|"")*(?:"[^,\n]*|\z)|[^,\n]*'
_QUOTED_PARTS_PATTERN = r'(?s)^"((?:[^"]|"")*)"?(.*)'

CSV_CTES = rf"""
csv_records AS (
    SELECT file_id, unnest(regexp_extract_all(
        chr(10) || regexp_replace(csv_text, '\r\n?', chr(10), 'g'), '\n((?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*)', 1)) AS record
    FROM corpus_files),
csv_fields AS (
    SELECT file_id, record, [
        if(f LIKE '"%',
           replace(regexp_extract(f, '{_QUOTED_PARTS_PATTERN}', 1), '""', '"') || regexp_extract(f, '{_QUOTED_PARTS_PATTERN}', 2), f)
        FOR f IN regexp_extract_all(',' || record, ',({_FIELD_PATTERN})', 1)] AS fields
    FROM csv_records),
csv_posts AS (
    SELECT file_id, fields[1] AS post_id, fields[2] AS text, fields[3] AS label, fields[4] AS topic
    FROM csv_fields WHERE len(fields) >= 4 AND fields[3] != '')"""

READ_LABELED_CSV = f"WITH {CSV_CTES} SELECT * FROM csv_posts"

REJECTED_CSV_RECORDS = f"""WITH {CSV_CTES}
SELECT file_id, if(len(fields) < 4, 'short', 'unlabeled') AS reason, record
FROM csv_fields WHERE record != '' AND (len(fields) < 4 OR fields[3] = '')"""

READ_MAIL_DOCUMENTS = "SELECT mail_id, folder_id, text, len(text) AS n_chars FROM mail_files WHERE text IS NOT NULL"

TOKENIZE_DOCUMENTS = f"""
SELECT mail_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token
FROM (SELECT mail_id, {_tokenize("text")} AS tokens FROM mail_files)"""

MASK_POST_TEXT = f"SELECT post_id, {_mask_text('text')} AS masked FROM labeled_posts"

STRIP_TEXT_SYMBOLS = r"""
SELECT post_id, replace(text, ':', '') AS no_colons, replace(text, '‚Ä¶', '') AS no_mojibake,
    regexp_replace(text,
        '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}'
        || '\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]',
        '', 'g') AS no_emoji,
    regexp_replace(text, '[^\x00-\x7F]+', ' ', 'g') AS ascii_only
FROM labeled_posts"""

CLEAN_EVAL_TEXT = f"""
SELECT post_id, CASE WHEN text IS NOT NULL THEN coalesce(array_to_string({eval_tokens("text")}, ' '),
    '') END AS clean_text
FROM (SELECT *, {STOP_WORDS} AS stop FROM labeled_posts)"""

CLEAN_STREAM_TEXT = f"""WITH {FEED_CTES}
SELECT line_id, coalesce(array_to_string({stream_tokens("full_text")}, ' '), '') AS clean_text
FROM (SELECT *, {STOP_WORDS} AS stop FROM resolved)"""

STEM_VOCABULARY = f"""WITH
words AS (
    SELECT {unicode_lower("token")} AS word, count(*) AS occurrences
    FROM (SELECT unnest({_tokenize("text")}) AS token FROM mail_files) GROUP BY ALL), {_PORTER_STEP_CTES}
SELECT word, stem, occurrences FROM words JOIN stems USING (word)"""

CLEAN_MAIL_DOCUMENTS = f"""WITH texts AS ({MAIL_TEXTS}), {STEMMED_CTES}
SELECT mail_id, CASE WHEN text IS NOT NULL THEN coalesce(joined, '') END AS clean_text
FROM mail_files LEFT JOIN (SELECT id, string_agg(stem, ' ' ORDER BY pos) AS joined FROM stemmed
    GROUP BY id) ON id = mail_id"""

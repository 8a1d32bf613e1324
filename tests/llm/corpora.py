"""Synthetic documents for the corpus tests."""

import random

from pyspark.sql.functions import create_map, lit

SYLLABLES = "ba ko ri tu men sa lo vi né da or the an un el ish".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words ",
    "nul\x00 and\x0bvertical\x0ctabs\x1c no\xa0break  em　 ideographic\x85 next",
    "日本語のテキスト。\n改行、あり 😀😀 👩‍👩‍👧 𝔘𝔫𝔦 İstanbul ẞ ﬁ é",
    "it's <|endoftext|> a<|endoftext|>\n\n  <s> </s> <unk> don 't  \n 12345 ;\r\n",
    "x" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id doc row node key seed score predicted digest block size item shard slot count order kept "
    "n_tokens fingerprint contaminated term removed_spans _salt"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(words(seed, count))


def replace_words(text, positions, seed="edit"):
    """Return ``text`` with the words at ``positions`` replaced by new ones."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"{seed}x{position}"
    return " ".join(tokens)


def documents(spark, rows):
    """Build a documents DataFrame from texts (numbered from 0) or from (doc_id, text) pairs."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(3)


def edge_case_rows():
    """Return the edge-case texts, a very long text, a row with a null id, and a duplicated row."""
    duplicate = (-7, random_text("repeated", 80))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, random_text("long", 200_000)),
        (None, random_text("nameless", 80)),
        duplicate,
        duplicate,
    ]


def with_conflicting_columns(df):
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        {**extra_columns, "odd.name": lit(1), "tags": create_map(lit("a"), lit(1))}
    )


def assert_preserves_conflicting_columns(result, replaced=()):
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert row["odd.name"] == 1 and row["tags"] == {"a": 1}
    assert [name for name in CONFLICTING_COLUMNS if row[name] != name] == [
        name for name in CONFLICTING_COLUMNS if name in replaced
    ]


def roc_auc(scores, labels):
    """Return the probability that a positive example scores higher than a negative one, counting ties as half."""
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))

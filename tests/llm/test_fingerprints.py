import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tonemill.llm import queries
from tonemill.llm.fingerprints import IMatch, estimate_jaccard
from tonemill.llm.inputs import read_table
from tonemill.plans.limits import BROADCAST_BYTES

TEXTS = [f"everywhere {random_text(seed, 200)}" for seed in range(300)]
MID_FREQUENCY_TERMS = {
    term
    for term, n in Counter(term for text in TEXTS for term in set(text.split())).items()
    if 3 <= n <= 60
}


@pytest.fixture(scope="module")
def imatch(spark):
    return IMatch(documents(spark, TEXTS), min_idf=math.log(5), max_idf=math.log(100))


def estimate_similarities(spark, imatch, pairs):
    fingerprints_df = imatch.with_fingerprints(
        spark.createDataFrame(pairs, "a string, b string"), {"a": "a", "b": "b"}
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            estimate_jaccard(col("a"), col("b"))
        ).collect()
    ]


def test_fingerprint_depends_only_on_term_set_within_idf_range(spark, imatch):
    assert imatch.lexicon.count() == len(MID_FREQUENCY_TERMS)
    lexicon_terms = [
        sorted(MID_FREQUENCY_TERMS & set(text.split())) for text in TEXTS[:20]
    ]
    same_term_pairs = [
        (text, "Unheard-of, " + "! ".join(terms * 2).upper())
        for text, terms in zip(TEXTS, lexicon_terms)
    ]
    assert estimate_similarities(spark, imatch, same_term_pairs) == [1] * 20
    missing_term_pairs = [
        (text, " ".join(terms[1:])) for text, terms in zip(TEXTS, lexicon_terms)
    ]
    assert all(
        0.9 < value < 1
        for value in estimate_similarities(spark, imatch, missing_term_pairs)
    )


def test_estimate_approximates_exact_jaccard_similarity(spark, imatch):
    pairs = [
        (text, " ".join(text.split()[:n_shared] + other.split()[n_shared:]))
        for n_shared in (0, 70, 140)
        for text, other in zip(TEXTS[:150], TEXTS[150:])
    ]
    term_sets = [
        [MID_FREQUENCY_TERMS & set(text.split()) for text in pair] for pair in pairs
    ]
    exact = np.reshape([len(a & b) / len(a | b) for a, b in term_sets], (3, -1))
    estimated = np.reshape(estimate_similarities(spark, imatch, pairs), (3, -1))
    assert estimated.mean(axis=1) == pytest.approx(exact.mean(axis=1), abs=0.06)


def test_texts_without_lexicon_terms_match_only_duplicates(spark, imatch):
    pairs = [
        (None, ""),
        ("everywhere", "everywhere"),
        ("everywhere", "nowhere"),
        ("", "?"),
    ]
    assert estimate_similarities(spark, imatch, pairs) == [1, 1, 0, 0]


@pytest.mark.parametrize(
    "group",
    [
        [replace_words(TEXTS[0], [pos]) for pos in range(150)],
        [TEXTS[0] + "!" * count for count in range(900)],
    ],
    ids=["a third are near-copies", "three quarters have the same terms"],
)
def test_heavily_duplicated_text_stays_similar_to_edited_versions(spark, group):
    rewritten = " ".join(group[0].split()[:134] + TEXTS[1].split()[134:])
    others = [
        group[0].upper().replace(" ", ", "),
        replace_words(group[0], [9]),
        rewritten,
        TEXTS[1],
    ]
    imatch = IMatch(documents(spark, group + TEXTS[1:]))
    reformatted, one_word_edit, one_third_edit, unrelated = estimate_similarities(
        spark, imatch, [(group[0], other) for other in others]
    )
    assert reformatted == 1 and one_word_edit > 0.9 and one_third_edit > 0.3 > unrelated


def test_out_of_lexicon_texts_fall_back_to_their_own_terms(spark, imatch):
    text, other = (
        " ".join(f"{prefix}{i}" for i in range(200)) for prefix in ("rare", "scarce")
    )
    pairs = [
        (text, text.upper().replace(" ", ", ")),
        (text, replace_words(text, [9])),
        (text, other),
    ]
    reformatted, one_word_edit, unrelated = estimate_similarities(spark, imatch, pairs)
    assert reformatted == 1 and 0.9 < one_word_edit < 1 and unrelated == 0


def test_broadcast_and_shuffle_plans_produce_same_fingerprints(spark, set_limit):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *enumerate(TEXTS[:40], 100)])
    )
    broadcast_df = IMatch(docs).with_fingerprints(docs)
    set_limit(BROADCAST_BYTES, 0)
    shuffled_df = IMatch(docs).with_fingerprints(docs)
    assert_rows(
        shuffled_df["doc_id", "fingerprint"],
        broadcast_df["doc_id", "fingerprint"].collect(),
    )
    assert_preserves_conflicting_columns(broadcast_df, replaced=["fingerprint"])
    assert_preserves_conflicting_columns(shuffled_df, replaced=["fingerprint"])


def test_empty_input_returns_no_rows(spark):
    assert (
        IMatch(documents(spark, [])).with_fingerprints(documents(spark, [])).collect()
        == []
    )


def test_query_assigns_same_fingerprint_to_duplicates(spark, data_dir):
    joined_df = queries.document_fingerprints(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    pairs = set(joined_df["text", "fingerprint"].collect())
    assert len(pairs) == len(dict(pairs)) and len(
        set(dict(pairs).values())
    ) > 0.9 * len(pairs)

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    edge_case_rows,
    random_text,
    roc_auc,
    with_conflicting_columns,
)
from tonemill.llm import quality, queries
from tonemill.llm.boosting import BoostedTrees, IsotonicCalibrator, sigmoid
from tonemill.llm.frames import sample_labels
from tonemill.llm.inputs import held_out, read_table
from tonemill.llm.toxicity import fit_toxicity_model


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(2)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = BoostedTrees.fit(features[:2_000], targets[:2_000])
    assert ((trees.margins(features[2_000:]) > 0) == targets[2_000:]).mean() > 0.95


def test_isotonic_pools_violators_and_ties():
    calibrator = IsotonicCalibrator.fit(
        np.array([1, 2, 3, 3, 4, 5.0]), np.array([0, 1, 1, 0, 0, 1]), np.ones(6)
    )
    assert calibrator(np.array([0, 1, 1.5, 2, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ weights)
    fitted = quality.fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted == pytest.approx(weights, abs=0.07)


def test_sample_labels_respects_limit_and_ignores_invalid_labels(spark):
    labels_df = labels(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (3, 0), (4, 0), (99, 1)]
    )
    docs = documents(spark, ["text"] * 5)
    assert_rows(sample_labels(docs, labels_df, 10), [(0, 1), (3, 0), (4, 0)])
    assert sample_labels(docs, labels_df, 2).count() == 2


def test_toxicity_handles_learned_slang_obfuscation_and_direct_address(spark):
    # The insults and the slang word are synthetic test data.
    phrases = [
        ("you are an idiot", 1),
        ("zorblax", 1),
        ("the idiot is a novel", 0),
        ("thank you", 0),
    ]
    texts = [
        f"{random_text(n, 20)} {phrases[n % 4][0]} {random_text(n + 0.5, 20)}"
        for n in range(400)
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        labels(spark, [(n, phrases[n % 4][1]) for n in range(400)]),
    )

    test_phrases = [*phrases, ("ZORBLAX!", 1), ("you are an 1d10t", 1), ("z0rbl@x", 1)]
    rows = [
        (100 + n, f"{random_text(-n - 1.25, 20)} {phrase} {random_text('end', 20)}")
        for n, (phrase, _) in enumerate(test_phrases)
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *edge_case_rows()]))
    classified_df = model.classify(docs)
    expected = [(100 + n, label) for n, (_, label) in enumerate(test_phrases)] + [
        (doc_id, 0) for doc_id, _ in edge_case_rows()
    ]
    assert_rows(
        classified_df.filter("score BETWEEN 0 AND 1")["doc_id", "predicted"], expected
    )
    assert_preserves_conflicting_columns(classified_df, replaced=["score", "predicted"])
    assert_rows(
        model.drop_toxic(docs).select("doc_id"),
        [(doc_id,) for doc_id, label in expected if not label],
    )
    assert model.classify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (0, 0), (1, 1)])
def test_toxicity_score_is_constant_with_fewer_than_two_classes(spark, label, score):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    model = fit_toxicity_model(
        docs, labels(spark, [(doc_id, label) for doc_id, _ in edge_case_rows()])
    )
    scores = [row.score for row in model.classify(docs).select("score").collect()]
    assert scores == pytest.approx([score] * len(edge_case_rows()), abs=0.01)


def test_quality_ranker_learns_from_pairwise_preferences(spark):
    # In text n, a fraction (n % 5) / 5 of the words have junk characters appended.
    texts = [random_text(n, 100).replace(" ", "### ", 20 * (n % 5)) for n in range(200)]
    pairs = [(n, n + 1) for n in range(150) if n % 5 < 4] + [
        (0, 1),
        (None, 1),
        (999, 2),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    ranker = quality.fit_quality_ranker(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    scored_df = docs.filter("doc_id >= 150").withColumn(
        "strength", ranker.strength("text")
    )
    classified_df = quality.threshold_by_quantile(scored_df, 0.4)
    assert_rows(
        classified_df["doc_id", "predicted"],
        [(n, int(n % 5 < 3)) for n in range(150, 200)],
    )
    assert_preserves_conflicting_columns(classified_df, replaced=["score", "predicted"])

    edge_case_df = documents(spark, edge_case_rows()).withColumn(
        "strength", ranker.strength("text")
    )
    edge_case_df = quality.threshold_by_quantile(edge_case_df, 0.5)
    scores = dict(
        edge_case_df.filter("score BETWEEN 0 AND 1")["doc_id", "score"].collect()
    )
    assert scores.keys() == dict(edge_case_rows()).keys() and scores[0] == scores[1]


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.2, 1), (0.3, 1), (0.7, 4), (1, 5)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, dropped):
    scored_df = spark.sql(
        "SELECT double(strength) AS strength FROM VALUES -1, 2, 2, 2, 3 AS rated(strength)"
    )
    assert (
        quality.threshold_by_quantile(scored_df, share)
        .filter("predicted = 0 AND score < 0.5")
        .count()
        == dropped
    )


@pytest.mark.parametrize("texts", [[], [None, "", "some words"]])
def test_quality_without_labels_keeps_all_documents(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert [
        row.predicted for row in queries.quality_scores(spark, str(tmp_path)).collect()
    ] == [1] * len(texts)


@pytest.mark.parametrize(
    ("query", "column", "least_ranking"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_queries_are_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, column, least_ranking
):
    labels_df = read_table(spark, data_dir, "labels")
    result = query(spark, data_dir).select("doc_id", "held_out", "score", "predicted")
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result.collect()
    true_labels = dict(labels_df["doc_id", column].collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in test_rows]) >= 0.95
    )
    assert (
        roc_auc(
            [row.score for row in test_rows],
            [true_labels[row.doc_id] for row in test_rows],
        )
        >= least_ranking
    )

    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(held_out(), 1 - col(column)).otherwise(col(column))
    labels_df.withColumn(column, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(query(spark, str(tmp_path)).select(result.columns), rows)

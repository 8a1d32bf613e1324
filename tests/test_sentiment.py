from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows, table
from tonemill.functions.labels import polarity_label
from tonemill.operators import metrics, reports
from tonemill.operators.cleaning import clean_for_eval
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.three_class import KFoldTrainer, ThreeClassModel
from tonemill.queries import evaluation, sentiment, sentiment_sql


def test_naive_bayes_matches_hand_computed_scores(spark, classifier):
    cases = [
        ("good", 1, 5 / 6, "Positive"),
        ("GOOD good", 1, 5 / 6, "Positive"),
        ("bad fun", 2, 0.375, "Negative"),
        ("good bad", 2, 0.5, "Neutral"),
        ("unseen", 0, 0.5, "Neutral"),
        ("", 0, 0.5, "Neutral"),
        (None, 0, 0.5, "Neutral"),
    ]
    scored = classifier.classify(
        spark.createDataFrame([case[:1] for case in cases], "full_text string")
    )
    assert_rows(scored.select("full_text", "n_known", "p_pos", "sentiment"), cases)
    assert scored.filter("abs(p_pos + p_neg - 1) > 1e-12").isEmpty()


def test_lexicon_polarity_matches_hand_computed_scores(spark, stop_list):
    words = [
        ("great", 1.0, 1.0, False),
        ("good", 0.75, 1.0, False),
        ("bad", -0.75, 1.0, False),
    ]
    lexicon = Lexicon(
        table(
            spark,
            "polarity_lexicon",
            [*words, ("very", 0.25, 1.25, True), ("hardly", 0.1, 0.0, True)],
        )
    )
    cases = [
        ("very good", 0.9375),
        ("very great", 1.0),
        ("very very good", 0.9375),
        ("very dull", 0.25),
        ("never bad", 0.375),
        ("never very good", -0.3),
        ("never hardly good", 0.0),
        ("never so good", 0.75),
        ("not good", 0.75),
        ("great bad", 0.125),
        (None, 0.0),
    ]
    scored = lexicon.predict(
        spark.createDataFrame([case[:1] for case in cases], "text string"), stop_list
    )
    assert_rows(scored.select("text", "polarity"), cases)


def test_polarity_at_thresholds_is_neutral(spark):
    cases = [
        (-0.001, "negative"),
        (0.0, "neutral"),
        (0.4, "neutral"),
        (0.401, "positive"),
    ]
    assert_rows(
        spark.createDataFrame(cases, ["p", "wanted"]).select(
            "p", polarity_label(col("p"))
        ),
        cases,
    )


@pytest.mark.parametrize(
    ("pairs", "summary"),
    [
        (
            [("positive", "positive", 1), ("negative", "negative", 1)],
            (2, 1.0, 2 / 3, 1.0, 1.0),
        ),
        (
            [("positive", "positive", 1), ("Positive", "positive", 1)],
            (2, 0.5, 2 / 9, 0.25, 0.5),
        ),
    ],
    ids=["an absent class lowers only F1", "an unknown gold label is a miss"],
)
def test_macro_averaged_metrics(spark, pairs, summary):
    assert_rows(
        metrics.summary_metrics(
            spark.createDataFrame(pairs, ["gold", "predicted", "n"])
        ),
        [summary],
    )


def test_learned_classifier_beats_majority_class_baseline_on_held_out_posts(
    spark, data_dir
):
    rows = evaluation.learned_post_classifier(spark, data_dir).collect()
    majority_count = max(Counter(row.label for row in rows).values())
    assert (sum(row.label == row.predicted for row in rows) - majority_count) / len(
        rows
    ) > 0.1


def test_learned_classifier_does_not_leak_held_out_labels(spark, stop_list, tmp_path):
    examples = [
        ("lovely day", "positive"),
        ("awful day", "negative"),
        ("a table", "neutral"),
        (None, "neutral"),
    ]

    def make_trainer(relabel):
        rows = [
            (i, text, "negative" if relabel and i % 5 == 0 else label, None)
            for i, (text, label) in enumerate(examples * 15, -30)
        ]
        return KFoldTrainer(
            clean_for_eval(table(spark, "labeled_posts", rows), stop_list)
        )

    baseline_trainer = make_trainer(relabel=False)
    predictions = baseline_trainer.held_out_predictions()
    assert predictions.filter("label IS DISTINCT FROM predicted").isEmpty()
    relabeled = make_trainer(relabel=True).held_out_predictions()
    assert_rows(
        *(
            df.filter("fold = 0").select("post_id", "predicted").collect()
            for df in (relabeled, predictions)
        )
    )

    baseline_trainer.model().save(str(tmp_path))
    unseen = spark.createDataFrame(
        [(["so", "lovely"],), (["awful"],), (None,)], "tokens array<string>"
    )
    assert [
        row.predicted
        for row in ThreeClassModel.load(spark, str(tmp_path)).predict(unseen).collect()
    ] == [
        "positive",
        "negative",
        "neutral",
    ]


def test_approx_distinct_author_counts_are_within_tolerance(spark, data_dir, run_sql):
    estimates = {
        row[:3]: row.authors
        for row in sentiment.approx_sentiment_authors(spark, data_dir).collect()
    }
    _, exact = run_sql(sentiment_sql.EXACT_SENTIMENT_AUTHORS, data_dir)
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )

    high_cardinality_df = spark.range(300_000).selectExpr(
        "id % 2 AS keyword",
        "'Neutral' AS sentiment",
        "if(id % 2 = 0, id, NULL) AS user_id",
    )
    estimates = dict(
        reports.approx_distinct_authors(high_cardinality_df)
        .select("keyword", "authors")
        .collect()
    )
    assert estimates == pytest.approx({0: 150_000, 1: 0}, rel=0.03)

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tonemill.llm.inputs import SCHEMAS
from tonemill.sources.tables import write_table

ITEM = random_text("item", 25)
PASSAGE = random_text("passage", 70)
# The insults are synthetic test data.
LABELLED_DOCS = [
    (n, f"{random_text(n, 60)} {'you stupid idiot' * (n % 4 == 0)}")
    for n in range(100, 300)
]
INJECTED_DOCS = {
    400: f"{random_text('rude', 80)} you stupid idiot",
    401: random_text("original", 200),
    402: random_text("original", 200),
    403: replace_words(random_text("original", 200), [20, 120]),
    404: f"{random_text('first', 90)} {PASSAGE}",
    405: f"{PASSAGE} {random_text('second', 90)}",
    406: f"{random_text('leak', 50)} {replace_words(ITEM, [7, 16])}",
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in LABELLED_DOCS]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    rows = [*edge_case_rows(), *LABELLED_DOCS, *INJECTED_DOCS.items()]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes, texts, changes_by_stage = docs.dtypes, dict(rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        assert_preserves_conflicting_columns(docs)
        before, texts = texts, dict(docs["doc_id", "text"].collect())
        changes_by_stage[name] = before.keys() - texts.keys(), {
            doc_id for doc_id in texts if texts[doc_id] != before[doc_id]
        }
    assert changes_by_stage == {
        "toxicity": ({*range(100, 300, 4), 400}, set()),
        "near_dedup": ({402, 403}, set()),
        "substring_dedup": (set(), {405}),
        "decontamination": ({406}, set()),
    }
    encoded = corpus_pipeline.encoding(spark, docs, folder)
    assert encoded.selectExpr("count_if(sample = 0)", "every(round_trip)").first() == (
        len(texts),
        True,
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [([], set()), (list(INJECTED_DOCS.items())[1:], {401, 404, 405})]
)
def test_pipeline_encodes_documents_that_pass_all_stages(spark, folder, rows, kept):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == kept

import pytest

from tests.llm.corpora import documents
from tonemill.llm.stages import run_resumable


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    documents(spark, ["a", "b", None, ""]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    started_stages = []

    def run_pipeline(**conditions):
        def make_stage(name):
            def filter_docs(spark, docs, data_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, filter_docs

        started_stages.clear()
        return run_resumable(
            spark, [*map(make_stage, conditions)], str(tmp_path), f"{tmp_path}/output"
        ).collect()

    with pytest.raises(Exception, match="interrupted"):
        run_pipeline(
            present="text IS NOT NULL",
            filled="assert_true(text != '', 'interrupted') IS NULL",
        )
    report = run_pipeline(present="text IS NOT NULL", filled="text != ''", none="false")
    assert started_stages == ["filled", "none"]
    assert [row[:2] for row in report] == [("present", 3), ("filled", 2), ("none", 0)]
    assert {row.text for row in spark.read.parquet(report[1].path).collect()} == {
        "a",
        "b",
    }

    report = run_pipeline(
        present="text IS NOT NULL", inserted="text != 'a'", filled="text != ''"
    )
    assert started_stages == ["inserted", "filled"] and report[-1].rows == 1

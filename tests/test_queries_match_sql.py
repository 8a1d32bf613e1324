"""Check that each query matches the DuckDB reference statement of the same name, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import assert_rows
from tests.query_columns import QUERY_SCHEMAS
from tonemill.cli import discover_queries
from tonemill.plans.limits import BLOCK_ROWS, BROADCAST_BYTES, LITERAL_WORDS

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
#: Expected row counts for queries that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "class_distribution": 2,
    "confusion_matrix": 9,
    "evaluate_corpus_job": 1,
    "evaluate_sentiment": 1,
    "model_agreement": 9,
    "nb_corpus_evaluation": 1,
    "negation_stop_list_effect": 2,
    "polarity_threshold_sweep": 60,
    "spam_term_idf": 16,
    "spam_tfidf_wide": 1,
}


@pytest.fixture(scope="module")
def finished():
    return {}


@pytest.fixture
def run_query(spark, request, finished):
    """Return a function that runs a query and returns its dtypes and rows.

    Small queries spend most of their time waiting, so all parametrized cases of a test run concurrently.
    """

    def collect(name, input_dir):
        result = QUERIES[name](spark, input_dir)
        return result.dtypes, result.collect()

    def run(name, input_dir):
        if request.function not in finished:
            cases = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.obj is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                finished[request.function] = {
                    case: pool.submit(collect, case, input_dir) for case in cases
                }
        return finished[request.function][name].result()

    return run


@pytest.fixture
def compare(run_query, run_sql):
    def assert_matches_sql(name, input_dir):
        expected_columns, expected_rows = run_sql(SQL_STATEMENTS[name], input_dir)
        dtypes, rows = run_query(name, input_dir)
        assert expected_rows
        assert [column for column, _ in dtypes] == expected_columns
        assert_rows(rows, expected_rows)

    return assert_matches_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(compare, data_dir, name):
    compare(name, data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(compare, odd_dir, name):
    compare(name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "lexicon_polarity",
        "watchlist_matches",
        "live_sentiment_job",
        "clean_mail_documents",
        "full_tfidf",
    ],
)
def test_matches_sql_with_broadcast_disabled(compare, odd_dir, set_limit, name):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(LITERAL_WORDS, 0)
    compare(name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "spam_similarity_job",
        "similar_mail_pairs",
        "mail_campaigns",
        "nearest_spam_profiles",
    ],
)
def test_matches_sql_with_groups_split_into_many_blocks(
    compare, odd_dir, set_limit, name
):
    set_limit(BLOCK_ROWS, 3)
    compare(name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_schema_and_row_count_on_empty_tables(run_query, empty_dir, name):
    dtypes, rows = run_query(name, empty_dir)
    assert ", ".join(map(" ".join, dtypes)) == QUERY_SCHEMAS[name]
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)

"""Tests for physical query plans and the helpers that bound task size."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id

from tests.helpers import assert_rows, feed, post
from tonemill.cli import discover_queries
from tonemill.operators import posts
from tonemill.plans import lookup as lookups
from tonemill.plans.grouped import map_groups, build_schema
from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import BROADCAST_BYTES
from tonemill.plans.lookup import LookupTable
from tonemill.plans.ranking import number_rows
from tonemill.plans.scratch import (
    checkpoint_root,
    materialize,
    scratch_folder,
    scratch_scope,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scoring_parses_json_once_without_shuffle_or_python_udfs(
    spark, classifier, plan_of
):
    lines = materialize(feed(spark, [post("spark good")]))
    plan = plan_of(
        classifier.classify(posts.tracked_posts(posts.parse_lines(lines))).filter(
            "sentiment = 'Positive'"
        )
    )
    assert plan.count("from_json(StructField(values") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "_buckets" not in plan, "the model must not be copied into the rows"


@pytest.mark.parametrize(
    "name",
    [
        "watchlist_matches",
        "model_agreement",
        "spam_scores",
        "similar_mail_pairs",
        "pair_distances",
        "snapshot_history",
    ],
)
def test_queries_use_only_equi_joins(spark, odd_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, odd_dir))
    assert (
        "CartesianProduct" not in plan
        and "NestedLoop" not in plan
        and "_buckets" not in plan
    )


def test_filters_and_projections_are_pushed_down_to_scan(spark, data_dir, plan_of):
    scan = next(
        line
        for line in plan_of(
            discover_queries()["per_class_metrics"](spark, data_dir)
        ).splitlines()
        if "labeled_posts" in line
    )
    assert (
        "PushedFilters: [Not(In(label" in scan
        and "struct<text:string,label:string>" in scan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, set_limit, how):
    set_limit(BROADCAST_BYTES, 0)
    set_limit("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hot_key = 5_000 if how == "left_anti" else 1
    fact_df = spark.range(6_000).selectExpr(
        "id",
        f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id % 7 > 0 THEN id % 500 END AS key",
    )
    dim_df = spark.range(300).selectExpr("id AS key", "string(id) AS name")
    joined = lookup_join(fact_df, dim_df, "key", how)
    assert_rows(joined, fact_df.join(dim_df, "key", how).collect())
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize(
    "limit", [0, 1_000, 1 << 20], ids=["joined", "keys in use probed", "probed"]
)
def test_lookup_preserves_order_duplicates_and_empty_rows(spark, set_limit, limit):
    set_limit(BROADCAST_BYTES, limit)
    lookup = LookupTable(
        spark.range(100).selectExpr("'w' || id AS word", "id"), "word", col("id")
    )
    cases = [
        (["w2", "x", "w1", "w3", "y", "w2"], [2, None, 1, 3, None, 2]),
        ([None], [None]),
        ([], []),
        (None, None),
    ]
    cases += [(["w1", "x"], [1, None])] * 5
    df = spark.createDataFrame([case[:1] for case in cases], "words array<string>")
    assert_rows(lookup.attach(df, col("words"), "values"), cases)


def test_lookup_joins_only_rare_keys_when_used_keys_exceed_broadcast_limit(
    spark, set_limit
):
    set_limit(BROADCAST_BYTES, 1_000)
    lookup = LookupTable(
        spark.range(100).selectExpr("'w' || id AS word", "id"), "word", col("id")
    )
    cases = [([f"w{i}", "w1", "x"], [i, 1, None]) for i in range(100)]
    df = spark.createDataFrame([case[:1] for case in cases], "words array<string>")
    assert_rows(lookup.attach(df, col("words"), "values"), cases)


@pytest.mark.parametrize("limit", [1_000, 1 << 20], ids=["large table", "small table"])
def test_later_batches_do_not_aggregate_or_shuffle_full_lookup_table(
    spark, set_limit, monkeypatch, plan_of, limit
):
    set_limit(BROADCAST_BYTES, limit)
    monkeypatch.delattr(lookups, "salted_join")
    lookup = LookupTable(
        spark.range(100).selectExpr("'w' || id AS word", "id"), "word", col("id")
    )
    for batch_id in range(4):
        with scratch_scope():
            result = lookup.attach(spark.range(1), array(lit(f"w{batch_id}")), "values")
            plan = plan_of(result)
            assert (
                batch_id == 0
                or "collect_list" not in plan
                or "LeftSemi, BuildRight" in plan
            )
            assert_rows(result, [(0, [batch_id])])


def test_row_numbers_are_contiguous_across_range_partitions(spark, set_limit):
    set_limit("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1_000).selectExpr("id < 900 AS big", "-id AS value")
    expected = [(True, -i, 899 - i, 900) for i in range(900)] + [
        (False, -i, 999 - i, 100) for i in range(900, 1_000)
    ]
    assert_rows(number_rows(df, ["big"], ["value"], "number"), expected)


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, set_limit):
    set_limit("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(900).selectExpr("floor(sqrt(id)) AS key", "id")

    def compute_group_sizes(groups):
        yield groups.rows.take(groups.starts).append_column(
            "size", pa.array(groups.sizes)
        )

    result = map_groups(
        df,
        ["key"],
        "id",
        compute_group_sizes,
        build_schema(df, df.columns, "size bigint"),
    )
    assert_rows(result, [(key, key * key, 2 * key + 1) for key in range(30)])


def test_scratch_folder_is_under_checkpoint_root_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        path = scratch_folder(spark)
        assert (
            path.startswith(checkpoint_root(spark))
            and Path(path.removeprefix("file:")).is_dir()
        )
    assert not Path(path.removeprefix("file:")).exists()


def test_checkpoint_root_requires_shared_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(yarn_session)

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length

from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tonemill.llm import queries
from tonemill.llm.inputs import read_table
from tonemill.llm.sharding import karmarkar_karp_partition, with_shards, write_shards


def shard_by_text(docs, num_shards, **options):
    return with_shards(
        docs, num_shards, octet_length("text"), col("text"), col("doc_id"), **options
    )


def assert_contiguous_slots_and_colocated_groups(rows, group_col):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def test_karmarkar_karp_matches_known_partitions():
    # Greedy assignment to the least-loaded partition would give 17 and 13.
    assert np.bincount(
        karmarkar_karp_partition([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]
    ).tolist() == [16, 14]
    assert np.bincount(
        karmarkar_karp_partition([8, 7, 6, 5, 4], 3), [8, 7, 6, 5, 4]
    ).tolist() == [11, 11, 8]


@given(st.lists(st.integers(0, 1_000), max_size=60), st.integers(1, 9))
def test_load_imbalance_never_exceeds_largest_item(sizes, num_partitions):
    loads = np.bincount(
        karmarkar_karp_partition(sizes, num_partitions), sizes, num_partitions
    )
    assert len(loads) == num_partitions and np.ptp(loads) <= max(sizes, default=0)


def test_multilevel_sharding_balances_skewed_groups(spark, either_plan):
    rng = random.Random(4)
    texts = [
        f"{number}".ljust(int(rng.lognormvariate(4, 1))) for number in range(3_000)
    ] + ["hot" * 10] * 1_500
    rows = shard_by_text(documents(spark, texts), 4, task_items=100).collect()
    assert_contiguous_slots_and_colocated_groups(rows, "text")
    loads = np.bincount([row.shard for row in rows], [len(row.text) for row in rows])
    assert len(rows) == len(texts) and len(loads) == 4 and np.ptp(loads) <= 10


def test_edge_case_assignments_are_independent_of_input_order(
    spark, either_plan, tmp_path
):
    sharded = shard_by_text(
        with_conflicting_columns(documents(spark, edge_case_rows())), 20
    )
    assert_preserves_conflicting_columns(sharded, replaced=["shard", "slot"])
    write_shards(sharded, f"{tmp_path}/shards")
    rows = (
        spark.read.parquet(f"{tmp_path}/shards")
        .select("doc_id", "text", "shard", "slot")
        .collect()
    )
    assert_contiguous_slots_and_colocated_groups(rows, "text")
    assert_rows(
        shard_by_text(documents(spark, edge_case_rows()[::-1]).repartition(5), 20), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(documents(spark, []), 8).collect() == []


def test_query_balances_shards_by_bytes(spark, data_dir):
    result = queries.balanced_shards(spark, data_dir)
    assert [
        dtype for _, dtype in result.dtypes
    ] == "bigint bigint bigint string int bigint int".split()
    rows = result.collect()
    texts = [
        (row.doc_id, row.text.encode())
        for row in read_table(spark, data_dir, "documents").collect()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots_and_colocated_groups(rows, "text_crc32")
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(8)) and max(loads.values()) <= 1.001 * min(
        loads.values()
    )

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tonemill.llm import near_duplicates, queries, queries_sql
from tonemill.llm.minhash import MinHash
from tonemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from tonemill.plans.limits import BLOCK_ROWS


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows, threshold):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(
        [
            doc_id
            for doc_id in shingle_sets
            if doc_id is not None and shingle_sets[doc_id]
        ],
        2,
    ):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id, _ in rows
    ]


def near_duplicate_corpus():
    rng = random.Random(5)
    chain = [random_text("chain", 150)]
    for step in range(25):
        chain.append(
            replace_words(chain[-1], rng.sample(range(150), 1 + step % 3), step)
        )
    variants = [
        replace_words(random_text("flood", 140), rng.sample(range(140), 1 + i % 3), i)
        for i in range(60)
    ]
    boilerplate = [
        f"{random_text('footer', 120)} {random_text(i, 2 + i)}" for i in range(30)
    ]
    duplicates = [random_text("copy", 30)] * 10 + [
        random_text("copy", 30).title().replace(" ", "\n\t")
    ]
    texts = [
        *chain,
        *variants,
        *boilerplate,
        *duplicates,
        "a b c",
        "A  B C",
        "a b c d",
        "É",
        "é",
        "",
        "",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 100), *edge_case_rows(), (None, random_text("copy", 30))]


def test_components_match_brute_force_across_many_blocks(spark, set_limit, either_plan):
    set_limit(BLOCK_ROWS, 6)
    rows = near_duplicate_corpus()
    rows_with_id = [row for row in rows if row[0] is not None]
    expected_null_id_rows = [
        (None, len(shingles(text)), None, True)
        for doc_id, text in rows
        if doc_id is None
    ]
    result = near_duplicate_components(
        with_conflicting_columns(documents(spark, rows)), MinHash(0.85)
    )
    assert_rows(
        result, brute_force_components(rows_with_id, "0.85") + expected_null_id_rows
    )


def test_similarity_threshold_is_inclusive(spark):
    # Sharing 17 of 20 shingles is exactly 0.85; 16 of 19 is just below it.
    rows = [
        random_text("at", 24),
        random_text("at", 21),
        random_text("below", 23),
        random_text("below", 20),
    ]
    result = near_duplicate_components(documents(spark, rows), MinHash(0.85))
    assert_rows(
        result,
        [(0, 20, 0, True), (1, 17, 0, False), (2, 19, 2, True), (3, 16, 3, True)],
    )


def test_tile_count_is_linear_for_large_near_duplicate_group(
    spark, set_limit, monkeypatch
):
    set_limit(BLOCK_ROWS, 10)
    tile_counts = []
    original_links_in_tiles = near_duplicates._links_in_tiles

    def spy_links_in_tiles(texts, blocked, tiles, minhash):
        tile_counts.append(tiles.count())
        return original_links_in_tiles(texts, blocked, tiles, minhash)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    variants = [
        replace_words(random_text("flood", 300), [i % 300], i) for i in range(1_000)
    ]
    assert (
        near_duplicate_components(documents(spark, variants)).filter("kept").count()
        == 1
    )
    assert sum(tile_counts) < 1_000, "all pairs of its 100 blocks would be 5,000"


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text("original", 200)
    rows = [
        (3, replace_words(text, [9])),
        (2, text),
        (2, text),
        (4, text),
        (5, None),
        (6, None),
        (None, text),
    ]
    result = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result.select("doc_id", "text"), [(2, text), (5, None), (6, None), (None, text)]
    )
    assert_preserves_conflicting_columns(result)


def test_signature_collision_rate_matches_independent_permutations():
    minhash = MinHash()
    texts = [
        text
        for seed in range(400)
        for text in (random_text(seed, 104), random_text(seed, 84))
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.7)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.12)
    assert collisions.min() >= minhash.min_matches == 79


def test_rejects_threshold_too_low_for_signatures():
    with pytest.raises(ValueError):
        MinHash(threshold=0.05)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(queries_sql.NEAR_DUPLICATES_SQL).fetchall()
    result = queries.near_duplicates(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows(result, expected)

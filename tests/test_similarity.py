import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import collect_list, spark_partition_id

from tests import brute_force
from tests.helpers import assert_rows, table
from tonemill.operators import neighbors, similarity, spam
from tonemill.operators.cleaning import clean_documents
from tonemill.operators.floods import top_k_pairs_within_components
from tonemill.operators.graph import component_roots, with_components
from tonemill.operators.neighbors import nearest_vectors
from tonemill.operators.similarity import SimilarityIndex
from tonemill.operators.tfidf import Corpus
from tonemill.plans.limits import BLOCK_ROWS, BROADCAST_BYTES, CELL_PIVOTS, TASK_ROWS
from tonemill.plans.tiling import assign_blocks
from tonemill.queries import clusters, inputs, mail, mail_sql


def test_spam_scores_match_hand_computed_values(spark, stop_list, tmp_path):
    texts = [
        "free free money",
        "clicked offers",
        "lunch today",
        "call number money",
        None,
    ]
    term_counts = spam.term_counts(
        clean_documents(
            table(
                spark, "mail_files", [(i, 0, text) for i, text in enumerate(texts[:4])]
            ),
            stop_list,
        )
    )
    dictionary = spam.dictionary_counts(
        table(spark, "spam_dictionary", ["Free money", "click offer"]), stop_list
    )
    model = spam.SpamModel.fit(term_counts, dictionary)
    model.save(spark, f"{tmp_path}/model")
    assert spam.SpamModel.load(spark, f"{tmp_path}/model") == model

    scored = model.score_texts(
        spark.createDataFrame([(text,) for text in texts], "body string"),
        stop_list,
        "body",
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [0.646546, 0.736305, 0, 0.240489, 0], abs=1e-6
    )


def test_score_quantiles_are_within_rank_error(spark, data_dir):
    scores = sorted(row.score for row in mail.spam_scores(spark, data_dir).collect())
    quantiles = mail.spam_score_quantiles(spark, data_dir).collect()
    assert [(row.pct, row.n) for row in quantiles] == [
        (pct, len(scores)) for pct in (25, 50, 75, 90, 95, 99)
    ]
    for pct, n, score in quantiles:
        assert score in [
            value
            for rank, value in enumerate(scores, 1)
            if abs(rank - n * pct / 100) <= 1
        ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_nearest_mails(spark, run_sql, request, folder):
    folder = request.getfixturevalue(folder)
    _, exact = run_sql(mail_sql.EXACT_NEAREST_MAILS, folder)
    index = SimilarityIndex(
        Corpus.build(
            inputs.cleaned_mails(spark, folder), inputs.stop_list(spark, folder)
        )
    )
    assert_rows(index.nearest(k=5, min_cosine=0.5), exact)

    true_cosines = {
        (mail_id, neighbor): cosine for mail_id, _, neighbor, cosine in exact
    }
    actual = {
        (row.mail_id, row.neighbor_id): row.cosine
        for row in mail.approx_nearest_mails(spark, folder).collect()
    }
    hits = [
        pair
        for pair, cosine in actual.items()
        if cosine == pytest.approx(true_cosines.get(pair))
    ]
    assert len(hits) >= 0.9 * len(exact) and min(actual.values()) >= 0.5


def test_finds_neighbors_just_above_threshold(spark, tmp_path):
    def make_text(pair_id, ending):
        return " ".join(
            [
                *(f"both{pair_id}x{i}" for i in range(11)),
                *(f"{ending}{pair_id}x{i}" for i in range(8)),
                ending,
            ]
        )

    texts = [
        make_text(pair_id, ending)
        for pair_id in range(50)
        for ending in ("hello", "regards")
    ]
    mails = table(spark, "mail_files", [(i, 0, text) for i, text in enumerate(texts)])
    mails.write.parquet(f"{tmp_path}/mail_files.parquet")
    table(spark, "stop_words", []).write.parquet(f"{tmp_path}/stop_words.parquet")
    actual = mail.approx_nearest_mails(spark, str(tmp_path)).filter(
        "cosine BETWEEN 0.5 AND 0.55"
    )
    assert_rows(
        actual.select("mail_id", "neighbor_id"), [(i, i ^ 1) for i in range(100)]
    )


def max_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def no_broadcasts(set_limit):
    set_limit(BROADCAST_BYTES, 0)
    set_limit("spark.sql.autoBroadcastJoinThreshold", -1)
    set_limit("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_vector_join_spreads_hot_key_across_partitions(spark, stop_list, no_broadcasts):
    mails = table(
        spark, "mail_files", [(i, 0, f"free offer word{i // 2}") for i in range(400)]
    )
    index = SimilarityIndex(Corpus.build(clean_documents(mails, stop_list), stop_list))
    for columns in ("ab", "ba"):
        skewed_pairs = spark.range(400).selectExpr("id div 1000", "id").toDF(*columns)
        assert max_partition_share(index._with_vectors(skewed_pairs)) < 0.4


def test_nearest_mails_are_exact_in_large_near_duplicate_group(
    spark, run_sql, set_limit, empty_dir, tmp_path
):
    # Synthetic mails: a third are one template plus two words from a small pool, and some others contain half of it.
    rng = np.random.default_rng(0)
    template = [f"offer{i}x" for i in range(60)]
    near_duplicates = [
        [*template, *(f"name{i}x" for i in rng.choice(12, 2, replace=False))]
        for _ in range(50)
    ]
    others = [
        [*template[: 30 * (i < 8)], f"topic{i // 2}x", f"own{i}x"] for i in range(100)
    ]
    mails = table(
        spark,
        "mail_files",
        [(i, 0, " ".join(words)) for i, words in enumerate(near_duplicates + others)],
    )
    folder = shutil.copytree(empty_dir, tmp_path / "data")
    pq.write_table(mails.toArrow(), folder / "mail_files.parquet")
    set_limit(BLOCK_ROWS, 12)
    actual = mail.approx_nearest_mails(spark, str(folder)).select(
        "mail_id", "rank", "neighbor_id", "cosine"
    )
    assert_rows(actual, run_sql(mail_sql.EXACT_NEAREST_MAILS, folder)[1])


def test_large_component_emits_bounded_pairs_without_skew(spark, set_limit):
    set_limit(BLOCK_ROWS, 100)
    vector = "array(-1L, id) AS term_id", "array(0.8D, 0.6D) AS weight"
    pairs = top_k_pairs_within_components(
        spark.range(600).selectExpr("id", "id div 600 AS component", *vector), 3, 0.5
    )
    rows = pairs.select("a", "b", spark_partition_id().alias("task")).collect()
    assert {(a, b) for a in range(3) for b in range(a + 1, 600)} <= {
        row[:2] for row in rows
    }
    assert len(rows) <= 600 * 3 * 6 and max(
        Counter(row.task for row in rows).values()
    ) < 0.4 * len(rows)


def test_block_query_join_spreads_large_cell_across_partitions(
    spark, set_limit, no_broadcasts
):
    set_limit(BLOCK_ROWS, 10)
    vectors = spark.range(400).selectExpr(
        "array(cos(id / 400), sin(id / 400)) AS vector", "id", "id div 1000 AS cell"
    )
    joined = neighbors._join_blocks_with_queries(
        assign_blocks(vectors, ["cell"], "id"), np.array([[1.0, 0.0]]), 6, 0.8
    )
    assert max_partition_share(joined) < 0.4


def test_splits_only_large_cells(spark, set_limit, no_broadcasts):
    set_limit(BLOCK_ROWS, 20)
    vectors = spark.range(410).selectExpr(
        "array(cos(id / 400), sin(id / 400)) AS vector", "id", "id div 400 AS cell"
    )
    split_df, _ = neighbors._split_cells(assign_blocks(vectors, ["cell"], "id"))
    cells = [
        sorted(row.ids)
        for row in split_df.groupBy("cell")
        .agg(collect_list("id").alias("ids"))
        .collect()
    ]
    assert sorted(member for cell in cells for member in cell) == list(range(410))
    assert list(range(400, 410)) in cells and max(map(len, cells)) <= 60


@pytest.mark.parametrize("pivots", [1_000, 4], ids=["one level", "three levels"])
def test_nearest_vectors_across_many_cells(spark, set_limit, pivots):
    set_limit(BLOCK_ROWS, 20)
    set_limit(CELL_PIVOTS, pivots)
    counts = np.random.default_rng(0).poisson(0.6, size=(700, 6))
    counts[::3] = counts[0]
    vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    cosines = (vectors @ vectors.T).round(9)
    expected = []
    for i, row in enumerate(cosines):
        top_k = [
            j
            for j in np.argsort(-row, kind="stable").tolist()
            if j != i and row[j] >= 0.8
        ][:5]
        expected += [(i, rank, j, float(row[j])) for rank, j in enumerate(top_k, 1)]
    assert_rows(
        nearest_vectors(
            spark.createDataFrame(list(enumerate(vectors.tolist())), ["id", "vector"]),
            5,
            0.8,
        ),
        expected,
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_folder_mail_clusters(spark, run_sql, request, folder):
    folder = request.getfixturevalue(folder)
    statement = f"SELECT folder_id, wide.* FROM ({mail_sql.SPAM_TFIDF_WIDE}) wide JOIN mail_files USING (mail_id)"
    vectors_by_folder = defaultdict(dict)
    for folder_id, mail_id, *vector in run_sql(statement, folder)[1]:
        vectors_by_folder[folder_id][mail_id] = vector
    expected = [
        (mail_id, folder_id, *cluster)
        for folder_id, mails in vectors_by_folder.items()
        for mail_id, *cluster in brute_force.with_cluster_size_rows(
            brute_force.cut(mails, "average")
        )
    ]
    assert_rows(clusters.folder_mail_clusters(spark, folder), expected)


@pytest.fixture(scope="module")
def few_words(spark, stop_list):
    """Return the index and cosine matrix of synthetic mails whose vocabulary is so small that most pairs share terms."""
    term_mask = np.random.default_rng(4).permuted(
        np.tile(np.arange(24) < 7, (1_500, 1)), axis=1
    )
    texts = [" ".join(f"word{i}x" for i in np.flatnonzero(row)) for row in term_mask]
    mails = table(spark, "mail_files", [(i, 0, text) for i, text in enumerate(texts)])
    vectors = term_mask * (
        np.log((len(term_mask) + 1) / (term_mask.sum(axis=0) + 1)) + 1
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors @ vectors.T - np.eye(len(term_mask))).round(9)
    return (
        SimilarityIndex(Corpus.build(clean_documents(mails, stop_list), stop_list)),
        cosines,
    )


def test_nearest_does_not_shuffle_false_positive_candidates(
    few_words, set_limit, shuffling
):
    set_limit(TASK_ROWS, 2_000)
    index, cosines = few_words
    actual, shuffle_size = shuffling(lambda: index.nearest(k=5, min_cosine=0.75))
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :5].tolist()
    ranked = [
        (i, rank, j, cosines[i, j].item())
        for i, row in enumerate(top_k)
        for rank, j in enumerate(row, 1)
    ]
    assert_rows(actual, [row for row in ranked if row[-1] >= 0.75])
    assert shuffle_size < 1_000 * len(cosines)


@pytest.mark.parametrize(
    "block_rows", [1_000, 50], ids=["no crowded terms", "crowded terms"]
)
def test_linked_groups_does_not_shuffle_false_positive_candidates(
    few_words, set_limit, shuffling, block_rows
):
    set_limit(BLOCK_ROWS, block_rows)
    index, cosines = few_words
    actual, shuffle_size = shuffling(lambda: index.linked_groups(0.8))
    min_ids = {component: member for member, component in sorted(actual, reverse=True)}
    roots = component_roots(*np.nonzero(cosines >= 0.8), len(cosines))
    assert_rows(
        [(member, min_ids[component]) for member, component in actual],
        enumerate(roots.tolist()),
    )
    assert shuffle_size < 1_000 * len(cosines)


def test_similar_pairs_does_not_shuffle_false_positive_candidates(
    few_words, set_limit, shuffling
):
    set_limit(TASK_ROWS, 1_000)
    index, cosines = few_words
    actual, shuffle_size = shuffling(lambda: index.similar_pairs(0.8))
    assert_rows(
        actual,
        [
            (a, b, cosines[a, b].item())
            for a, b in np.argwhere(np.triu(cosines) >= 0.8).tolist()
        ],
    )
    assert shuffle_size < 1_000 * len(cosines)


def build_corpus(spark, stop_list, texts):
    mails = table(spark, "mail_files", [(i, 0, text) for i, text in enumerate(texts)])
    return Corpus.build(clean_documents(mails, stop_list), stop_list)


def test_large_vocabulary_shuffles_only_rare_terms(
    spark, stop_list, set_limit, shuffling
):
    # Synthetic mails: 60 draws from 200 common words, plus a rare word shared with exactly one other mail.
    rng = np.random.default_rng(0)
    texts = [
        " ".join([*(f"word{j}x" for j in rng.choice(200, 60)), f"rare{i // 2}x"])
        for i in range(2_000)
    ]
    corpus = build_corpus(spark, stop_list, texts)
    expected, baseline_shuffle_size = shuffling(corpus.weights)
    set_limit(BROADCAST_BYTES, 20_000)
    actual, over_limit_shuffle_size = shuffling(corpus.weights)
    assert_rows(actual, expected)
    assert over_limit_shuffle_size < 1.5 * baseline_shuffle_size


def test_vectors_are_not_reshuffled_on_read(few_words, no_broadcasts, shuffling):
    index, cosines = few_words
    vectors = index._vectors_without(index._copies.filter("id % 2 = 1"))
    actual, shuffle_size = shuffling(lambda: vectors)
    assert sorted(row.id for row in actual) == list(range(0, len(cosines), 2))
    assert shuffle_size == 0


@pytest.fixture(scope="module")
def two_campaigns(spark, stop_list):
    """Return the index and cosine matrix of synthetic mails, each one of two templates plus two extra words."""
    term_mask = np.zeros((800, 100), bool)
    for i, row in enumerate(term_mask):
        row[[*range(i % 2, 60, 2), 60 + i // 2 % 20, 80 + i // 40]] = True
    term_mask = term_mask[[*range(800), *[0] * 30, *[2] * 5, 3]]
    vectors = term_mask * (
        np.log((len(term_mask) + 1) / (term_mask.sum(axis=0) + 1)) + 1
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    texts = [" ".join(f"word{i}x" for i in np.flatnonzero(row)) for row in term_mask]
    return SimilarityIndex(build_corpus(spark, stop_list, texts)), (
        vectors @ vectors.T - np.eye(len(term_mask))
    ).round(9)


def test_campaign_edge_count_is_linear_in_mail_count(two_campaigns, monkeypatch):
    index, cosines = two_campaigns
    edge_counts = []

    def spy_with_components(df, node, edges):
        edge_counts.append(edges.count())
        return with_components(df, node, edges)

    monkeypatch.setattr(similarity, "with_components", spy_with_components)
    actual = index.linked_groups(0.7).collect()
    min_ids = {component: member for member, component in sorted(actual, reverse=True)}
    roots = component_roots(*np.nonzero(cosines >= 0.7), len(cosines))
    assert_rows(
        [(member, min_ids[component]) for member, component in actual],
        enumerate(roots.tolist()),
    )
    assert len(min_ids) == 2 and max(edge_counts) < len(cosines)


def test_pairs_of_mails_with_few_duplicates_are_not_shuffled(two_campaigns, shuffling):
    index, cosines = two_campaigns
    actual, shuffle_size = shuffling(lambda: index.similar_pairs(0.7))
    assert_rows(
        actual,
        [
            (a, b, cosines[a, b].item())
            for a, b in np.argwhere(np.triu(cosines) >= 0.7).tolist()
        ],
    )
    assert len(actual) > 100 * len(cosines) and shuffle_size < 1_000 * len(cosines)


def test_duplicates_keep_all_pairs_with_single_row_blocks(
    spark, stop_list, set_limit, no_broadcasts
):
    set_limit(BLOCK_ROWS, 1)
    # Synthetic mails: two similar texts with duplicates, a third without, and an unrelated one.
    texts = [
        *["free cash offer"] * 7,
        *["free free cash offer"] * 2,
        "free cash cash offer",
        "lunch today",
    ]
    actual = SimilarityIndex(build_corpus(spark, stop_list, texts)).similar_pairs(0.8)
    assert_rows(actual.select("a", "b"), [(a, b) for b in range(10) for a in range(b)])


def test_similar_pairs_limits_vector_scans_and_materializes_one_per_mail_table(
    spark, stop_list, monkeypatch
):
    # Synthetic mails: each shares one word with the next, and the last is a duplicate of the second.
    corpus = build_corpus(
        spark, stop_list, [f"word{i}x word{i + 1}x" for i in [*range(200), 1]]
    )
    original_write = DataFrameWriter.parquet
    input_files = []
    row_counts = []

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        input_files.append(set(writer._df.inputFiles()))
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    index = SimilarityIndex(corpus)
    assert_rows(index.similar_pairs(0.8), [(1, 200, 1.0)])
    assert [count for count in row_counts if count > 2] == [201]
    assert sum(files >= set(index._vectors.inputFiles()) for files in input_files) <= 4


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_similar_pairs_handles_empty_texts_and_null_or_duplicate_ids(
    spark, stop_list, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    # Synthetic mails. The two rows with id 3 count as one mail, which duplicates the first two.
    duplicates = [(1, "free cash"), (2, "free cash"), (3, "free"), (3, "cash")]
    others = [
        (4, None),
        (5, None),
        (6, ""),
        (7, "the"),
        (None, "lunch"),
        (9, "dinner"),
        (9, "dinner"),
    ]
    mails = table(
        spark,
        "mail_files",
        [(mail_id, 0, text) for mail_id, text in duplicates + others],
    )
    index = SimilarityIndex(Corpus.build(clean_documents(mails, stop_list), stop_list))
    assert_rows(index.similar_pairs(0.8), [(1, 2, 1.0), (1, 3, 1.0), (2, 3, 1.0)])

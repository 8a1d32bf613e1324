import random
import re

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
from tonemill.llm import decontamination, queries
from tonemill.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tonemill.llm.inputs import read_table


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def terms(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_overlaps(text, item):
    """Return whether, at any alignment, a 13-term window has at least 11 matches (all terms for shorter items)."""
    text, item = terms(text), terms(item)
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + pos < len(text) and text[offset + pos] == term
            for pos, term in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 13]) >= min(11, len(item))
            for start in range(len(item))
        ):
            return True
    return False


def test_overlaps_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    items = [
        random_text(f"item{length}", length) for length in (6, 7, 10, 11, 13, 14, 20)
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        edited_item = replace_words(
            item, rng.sample(range(len(item.split())), rng.randrange(5))
        )
        texts.append(
            f"{random_text(seed, rng.randrange(6))} {edited_item} {random_text(seed + 0.5, rng.randrange(6))}"
        )
    expected = [
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if brute_force_overlaps(text, item)
    ]
    assert 30 < len(expected) < 120
    assert_rows(
        find_benchmark_overlaps(documents(spark, texts), benchmark(spark, items))[
            "doc_id", "item_id"
        ],
        expected,
    )


def test_keeps_edge_case_rows_and_detects_reformatted_leaks(spark, monkeypatch):
    # A filter this small is saturated, so every seed passes it.
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    item = random_text("item", 30)
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, None),
            (4, ""),
            (None, random_text("other", 15)),
        ],
    )
    leaks = [
        (50, "«" + item.upper().replace(" ", ",\n— ") + "»"),
        (None, f"{item} {random_text('other', 15)}"),
    ]
    fragments = [(60, " ".join(item.split()[:8])), (61, " ".join(item.split()[8:16]))]
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *fragments, *leaks])
    )

    flagged_df = flag_contaminated(docs, items)
    assert_rows(
        flagged_df.filter("contaminated").select("doc_id", "n_items"),
        [(50, 2), (None, 3)],
    )
    assert_preserves_conflicting_columns(flagged_df, replaced=["contaminated"])
    monkeypatch.undo()
    clean_df = drop_contaminated(docs, items)
    assert_rows(clean_df.select("doc_id", "text"), [*edge_case_rows(), *fragments])
    assert_preserves_conflicting_columns(clean_df)


def test_reports_every_item_sharing_a_quoted_passage(spark, either_plan):
    passage = random_text("reading", 80)
    items = benchmark(
        spark, [f"{passage} {random_text(question, 10)}" for question in range(3)]
    )
    docs = documents(
        spark, [" ".join(passage.split()[20:50]), random_text("clean", 30)]
    )
    overlaps_df = find_benchmark_overlaps(docs, items)
    assert_rows(
        overlaps_df["doc_id", "item_id", "first_hit", "last_hit", "n_hits"],
        [(0, i, 0, 23, 65) for i in range(3)],
    )
    assert_rows(flag_contaminated(docs, items)["doc_id", "n_items"], [(0, 3), (1, 0)])


def test_items_shorter_than_every_mask_require_full_match(spark, either_plan):
    # The items are synthetic. The last one tokenizes to one term per clause.
    items = [" ".join(f"item{n}term{pos}" for pos in range(n)) for n in range(1, 7)] + [
        "山上有几棵树，河里有几条鱼。"
    ]
    contaminated = [
        f"{random_text(n, n)} {item.upper()} {random_text(n + 0.5, 6 - n)}"
        for n, item in enumerate(items)
    ] + [items[2]]
    clean = [
        replace_words(items[5], [3]),
        items[4].rsplit(" ", 1)[0],
        "item2term0",
        "item2term1",
    ]
    docs, items = documents(spark, contaminated + clean), benchmark(spark, items)
    assert_rows(
        find_benchmark_overlaps(docs, items)["doc_id", "item_id"],
        [*((n, n) for n in range(7)), (7, 2)],
    )
    assert_rows(drop_contaminated(docs, items), list(enumerate(clean, 8)))


def test_handles_empty_documents_or_benchmark(spark):
    texts = [random_text(1, 40)]
    assert drop_contaminated(documents(spark, texts), benchmark(spark, [])).count() == 1
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, texts)).collect() == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(masks=("1111111", "111010111"))


def test_query_flags_documents_quoting_the_benchmark(spark, data_dir):
    items = [
        " ".join(terms(row.text))
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(terms(row.text))
        for row in read_table(spark, data_dir, "documents").collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.contaminated_documents(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert all(
        any(brute_force_overlaps(texts[doc_id], item) for item in items)
        for doc_id in flagged_ids - exact_match_ids
    )

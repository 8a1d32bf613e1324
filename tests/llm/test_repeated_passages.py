import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tonemill.llm import queries
from tonemill.llm.inputs import read_table
from tonemill.llm.repeated_passages import (
    _GEAR_TABLE,
    Chunker,
    gear_hashes,
    remove_repeated_passages,
)
from tonemill.llm.texts import TextBatch

WORDS = st.text("abé", min_size=1, max_size=3)


def ngrams(text, n):
    words = text.encode().split()
    return {
        hash(tuple(words[start : start + n])) for start in range(len(words) - n + 1)
    }


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=4))
def test_gear_hash_resets_for_each_text(texts):
    expected = []
    for text in texts:
        rolling_hash = 0
        for byte in text:
            expected.append(
                rolling_hash := ((rolling_hash << 1) + int(_GEAR_TABLE[byte])) % 2**16
            )
    assert gear_hashes(TextBatch.of(pa.array(texts))).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(WORDS, min_size=51, max_size=51),
    st.lists(st.lists(WORDS, max_size=15), min_size=4, max_size=4),
)
def test_shared_passage_yields_common_digest(passage, padding):
    texts = [
        " ".join(padding[0] + passage + padding[1]),
        "\n".join(padding[2] + passage + padding[3]),
    ]
    first, second = Chunker().digests(pa.array(texts)).to_pylist()
    assert set(first) & set(second)


@settings(deadline=None)
@given(
    st.text("a{é語😀", min_size=408, max_size=408),
    st.lists(st.text("a語 ", max_size=30), min_size=4, max_size=4),
)
def test_shared_408_bytes_without_whitespace_yield_common_digest(characters, padding):
    passage = next(
        characters[:end] for end in range(409) if len(characters[:end].encode()) >= 408
    )
    texts = [padding[0] + passage + padding[1], padding[2] + passage + padding[3]]
    first, second = Chunker().digests(pa.array(texts)).to_pylist()
    assert set(first) & set(second)


def test_removes_passage_without_whitespace_at_character_boundaries(spark):
    # Synthetic text made of random CJK ideographs.
    def random_ideographs(seed, count):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x9FA0), k=count))
        )

    passage = random_ideographs("passage", 400)
    separator = "=" * 150
    shared_parts = [passage, passage, passage[:60], separator, separator]
    texts = [
        random_ideographs(n, 40 + n) + part + random_ideographs(n + 0.5, 40)
        for n, part in enumerate(shared_parts)
    ]
    rows = (
        remove_repeated_passages(documents(spark, [*texts, texts[0]]))
        .orderBy("doc_id")
        .collect()
    )
    [(start, end)] = rows[1].removed_spans
    removed = texts[1].encode()[start:end].decode()
    assert removed in passage and len(removed) >= 370
    assert [row.text for row in rows] == [
        texts[0],
        texts[1].replace(removed, ""),
        *texts[2:],
        "",
    ]


def test_insertion_changes_only_nearby_chunks():
    texts = TextBatch.of(pa.array([random_text(1, 2_000)]))
    lengths = np.diff(Chunker().cuts(texts, texts.words()))
    assert lengths.max() <= 10 and len(set(lengths)) > 5
    before, after = (
        Chunker()
        .digests(
            pa.array(
                [random_text(1, 2_000), f"three new words {random_text(1, 2_000)}"]
            )
        )
        .to_pylist()
    )
    assert len(set(before) - set(after)) <= 4


def test_keeps_repeated_passage_only_in_first_document(spark, either_plan):
    passage = random_text("passage", 60)
    line = random_text("line", 23)
    rng = random.Random(3)
    overlapping_texts = [
        f"{random_text(n, rng.randrange(40))} {passage}\n{random_text(-n - 0.5, 30)}"
        for n in range(40)
    ]
    clean_texts = [f"{random_text(n, 30)} x{n} {line} y{n}" for n in range(50, 60)] + [
        " ".join([random_text("refrain", 60)] * 3)
    ]
    rows = [
        *enumerate(overlapping_texts, 100),
        *enumerate(clean_texts, 200),
        *edge_case_rows(),
        (None, passage),
        (300, clean_texts[0]),
    ]
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    assert_preserves_conflicting_columns(result, replaced=["removed_spans"])

    actual = result.select("doc_id", "text", "removed_spans").collect()
    expected_unchanged = [row for row in rows if row[0] not in (*range(101, 140), 300)]
    assert_rows(
        [row[:2] for row in actual if not row.removed_spans], expected_unchanged
    )
    for doc_id, text, [(start, end)] in (row for row in actual if row.removed_spans):
        original = dict(rows)[doc_id].encode()
        assert text.encode() == original[:start] + original[end:]
        removed = original[start:end].decode().strip()
        assert (
            text == ""
            if doc_id == 300
            else removed in passage and len(removed.split()) >= 30
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_removes_all_long_repeats_and_only_repeats(spark, data_dir):
    originals = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.repeated_passages(spark, data_dir).orderBy("doc_id").collect()
    assert len(rows) == len(originals) and any(row.changed for row in rows)
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for row in rows:
        original = originals[row.doc_id]
        assert row.removed_bytes == len(original.encode()) - len(row.text.encode())
        assert seen_long_ngrams.isdisjoint(ngrams(row.text, 51))
        for start, end in row.removed_spans:
            assert ngrams(original.encode()[start:end].decode(), 24) & seen_short_ngrams
        seen_long_ngrams |= ngrams(original, 51)
        seen_short_ngrams |= ngrams(original, 24)

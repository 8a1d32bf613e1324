import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tonemill.llm import queries, token_counts
from tonemill.llm.arrays import slices_by_weight
from tonemill.llm.inputs import read_table, tokenizer_path
from tonemill.llm.token_counts import with_token_counts

TEXT_FRAGMENTS = [
    *"ab Z  \n\n\r\t'sé中。▁\xa0\x85 　́.1😀",
    "'ll",
    "<|endoftext|>",
    "<s>",
    " the",
]


@cache
def library_count(tokenizer_name):
    if tokenizer_name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(tokenizer_name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected_rows(rows, tokenizer_name, limit):
    counts = [
        (doc_id, len((text or "").encode()), library_count(tokenizer_name)(text or ""))
        for doc_id, text in rows
    ]
    return [(*row, row[2] > limit) for row in counts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_unsplit_texts(spark, name, monkeypatch):
    monkeypatch.setattr(token_counts, "_SPLIT_BYTES", 50_000)
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(5_000)
    ]
    rows = [*edge_case_rows(), *enumerate(fuzzed_texts, 100)]
    result = with_token_counts(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path(name), limit=5
    )
    assert_rows(
        result.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        expected_rows(rows, name, 5),
    )
    assert_preserves_conflicting_columns(result, replaced=["n_tokens"])


def test_query_counts_tokens_for_every_document(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    result = queries.token_counts(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_rows(result, expected_rows(rows, "byte_bpe_50k.json", 1024))


def test_empty_input_returns_no_rows(spark):
    assert (
        with_token_counts(
            documents(spark, []), tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    row = (
        with_token_counts(invalid_df, tokenizer_path("byte_bpe_50k.json"))
        .select("n_bytes", "n_tokens")
        .first()
    )
    assert row == (3, library_count("byte_bpe_50k.json")("a�b"))


def test_batches_are_balanced_by_weight():
    weights = np.array([1] * 500 + [60] * 10 + [0] * 5)
    batches = slices_by_weight(weights, 200)
    assert np.array_equal(
        np.concatenate([weights[batch] for batch in batches]), weights
    )
    assert all(120 <= weights[batch].sum() <= 260 for batch in batches)


@pytest.mark.parametrize("seed", range(4))
def test_long_texts_without_whitespace_are_split_before_punctuation(seed):
    fragments = [
        *"日本語のテキスト한글ab1é😀",
        *"。、！,./+=\"'",
        "'s",
        "'re",
        "<|endoftext|>",
        "\t",
        "　",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60_000)),
        "x" * 20_000,
        "a.b",
        None,
    ]
    path = tokenizer_path("byte_bpe_50k.json")
    vocabulary = token_counts._Vocabulary.read(path)
    reference_tokenizer = Tokenizer.from_file(path)
    parts = vocabulary.parts(texts[0])
    assert "".join(parts) == texts[0] and max(map(len, parts)) < 5_000
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    counter = token_counts._TokenCounter(vocabulary)
    assert (
        counter(pa.array(texts)).to_pylist()
        == counter(pa.array(texts)).to_pylist()
        == expected
    )

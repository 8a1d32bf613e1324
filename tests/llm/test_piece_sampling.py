import math
import struct
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tonemill.llm import queries
from tonemill.llm.inputs import read_table, tokenizer_path
from tonemill.llm.piece_lattice import PieceModel
from tonemill.llm.piece_sampling import PieceSampler, decode_pieces


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.content)


def all_segmentations(text, model, library, alpha):
    """Map every possible segmentation of ``text`` to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if not library.is_unknown(piece_id := library.piece_to_id(suffix[:length])):
                yield from ((piece_id, *tail) for tail in segment(suffix[length:]))

    weights = {
        ids: math.exp(alpha * model.log_probs[list(ids)].sum())
        for ids in segment(library.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(sampler, library, text, n_trials):
    _, columns = sampler.sample(
        pa.array([text] * n_trials), np.arange(n_trials), library
    )
    return [tuple(ids) for ids in columns["ids"].to_pylist()], columns


def test_large_sample_size_returns_every_segmentation_once(model, library):
    probs = all_segmentations("the  cat.", model, library, 0.5)
    paths, columns = draw_samples(
        PieceSampler(model, samples=1_000), library, "the  cat.", 1
    )
    assert sorted(paths) == sorted(probs)
    assert np.exp(columns["log_prob"]) == pytest.approx([probs[path] for path in paths])
    assert not columns["log_inclusion"].any()


def write_unigram_model(folder, scores):
    """Write a synthetic unigram model without byte fallback as a hand-encoded protobuf, then load it."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(surface, score, piece_type):
        return encode_field(
            1,
            encode_field(1, surface.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type = 1, 2
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(
            encode_piece(surface, score, normal_type)
            for surface, score in scores.items()
        ),
    ]
    (folder / "unigram.model").write_bytes(
        b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))
    )
    model = PieceModel.read(str(folder / "unigram.model"))
    return model, SentencePieceProcessor(model_proto=model.content)


@pytest.mark.parametrize(
    "fraction", [0.25, 0], ids=["fractional scores", "whole scores"]
)
def test_unigram_sampling_uses_model_probabilities(tmp_path, fraction):
    scores = {
        "▁": -4,
        "a": -3,
        "b": -5,
        "é": -6,
        "ab": -2,
        "▁a": -1,
        "▁ab": -7,
        "bé": -3,
    }
    model, library = write_unigram_model(
        tmp_path, {piece: score - fraction for piece, score in scores.items()}
    )
    nbest = library.nbest_encode_as_ids("abé ab", 100)
    weights = {tuple(ids): math.exp(sum(map(library.get_score, ids))) for ids in nbest}
    paths, columns = draw_samples(
        PieceSampler(model, samples=100, alpha=1), library, "abé ab", 1
    )
    assert sorted(paths) == sorted(weights) and all(columns["round_trip"].to_pylist())
    assert np.exp(columns["log_prob"]) == pytest.approx(
        [weights[path] / sum(weights.values()) for path in paths]
    )


def test_oov_character_maps_to_unknown_piece_without_byte_fallback(tmp_path):
    model, library = write_unigram_model(tmp_path, {"▁": -1.5, "a": -2.5})
    [path], columns = draw_samples(PieceSampler(model), library, "a😀a", 1)
    assert list(path) == library.encode("a😀a") and columns[
        "round_trip"
    ].to_pylist() == [False]
    assert model.decode(np.array(path), np.array([0, len(path)])).to_pylist() == [
        library.decode(list(path)).encode()
    ]


def test_bpe_ranks_are_converted_to_probabilities(model):
    assert np.exp(model.log_probs).sum() == pytest.approx(1)


def test_distribution_matches_sampling_without_replacement(model, library):
    n_trials = 8_000
    probs = all_segmentations("an ox", model, library, 0.1)
    paths, columns = draw_samples(
        PieceSampler(model, samples=3, alpha=0.1), library, "an ox", n_trials
    )
    expected = Counter()
    for a, b, c in permutations(probs, 3):
        prob = (
            probs[a] * probs[b] / (1 - probs[a]) * probs[c] / (1 - probs[a] - probs[b])
        )
        expected.update({(0, a): prob, (1, b): prob, (2, c): prob})
    observed = Counter(zip(columns["sample"].tolist(), paths))
    assert all(
        abs(observed[key] / n_trials - prob) < 4 * math.sqrt(prob / n_trials)
        for key, prob in expected.items()
    )
    # Weighting samples by inverse inclusion probability gives an unbiased estimate of the total probability.
    assert np.exp(
        columns["log_prob"] - columns["log_inclusion"]
    ).sum() / n_trials == pytest.approx(1, abs=0.025)


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = PieceSampler(model).encode(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    rows = encoded_df.withColumn("decoded", decode_pieces("ids", model)).collect()
    texts = dict(edge_case_rows())
    assert all(
        row.round_trip
        and row.decoded == library.decode(row.ids) == (texts[row.doc_id] or "")
        for row in rows
    )
    assert all(row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0 for row in rows)
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in rows}
    )
    assert distinct_counts == {**dict.fromkeys(texts, 3), 0: 1, 1: 1, 2: 2}
    assert sum(row.doc_id == -7 for row in rows) == 6


def test_sampling_is_deterministic_for_key_and_seed(spark, model):
    rows = [(key, random_text(key % 2, 60)) for key in range(20)]
    encoded = PieceSampler(model).encode(documents(spark, rows)).collect()
    assert_rows(
        PieceSampler(model).encode(documents(spark, rows[::-1]).repartition(7)), encoded
    )
    reseeded = PieceSampler(model, seed=1).encode(documents(spark, rows)).collect()
    assert len({tuple(row.ids) for row in encoded + reseeded}) == 120


def test_decoding_matches_sentencepiece(spark, model, library):
    text = " two  spaces\n😀 ▁ é"
    id_rows = [
        (library.encode(text),),
        ([1, *library.encode(text), 2],),
        ([],),
        ([3 + 0xFF],),
    ]
    decoded = (
        spark.createDataFrame([*id_rows, (None,)], "ids array<int>")
        .select(decode_pieces("ids", model))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        *(library.decode(ids) or "" for [ids] in id_rows),
        None,
    ]
    assert not any(
        draw_samples(PieceSampler(model), library, text, 1)[1]["round_trip"].to_pylist()
    )


def test_empty_input_returns_no_rows(spark, model):
    assert PieceSampler(model).encode(documents(spark, [])).collect() == []


def test_query_encodes_every_document(spark, data_dir):
    summary_df = queries.sampled_segmentations(spark, data_dir).selectExpr(
        "count_if(sample = 0)", "every(round_trip)"
    )
    assert summary_df.first() == (
        read_table(spark, data_dir, "documents").count(),
        True,
    )

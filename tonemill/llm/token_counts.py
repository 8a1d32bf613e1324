"""Exact token counts, computed within each task without materializing tokens in Spark.

Texts are split at boundaries that no token crosses. Fragments are deduplicated and encoded in batches
of roughly equal byte size, so a long text needs no more memory than many short ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tonemill.llm.arrays import reduce_rows, slices_by_weight
from tonemill.llm.texts import TextBatch, make_text_udf

_SPLIT_BYTES = 4 << 20
_CALL_BYTES = 16 << 10
_PART_CHARACTERS = 4 << 10
_REMEMBERED_BYTES = 8 << 20

# Non-ASCII code points that a tokenizer may merge with a following space: whitespace and SentencePiece's space marker.
_WIDE_BLANKS = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
# Pipeline steps in a ``tokenizers`` config that process each word independently.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
_WORDWISE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
# ASCII alphanumerics, kana, ideographs and Hangul. A byte-level tokenizer never merges them with this punctuation.
_ALPHANUMERIC = "0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣"
_MARKS = '!"()+,./:;=?、。！，？'


@dataclass(frozen=True)
class _Vocabulary:
    """The contents of a tokenizer file, and the characters before which a text can safely be split."""

    content: bytes
    is_sentencepiece: bool
    separators: str
    marks: str = ""

    @classmethod
    def read(cls, path: str) -> _Vocabulary:
        content = Path(path).read_bytes()
        suffix = Path(path).suffix
        if suffix == ".json":
            config = json.loads(content)
            return cls(
                content,
                False,
                " \n" if _splits_on_whitespace(config) else "",
                _separator_punctuation(config),
            )
        if suffix == ".model":
            return cls(content, True, " " if _has_word_boundary_prefix(content) else "")
        raise ValueError(
            f"Expected a tokenizers .json or a SentencePiece .model file, not {path}"
        )

    def parts(self, fragment: str) -> list[str]:
        """Split a long fragment without separators, such as Chinese prose or minified data, before punctuation."""
        if not self.marks:
            return [fragment]
        boundary = f"(?<=[{_ALPHANUMERIC}])(?=[{re.escape(self.marks)}])"
        return re.findall(
            rf".{{{_PART_CHARACTERS},}}?{boundary}|.+", fragment, re.DOTALL
        )

    def encoder(self) -> Callable[[list[str]], list]:
        if self.is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )


def _splits_on_whitespace(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    is_byte_level = pre_tokenizer["type"] == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        all(step["type"] in _WORDWISE_NORMALIZERS for step in steps)
        and (
            pre_tokenizer["type"] in _WORDWISE_PRE_TOKENIZERS
            or is_byte_level
            and not pre_tokenizer["add_prefix_space"]
        )
        and not any(
            token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def _separator_punctuation(config: dict) -> str:
    """Return the punctuation characters that always start a new token after a letter or digit."""
    if config["normalizer"] or not _splits_on_whitespace(config):
        return ""
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    is_byte_level = config["pre_tokenizer"]["type"] == "ByteLevel"
    return "".join(
        char for char in _MARKS if is_byte_level and char not in added_token_chars
    )


def _has_word_boundary_prefix(model: bytes) -> bool:
    """Check that a SentencePiece model adds a dummy prefix space and has no piece that spans two words."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    return processor.normalize("a b") == "▁a▁b" and not any(
        "▁" in piece.lstrip("▁") for piece in pieces
    )


def _safe_boundaries(texts: TextBatch, separators: str) -> np.ndarray:
    """Return a mask of the separators that follow a visible character and are not the last byte of their text."""
    is_safe = (
        texts.among(separators)
        & texts.after(texts.data > 0x20)
        & texts.before(np.ones(len(texts.data), bool))
    )
    after_non_ascii = np.flatnonzero(is_safe & texts.after(texts.data >= 0x80))
    prev_bytes = sum(
        texts.data[after_non_ascii - lag].astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    whitespace_codes = [
        int.from_bytes(chr(code_point).encode()) for code_point in _WIDE_BLANKS
    ]
    is_safe[
        after_non_ascii[
            np.isin(prev_bytes, whitespace_codes)
            | np.isin(prev_bytes & 0xFFFF, whitespace_codes)
        ]
    ] = False
    return is_safe


class _TokenCounter:
    """Counts tokens in a task's batches, using a bounded cache of per-fragment token counts."""

    def __init__(self, vocabulary: _Vocabulary):
        self._vocabulary = vocabulary
        self._encode = None
        self._known = pa.array([], pa.string())
        self._known_lengths = np.zeros(0, np.int64)

    def __call__(self, strings: pa.Array) -> pa.Array:
        texts = TextBatch.of(strings)
        boundaries = _safe_boundaries(texts, self._vocabulary.separators)
        splits = np.flatnonzero(boundaries)
        fragment_offsets = np.searchsorted(splits, texts.offsets) + np.arange(
            len(texts.offsets)
        )
        if self._vocabulary.is_sentencepiece:
            # Drop the separators, since the model prepends a space to each fragment.
            texts = texts.without(boundaries)
            splits = splits - np.arange(len(splits))
        starts = np.sort(np.concatenate([splits, texts.offsets]), kind="stable")
        fragments = TextBatch(texts.data, starts).to_arrow()
        return pa.array(reduce_rows(np.add, self._lengths(fragments), fragment_offsets))

    def _lengths(self, fragments: pa.Array) -> np.ndarray:
        self._encode = self._encode or self._vocabulary.encoder()
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        lengths = np.concatenate(
            [self._known_lengths, self._measure(dict_encoded.dictionary[num_cached:])]
        )
        if dict_encoded.dictionary.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_lengths = dict_encoded.dictionary, lengths
        return lengths[dict_encoded.indices.to_numpy()[num_cached:]]

    def _measure(self, fragments: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(fragments).to_numpy()
        lengths = np.zeros(len(fragments), np.int64)
        short_indices = np.flatnonzero(sizes <= _CALL_BYTES)
        for batch in slices_by_weight(sizes[short_indices], _CALL_BYTES):
            lengths[short_indices[batch]] = list(
                map(len, self._encode(fragments.take(short_indices[batch]).to_pylist()))
            )
        for long_index in np.flatnonzero(sizes > _CALL_BYTES):
            parts = self._vocabulary.parts(fragments[long_index].as_py())
            lengths[long_index] = sum(len(self._encode([part])[0]) for part in parts)
        return lengths


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return the token count that the tokenizer's own library gives the whole text, or 0 if it is null or empty.

    No special tokens, truncation or padding are applied. The file is read on the driver and shipped with the job.
    Texts are split only if the tokenizer's definition shows that splitting is safe.
    """
    return make_text_udf(
        _TokenCounter(_Vocabulary.read(tokenizer_path)), "bigint", _SPLIT_BYTES
    )(text)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, including duplicates, without a shuffle."""
    n_bytes = expr("bigint(coalesce(octet_length(text), 0))")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", tokenizer_path)}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)

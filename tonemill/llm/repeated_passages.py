"""Substring deduplication by content-defined chunking.

A rolling gear hash is computed over the bytes of each text. In every sliding window of ``window`` words,
a chunk boundary is placed after the word with the minimum hash. Boundaries therefore depend only on local
context, so a repeated passage is chunked the same way wherever it occurs. Single chunks are short enough
to repeat by chance, so each is hashed together with the following chunks, up to a minimum length. Such a
*segment* is kept in the document with the smallest id and removed from all others.

Long runs without whitespace, such as Chinese prose or minified data, fall back to character-level
tokenization, with lengths measured in bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, struct, when

from tonemill.llm.arrays import (
    from_list_array,
    splitmix64,
    random_odd_constants,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
    to_struct,
)
from tonemill.llm.frames import (
    doc_key,
    materialize_results,
    temp_column_name,
    join_doc_results,
)
from tonemill.llm.texts import TextBatch, WordBatch, make_text_udf
from tonemill.plans.joins import salted_join
from tonemill.plans.scratch import materialize

# The 16-bit hash shifts by one bit per byte, so it depends on the last 16 bytes: at most 8 words.
_GEAR_TABLE = (random_odd_constants(256, seed=3) >> 48).astype(np.uint16)
_GEAR_TABLE[ord("\t") : ord("\r") + 1] = _GEAR_TABLE[ord(" ")]
_GEAR_WORDS = 8
# Runs longer than _MAX_WORD_BYTES are split into characters, and every _WORD_BYTES bytes count as one word.
_MAX_WORD_BYTES = 64
_WORD_BYTES = 8
_DIGEST_BASE = 0x9E3779B97F4A7C15
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def gear_hashes(texts: TextBatch) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at each byte of each text, doubling the bytes covered per pass."""
    hashes = _GEAR_TABLE.take(texts.data)
    for shift in (1, 2, 4, 8):
        shifted = np.roll(hashes, shift) << shift
        shifted[concat_ranges(texts.offsets[:-1], np.minimum(texts.sizes, shift))] = 0
        hashes += shifted
    return hashes


def _tokenize_with_char_fallback(texts: TextBatch) -> tuple[WordBatch, np.ndarray]:
    """Return the words of a batch, with long runs split into characters, and each token's effective byte length."""
    words = texts.words()
    sizes = words.ends - words.starts
    is_long = sizes > _MAX_WORD_BYTES
    if not is_long.any():
        return words, np.full(len(sizes), _WORD_BYTES)
    splits = concat_ranges(words.starts[is_long] + 1, sizes[is_long] - 1)
    splits = splits[texts.data[splits] & 0xC0 != 0x80]
    word_indices = np.searchsorted(words.ends, splits)
    starts = np.insert(words.starts, word_indices + 1, splits)
    ends = np.insert(words.ends, word_indices, splits)
    lengths = np.where(
        np.insert(is_long, word_indices, True), ends - starts, _WORD_BYTES
    )
    return (
        WordBatch(
            starts,
            ends,
            texts.hashes(starts, ends),
            np.searchsorted(starts, texts.offsets),
        ),
        lengths,
    )


class Segments(NamedTuple):
    """The segments of a batch as word index ranges, with the offsets of each text's segments."""

    words: WordBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Chunks texts so that any two with ``passage_words`` consecutive words in common share a segment.

    A chunk has at most ``window`` words and about half as many on average. A smaller window locates
    passage boundaries more precisely, at the cost of more digests.
    """

    passage_words: int = 51
    window: int = 10

    def __post_init__(self):
        if not 0 < self.window <= self.stretch_words:
            raise ValueError(
                f"A window of {self.window} words cannot find passages of {self.passage_words}"
            )

    @property
    def stretch_words(self) -> int:
        """Minimum segment length: a passage minus its edge words, whose chunk boundaries depend on context."""
        return self.passage_words - _GEAR_WORDS - 2 * self.window + 1

    def cuts(self, texts: TextBatch, words: WordBatch) -> np.ndarray:
        """Return the index of each chunk's first word, followed by the total word count."""
        is_boundary = np.zeros(len(words.ends) + 1, bool)
        is_boundary[words.offsets] = True
        scores = gear_hashes(texts)[words.ends - 1].astype(np.int64) << 32 | np.arange(
            len(words.ends)
        )
        window_min = scores.copy()
        for shift in range(1, self.window):
            np.minimum(window_min[:-shift], scores[shift:], out=window_min[:-shift])
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        is_boundary[(window_min[window_starts] & 0xFFFFFFFF) + 1] = True
        return np.flatnonzero(is_boundary)

    def stretches(self, texts: TextBatch) -> Segments:
        """Build a segment at each chunk boundary from the fewest chunks that cover ``stretch_words`` words.

        If a text's last segment stops short of its end, add one from the same start to the end of the text.
        """
        words, lengths = _tokenize_with_char_fallback(texts)
        cuts = self.cuts(texts, words)
        cum_bytes = counts_to_offsets(lengths)
        min_bytes = self.stretch_words * _WORD_BYTES
        text_ends = np.repeat(
            words.offsets[1:], np.diff(np.searchsorted(cuts, words.offsets))
        )
        fits = cum_bytes[cuts[:-1]] + min_bytes <= cum_bytes[text_ends]
        starts = cuts[:-1][fits]
        text_ends = text_ends[fits]
        ends = cuts[np.searchsorted(cum_bytes[cuts], cum_bytes[starts] + min_bytes)]
        last = np.flatnonzero((np.diff(text_ends, append=-1) != 0) & (ends < text_ends))
        starts = np.insert(starts, last + 1, starts[last])
        ends = np.insert(ends, last + 1, text_ends[last])
        return Segments(words, starts, ends, np.searchsorted(starts, words.offsets))

    def digests(self, strings: pa.Array) -> pa.Array:
        """Return each text's segment digests, computed as polynomial hashes over the word hashes."""
        words, starts, ends, offsets = self.stretches(TextBatch.of(strings))
        powers = np.full(len(words.hashes), _DIGEST_BASE, np.uint64).cumprod()
        inverses = np.full(
            len(words.hashes), pow(_DIGEST_BASE, -1, 2**64), np.uint64
        ).cumprod()
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (words.hashes * powers).cumsum()]
        )
        return to_list_array(
            splitmix64(
                (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
            ).view(np.int64),
            offsets,
        )

    def remove(self, strings: pa.Array, segment_indices: pa.Array) -> pa.Array:
        """Remove the given segments from each text, returning the remaining text and the removed byte spans."""
        texts = TextBatch.of(strings)
        words, starts, ends, offsets = self.stretches(texts)
        segment_indices, index_offsets = from_list_array(segment_indices)
        rows = offsets_to_row_indices(index_offsets)
        selected = offsets[rows] + segment_indices
        # Remove each segment's trailing whitespace too.
        byte_ends = np.minimum(
            np.append(words.starts, len(texts.data))[ends[selected]],
            texts.offsets[rows + 1],
        )
        coverage_deltas = np.zeros(len(texts.data) + 1, np.int16)
        np.add.at(coverage_deltas, words.starts[starts[selected]], 1)
        np.add.at(coverage_deltas, byte_ends, -1)
        is_removed = coverage_deltas[:-1].cumsum(dtype=np.int16) > 0

        span_starts = np.flatnonzero(is_removed & ~texts.after(is_removed))
        span_ends = np.flatnonzero(is_removed & ~texts.before(is_removed)) + 1
        span_offsets = np.searchsorted(span_starts, texts.offsets)
        text_starts = texts.offsets[offsets_to_row_indices(span_offsets)]
        spans = to_list_array(
            to_struct(start=span_starts - text_starts, end=span_ends - text_starts),
            span_offsets,
        )
        return to_struct(text=texts.without(is_removed).to_arrow(), removed=spans)


def _find_duplicate_segments(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """For each ``doc``, return the indices (``numbers``) of segments that also occur in a document with a smaller id."""
    digests = make_text_udf(chunker.digests, "array<bigint>")("text").alias("digests")
    chunked = materialize(docs.filter("doc_id IS NOT NULL").select(doc_key(), digests))
    segments = chunked.selectExpr("doc.*", "posexplode(digests) AS (number, digest)")
    duplicate_digests = (
        segments.groupBy("digest")
        .agg(F.min("id").alias("owner"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        salted_join(
            segments, materialize(duplicate_digests), ["digest"], "inner", rows="n"
        )
        .filter("id > owner")
        .groupBy(struct("id", "text_hash").alias("doc"))
        .agg(collect_list("number").alias("numbers"))
    )


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker(), spans: str = "removed_spans"
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id, and add their byte ``spans``.

    Passages of at least ``passage_words`` words are removed, except for a few words at their edges. Passages
    shorter than ``stretch_words`` and repeats within a document are always kept. Rows with the same id count
    as one document. Every row is returned; rows with no id, no text or no duplicate passage are unchanged.
    In a run of more than 64 bytes without whitespace, every 8 bytes count as a word.
    """
    duplicates = materialize_results(
        docs, lambda: _find_duplicate_segments(docs, chunker)
    )
    remove_udf = make_text_udf(chunker.remove, f"text string, removed {_SPANS_SCHEMA}")
    temp_col = temp_column_name()

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            temp_col: remove_udf(when(match.isNotNull(), col("text")), match.numbers)
        }

    result = col(temp_col)
    text = when(size(result.removed) > 0, result.text).otherwise(col("text"))
    return (
        join_doc_results(docs, duplicates, build_result_columns)
        .withColumns({"text": text, spans: result.removed})
        .drop(temp_col)
    )

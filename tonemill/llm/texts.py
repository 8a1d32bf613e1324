"""Vectorized text batches, stored as arrays of bytes and word hashes to avoid per-word Python code."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from tonemill.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
    slices_by_weight,
)

#: Bytes of text that a task processes at once. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Two-byte UTF-8 prefixes of the general and CJK punctuation blocks. Latin-1 punctuation starts with 0xC2.
_PUNCTUATION_BLOCKS = (0xE280, 0xE281, 0xE380)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch: their byte ranges, 64-bit hashes, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as concatenated UTF-8 bytes with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Create a view of an Arrow array, treating nulls as empty strings."""
        array = strings.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.StringArray:
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.StringArray.from_buffers(
            len(self.offsets) - 1, offsets, pa.py_buffer(self.data)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        mask = np.zeros(len(self.data), bool)
        for character in characters:
            mask |= self.data == ord(character)
        return mask

    def blanks(self) -> np.ndarray:
        return (self.data == 0x20) | self.between("\t", "\r")

    def after(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that directly follow a byte set in ``mask`` within the same text."""
        shifted = np.concatenate([[False], mask])
        shifted[self.offsets] = False
        return shifted[:-1]

    def before(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that directly precede a byte set in ``mask`` within the same text."""
        shifted = np.concatenate([mask, [False]])
        shifted[self.offsets] = False
        return shifted[1:]

    def without(self, mask: np.ndarray) -> TextBatch:
        return TextBatch(
            self.data[~mask],
            self.offsets - np.searchsorted(np.flatnonzero(mask), self.offsets),
        )

    def ascii_lower(self) -> TextBatch:
        return TextBatch(
            self.data + self.between("A", "Z").view(np.uint8) * np.uint8(0x20),
            self.offsets,
        )

    def runs(self, mask: np.ndarray) -> WordBatch:
        """Return the maximal runs of bytes set in ``mask`` as words."""
        starts = np.flatnonzero(mask & ~self.after(mask))
        ends = np.flatnonzero(mask & ~self.before(mask)) + 1
        return WordBatch(
            starts,
            ends,
            self.hashes(starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> WordBatch:
        """Split the texts on ASCII whitespace."""
        return self.runs(~self.blanks())

    def terms(self) -> WordBatch:
        """Tokenize into runs of ASCII alphanumerics and non-ASCII characters outside the punctuation blocks."""
        data = self.data
        is_term = (
            self.between("a", "z")
            | self.between("A", "Z")
            | self.between("0", "9")
            | (data >= 0x80)
        )
        latin1_punct = np.flatnonzero(data == 0xC2)
        wide_punct = np.flatnonzero(data | 1 == 0xE3)
        wide_punct = wide_punct[
            np.isin(
                data[wide_punct].astype(np.int32) << 8 | data[wide_punct + 1],
                _PUNCTUATION_BLOCKS,
            )
        ]
        is_term[
            np.concatenate(
                [
                    latin1_punct,
                    latin1_punct + 1,
                    wide_punct,
                    wide_punct + 1,
                    wide_punct + 2,
                ]
            )
        ] = False
        return self.runs(is_term)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = splitmix64(
            uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, tail_counts)
        byte_offsets = concat_ranges(1, tail_counts) << 3
        tails = (
            uint64_view[starts[span_indices] + byte_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        hashes[long_spans] += reduce_rows(
            np.add,
            splitmix64(splitmix64(tails) + byte_offsets.view(np.uint64)),
            counts_to_offsets(tail_counts),
        )
        return splitmix64(hashes + lengths.view(np.uint64))


def lowercase_terms(strings: pa.Array) -> WordBatch:
    """Tokenize each text into lowercase terms, ignoring punctuation."""
    return TextBatch.of(pc.utf8_lower(strings)).terms()


def slices_by_bytes(strings: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a batch into slices of roughly equal byte size."""
    return slices_by_weight(
        pc.binary_length(strings).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    By default a batch has 10,000 rows, and the JVM and every Python worker keep several buffers of that size.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    column: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` on batches with about ``BATCH_BYTES`` in ``column``, coerced to valid UTF-8 if a string."""
    _limit_arrow_batch_size(df.sparkSession)
    if dict(df.dtypes)[column] == "string":
        df = df.withColumn(column, make_valid_utf8(column))
    return df.mapInArrow(
        lambda batches: func(
            b[part] for b in batches for part in slices_by_bytes(b[column])
        ),
        schema,
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create a UDF that calls ``func(texts, *other_cols)`` on Arrow arrays with about ``max_bytes`` of text.

    Invalid UTF-8 bytes are converted to replacement characters.
    """
    _limit_arrow_batch_size(SparkSession.active())

    def apply_in_slices(*columns):
        parts = slices_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[part] for column in columns)) for part in parts]
        )

    # Mark the UDF nondeterministic, or Spark inlines it into each filter on its result and evaluates it twice.
    udf = arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda text, *other_cols: udf(make_valid_utf8(text), *other_cols)

"""NumPy utilities for tokenising Arrow text batches and hashing words and sliding windows."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes for word characters. Both match every non-ASCII character.
NON_BLANK = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Zero-based, half-open [start, end) spans within a text.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Odd multipliers that produce two independent rolling hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1B54A32D192ED03

# Intermediate arrays use up to 40 times the memory of the input texts.
SLICE_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column | str, char_class: str = NON_BLANK) -> Column:
    """Count the runs of ``char_class`` with a native Spark expression. Returns 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(f"{char_class}+"))).cast("bigint")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer value into a new hash."""
    return mix64(hashes + values.astype(np.uint64) * FIRST_BASE)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(counts) - counts)[parent_idx],
    )


def lookup_sorted(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the ``keys`` found in the sorted ``table``, and their indexes in it."""
    positions = np.searchsorted(table, keys)
    matches = np.flatnonzero(positions < len(table))
    matches = matches[table[positions[matches]] == keys[matches]]
    return matches, positions[matches]


class Words:
    """A tokenised batch of texts, with words indexed across the batch. Null texts have no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``data[offsets[t]]``, is
    followed by a line feed, and has ``counts[t]`` words starting at word index ``first[t]``.
    """

    def __init__(
        self, texts: pa.Array, char_class: str = NON_BLANK, lower_ascii: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        self.data = b"\n".join([*encoded, b" " * 8])
        if lower_ascii:
            self.data = self.data.lower()
        is_word_char = re.compile(char_class).match
        translation_table = bytes(bool(is_word_char(chr(byte))) for byte in range(256))
        in_word = np.frombuffer(self.data.translate(translation_table), bool)
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = bounds[::2], bounds[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to 8 bytes at each offset in ``starts`` as a little-endian integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = combine_hashes(self.load(self.starts, lengths), lengths)
        word_idx, chunk_idx = expand_counts((lengths - 1) >> 3)
        byte_offsets = 8 * chunk_idx + 8
        chunks = self.load(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        np.add.at(hashes, word_idx, combine_hashes(mix64(chunks), byte_offsets))
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every sliding window of ``width`` words."""
        return expand_counts(np.maximum(self.counts - width + 1, 0))


def window_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = FIRST_BASE,
) -> np.ndarray:
    """Return a rolling hash of each ``hashes[start:start + width]``; cost is width-independent."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def to_list_array(
    n_texts: int, text_idx: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group ``values`` into one list per text by ``text_idx``, which must be sorted ascending."""
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_spans(
    n_texts: int, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans, returning one `SPANS_SCHEMA` list per text."""
    # Offset each text into a disjoint range so that all spans can be merged in a single sweep.
    text_offsets = text_idx.astype(np.int64) << 32
    start = np.sort(text_offsets + start)
    end = np.sort(text_offsets + end)
    is_start = np.ones(len(start), bool)
    is_start[1:] = start[1:] > end[:-1]
    start = start[is_start]
    end = end[np.roll(is_start, -1)]
    spans = to_struct_array(start=start.astype(np.int32), end=end.astype(np.int32))
    return to_list_array(n_texts, start >> 32, spans)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of complete texts, each exceeding `SLICE_BYTES` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    # Apply a minimum size, as some intermediate arrays have a fixed cost per text.
    sizes = np.maximum(sizes, 1024)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that splits all columns by `iter_text_slices` of the first."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_slices, result_type)

"""Split text into words on ASCII whitespace and hash word sequences.

A batch of texts is stored as one flat array, with ``offsets`` marking where each text starts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_MIX_MULTIPLIER = 0xD6E8FEB86659FD93


def extract_words(text: Column | str) -> Column:
    """Split a text column into an array of words; null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment defined by ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each sliding window that fits in one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes integers uniformly over 64 bits."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> 32
        values *= _MIX_MULTIPLIER
    return values ^ (values >> 32)


class RollingHash:
    """A 64-bit polynomial hash of any span of a sequence, in constant time per span."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(
            np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    parts = word_lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(is_word).dictionary_encode()
    offsets = counts_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of lines and return it with each text's offset."""
    line_lists = pc.split_pattern(texts, "\n")
    return line_lists.flatten(), line_lists.offsets.to_numpy()


def build_rolling_hash(words: EncodedWords) -> RollingHash:
    """Build a rolling hash over word sequences that is consistent across tasks."""
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return RollingHash(hashes[words.codes])

"""Shingle sets and their min-max hash signatures.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased samples
per permutation, with slightly lower variance than two MinHash values.
"""

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import with_text_columns
from forecourt.llm.words import (
    counts_to_offsets,
    concat_ranges,
    mix64,
    build_rolling_hash,
    split_words,
)

_VALUE_BYTES = 4


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = build_rolling_hash(words)(
        starts, starts + np.repeat(np.minimum(lengths, shingle_size), counts)
    )
    sorted_hashes = map(np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1]))
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_hashes
    ]


def minmax_signatures(sets: Sequence[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute one signature per set: the minimum under each permutation, followed by the maxima.

    An empty set gets an all-zero signature.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = counts_to_offsets(sizes)[non_empty]
    values = np.concatenate(sets).astype(np.uint32)
    multipliers, increments = (
        mix64(np.arange(1, 2 * n_permutations + 1)).astype(np.uint32).reshape(2, -1)
    )
    signatures = np.zeros((len(sets), 2 * n_permutations), "<u4")
    for i in range(n_permutations):
        permuted = values * (multipliers[i] | 1)
        permuted += increments[i]
        signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, n_permutations + i] = np.maximum.reduceat(
            permuted, starts
        )
    return signatures


def with_signatures(
    documents: DataFrame, shingle_size: int, n_permutations: int
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``set_digest`` and the ``signature`` as packed bytes."""

    def compute_signatures(texts: pa.Array) -> dict[str, Any]:
        sets = shingle_sets(texts, shingle_size)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": [
                row.tobytes() for row in minmax_signatures(sets, n_permutations)
            ],
        }

    schema = "n_shingles bigint, set_digest binary, signature binary"
    return with_text_columns(documents, compute_signatures, schema)


def band_keys(signature: Column | str, n_permutations: int, band_rows: int) -> Column:
    """Return an array of LSH bucket keys, one per band of ``band_rows`` signature values."""
    band_bytes = band_rows * _VALUE_BYTES
    starts = [band * band_bytes + 1 for band in range(2 * n_permutations // band_rows)]
    return F.array(
        *(
            F.xxhash64(F.lit(start), F.substring(signature, start, band_bytes))
            for start in starts
        )
    )

"""Tokenize documents into segments of token ids, packed as little-endian uint32 values."""

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from forecourt.llm.batches import iter_text_chunks
from forecourt.llm.words import (
    EncodedWords,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_words,
)

ID_BYTES = 4

_CHUNK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 2_000_000
_TEXTS_PER_CALL = 256
_SEGMENTS_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[[:punct:]]*$"
# If full-text and per-word encoding agree on this text, the tokenizer ignores whitespace and case,
# and splits letters from punctuation.
_PROBE_TEXT = "It's  12 o'clock,\n\nNaïve\tREADER - or not ? " + " ".join(
    f"It{p}" for p in punctuation
)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    packed_ids = [
        array("I", encoding.ids).tobytes()
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return pa.array(packed_ids, pa.binary())


def _concat_word_token_ids(token_ids: pa.Array, words: EncodedWords) -> pa.Array:
    """Build each text's token ids from the token ids of its distinct words."""
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, token_ids.take(words.codes)), b""
    )


class _Encoder:
    """Per-task text encoder that caches token ids by word when the tokenizer allows it."""

    def __init__(self, tokenizer_json: str):
        # A task has one core; more threads would only take CPU time and memory from other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Lowercase ASCII words can skip normalization and pre-tokenization, which dominate runtime.
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_words = self._by_words(probe) == _encode_texts(
            self._tokenizer, probe
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._by_words(texts)
            if self._goes_by_words
            else _encode_texts(self._tokenizer, texts)
        )

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _remembered(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        cache_indices = (
            pc.index_in(vocabulary, self._known).fill_null(-1).to_numpy().copy()
        )
        is_lower_alpha = np.array(
            pc.and_(pc.ascii_is_alpha(vocabulary), pc.ascii_is_lower(vocabulary))
        )
        for tokenizer, mask in (
            (self._bare_model, is_lower_alpha),
            (self._tokenizer, ~is_lower_alpha),
        ):
            cache_misses = np.flatnonzero((cache_indices < 0) & mask)
            cache_indices[cache_misses] = len(self._known) + np.arange(
                len(cache_misses)
            )
            words = vocabulary.take(cache_misses).cast(pa.string())
            self._known = pa.concat_arrays([self._known, words])
            self._ids = pa.concat_arrays([self._ids, _encode_texts(tokenizer, words)])
        return self._ids.take(cache_indices)

    def _by_words(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word once; "Word," and "word" share the cache entry for "word"."""
        words = split_words(texts)
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        lowercased = pc.ascii_lower(words.vocabulary)
        letters = pc.ascii_rtrim(lowercased, punctuation)
        normalized = pc.binary_join_element_wise(
            letters, pc.utf8_ltrim(lowercased, _LETTERS), " "
        )
        parts = split_words(pc.if_else(is_plain, normalized, words.vocabulary))
        return _concat_word_token_ids(
            _concat_word_token_ids(self._remembered(parts.vocabulary), parts), words
        )


def _split_into_segments(
    token_ids: pa.Array, doc_ids: pa.Array, max_tokens: int
) -> pa.RecordBatch:
    """Split each document's packed token ids into segments without copying the data buffer."""
    token_counts = pc.binary_length(token_ids).to_numpy().astype(np.int64) // ID_BYTES
    segment_counts = -(-token_counts // max_tokens)
    doc_indices = offsets_to_row_indices(counts_to_offsets(segment_counts))
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * max_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, max_tokens)
    byte_offsets = pa.py_buffer(
        (counts_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.binary(), len(starts), [None, byte_offsets, token_ids.buffers()[2]]
            ),
        }
    )


def tokenize_into_segments(
    documents: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into segments of up to ``max_tokens``.

    Returns one row per segment with ``doc_id``, ``start``, ``length``, the document's total
    ``doc_tokens`` and the packed ``ids``. A null or empty text yields only ``end_id``. Each row is
    segmented independently, regardless of its id's value or type. The tokenizer file is read on
    the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_json_bc = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json_bc.value)
        for batch in batches:
            for texts, doc_ids in iter_text_chunks(*batch.columns, size=_CHUNK_BYTES):
                token_ids = pc.binary_join_element_wise(
                    encoder(texts), end_id_bytes, b""
                )
                yield _split_into_segments(token_ids, doc_ids, max_tokens)

    schema = StructType(
        [documents.schema["doc_id"], *StructType.fromDDL(_SEGMENTS_SCHEMA)]
    )
    return documents.select("text", "doc_id").mapInArrow(tokenize_partition, schema)

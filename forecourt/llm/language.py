"""Word-level language identification for text that may code-switch within a line.

Each line is one sequence in a conditional random field (CRF). A word's features are its affixes,
character n-grams and lexicon memberships. Learned transitions add context from neighbouring
words, and forward-backward gives each word a probability per language.
"""

from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import crf
from forecourt.llm.batches import with_text_columns
from forecourt.llm.samples import sample_labelled_excerpts
from forecourt.llm.words import (
    RollingHash,
    EncodedWords,
    counts_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    mix64,
    split_lines,
    split_words,
    window_starts,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_HASHED_FEATURES = 1 << 16
_WORDS_BETWEEN_SWITCHES = 12
_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>"


class LanguageModel(NamedTuple):
    """The language labels, a lexicon of the most frequent words in each, and the trained CRF."""

    languages: list[str]
    lexicons: list[list[str]]
    field: crf.CRFModel


def _normalize_words(words: EncodedWords) -> tuple[EncodedWords, np.ndarray]:
    """Lowercase and strip non-letters; return the non-empty words and their original positions."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+", ""
    )
    has_letter = (pc.binary_length(normalized).to_numpy() > 0)[words.codes]
    encoded = normalized.dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes[has_letter]]
    offsets = counts_to_offsets(has_letter)[words.offsets]
    return EncodedWords(encoded.dictionary, codes, offsets), np.flatnonzero(has_letter)


def _features(vocabulary: pa.Array, lexicons: list[list[str]]) -> crf.SparseFeatures:
    """Build each word's hashed n-gram, prefix and suffix features, plus one per lexicon."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = counts_to_offsets(lengths)
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    hasher = RollingHash(mix64(np.frombuffer(joined.encode("utf-32-le"), "<u4")))

    spans = [(*window_starts(offsets, size), size) for size in _NGRAM_SIZES]
    for size in _AFFIX_SIZES:
        rows = np.flatnonzero(lengths >= size)
        spans += [(offsets[rows], rows, size), (offsets[rows + 1] - size, rows, size)]
    items = [rows for _, rows, _ in spans]
    feature_ids = [
        (hasher(starts, starts + size).view(np.int64) + template_id)
        & (_HASHED_FEATURES - 1)
        for template_id, (starts, _, size) in enumerate(spans)
    ]
    for lang_id, lexicon in enumerate(lexicons):
        in_lexicon = pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
        items.append(np.flatnonzero(in_lexicon.to_numpy(zero_copy_only=False)))
        feature_ids.append(np.full(len(items[-1]), _HASHED_FEATURES + lang_id))
    return crf.SparseFeatures(
        np.concatenate(items), np.concatenate(feature_ids), len(vocabulary)
    )


def fit_language_model(
    documents: DataFrame,
    *,
    max_documents: int = 1000,
    max_chars: int = 800,
    lexicon_size: int = 200,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``max_documents`` excerpts of ``max_chars``.

    Runs of words from different documents are spliced into code-switched training sequences.
    Rows with a null id, text or language, or with no letters, are ignored.
    """
    labelled = documents.select("doc_id", F.col("lang").alias("label"))
    labels, texts = sample_labelled_excerpts(
        documents, labelled, max_documents, max_chars
    )
    words, _ = _normalize_words(split_words(pa.array(texts, pa.string())))
    if not len(words.codes):
        untrained_crf = crf.CRFModel(np.zeros((1, _HASHED_FEATURES)), np.zeros((1, 1)))
        return LanguageModel([UNDETERMINED], [], untrained_crf)

    languages, word_labels = np.unique(
        np.array(labels)[offsets_to_row_indices(words.offsets)], return_inverse=True
    )
    lexicons = []
    for lang_id in range(len(languages)):
        counts = np.bincount(words.codes[word_labels == lang_id])
        top_codes = np.argsort(-counts, kind="stable")[:lexicon_size]
        lexicons.append(
            words.vocabulary.take(top_codes[counts[top_codes] > 1]).to_pylist()
        )
    positions, sequences = crf.splice_sequences(words.offsets, _WORDS_BETWEEN_SWITCHES)
    features = _features(words.vocabulary, lexicons)
    shape = (len(languages), _HASHED_FEATURES + len(languages))
    crf_model = crf.fit(
        features, words.codes[positions], word_labels[positions], sequences, shape
    )
    return LanguageModel(languages.tolist(), lexicons, crf_model)


def _label_texts(texts: pa.Array, model: LanguageModel) -> dict[str, Any]:
    lines, line_offsets = split_lines(texts)
    all_words = split_words(lines)
    words, positions = _normalize_words(all_words)
    scores = crf.emissions(model.field, _features(words.vocabulary, model.lexicons))
    sequences = crf.PackedSequences(words.offsets)
    marginals, _ = crf.forward_backward(
        scores[words.codes], model.field.transitions, sequences
    )

    languages = np.array(model.languages, object)
    text_offsets = words.offsets[line_offsets]
    text_ids = offsets_to_row_indices(text_offsets)
    word_counts = np.diff(text_offsets)
    expected_counts = np.stack(
        [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
    )
    predictions = np.where(
        word_counts > 0, languages[expected_counts.argmax(axis=0)], UNDETERMINED
    )
    top_fraction = np.round(expected_counts.max(axis=0) / np.maximum(word_counts, 1), 6)

    word_labels = marginals.argmax(axis=1)
    runs = run_offsets(text_ids, word_labels)
    word_indices = (positions - all_words.offsets[line_offsets][text_ids]).astype(
        np.int32
    )
    spans = [
        word_indices[runs[:-1]],
        word_indices[runs[1:] - 1] + 1,
        pa.array(languages[word_labels[runs[:-1]]], "string"),
    ]
    return {
        "lang_pred": predictions,
        "score": np.where(predictions == UNDETERMINED, 0.0, top_fraction),
        "lang_spans": pa.ListArray.from_arrays(
            np.searchsorted(runs, text_offsets),
            pa.StructArray.from_arrays(spans, ["start", "end", "lang"]),
        ),
    }


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``, independently per row and without a shuffle.

    Adds ``lang_pred``, the language with the largest expected fraction of words; ``score``,
    that fraction; and ``lang_spans``, the single-language runs as zero-based, end-exclusive word
    ranges. Ties are broken alphabetically. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model had no training data.
    """
    return with_text_columns(
        documents, lambda texts: _label_texts(texts, model), _SCHEMA
    )

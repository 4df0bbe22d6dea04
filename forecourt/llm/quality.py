"""Score document quality by classifying lines as content or boilerplate.

A document's lines are modelled as a linear-chain conditional random field (CRF) and labelled by
Viterbi decoding, so a short, ambiguous line tends to take the label of its neighbours.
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
    counts_to_offsets,
    offsets_to_row_indices,
    mix64,
    split_lines,
    split_words,
    sums,
    window_starts,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
CONTENT, BOILERPLATE = 0, 1

# Each line metric is encoded as one binary feature per threshold it reaches, so a value above
# the training range is treated like the largest value seen in training.
_SHARE_BOUNDS = (0.001, 0.03, 0.08, 0.15, 0.3, 0.5, 0.75, 0.999)
_WORD_COUNT_BOUNDS = (1, 2, 3, 5, 8, 15, 30, 100, 300)
_WORD_LENGTH_BOUNDS = (2, 3, 4, 5, 6, 7, 9, 14)
_LINES_BETWEEN_SWITCHES = 6
# Index of the bias feature (active on every line) and the step size for increasing its weight.
_HAS_A_WORD, _TILT = 0, 0.25
_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, content_share double, line_is_content array<boolean>"
)


class _LineStats(NamedTuple):
    """Counts and features for lines with at least one word, plus each text's line offset."""

    offsets: np.ndarray
    counts: dict[str, np.ndarray]
    features: crf.SparseFeatures
    n_features: int


def _flag_repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text."""
    starts, text_indices = window_starts(offsets, REPEAT_WINDOW)
    keys = RollingHash(mix64(codes + 1))(
        starts, starts + REPEAT_WINDOW
    ) + text_indices.astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(codes), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + step] = True
    return is_repeated


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same text."""
    keys = (
        offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _character_counts(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters in each word by character class."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = pa.array(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    alphabet = list(map(chr, code_points.dictionary.to_pylist()))
    codes = code_points.indices.to_numpy()
    char_classes = {
        "symbol": lambda character: character in SYMBOLS,
        "letter": str.isalpha,
        "capital": str.isupper,
        "digit": str.isdigit,
        "stop": lambda character: character in ".,;:",
        "shout": lambda character: character in "!?",
    }
    offsets = counts_to_offsets(lengths)
    return {"all": lengths} | {
        name: sums(np.fromiter(map(predicate, alphabet), bool)[codes], offsets)
        for name, predicate in char_classes.items()
    }


def _compute_line_stats(texts: pa.Array) -> _LineStats:
    lines, line_offsets = split_lines(texts)
    vocabulary, codes, word_offsets = split_words(lines)
    is_repeated = _flag_repeated_words(codes, word_offsets[line_offsets])
    has_word = np.diff(word_offsets) > 0
    line_offsets = counts_to_offsets(has_word)[line_offsets]
    n_words = np.diff(word_offsets)[has_word]
    word_offsets = counts_to_offsets(n_words)
    first_words = codes[word_offsets[:-1]]
    last_words = codes[word_offsets[1:] - 1]

    by_word = _character_counts(vocabulary)
    by_line = {
        name: sums(count[codes], word_offsets) for name, count in by_word.items()
    }
    n_chars = by_line.pop("all")
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": by_line["symbol"],
        "n_dup_lines": _flag_duplicate_lines(lines.filter(has_word), line_offsets),
        "n_repeat_words": sums(is_repeated, word_offsets),
    }
    equals_previous = codes == np.roll(codes, 1)
    equals_previous[word_offsets[:-1]] = False
    is_short = (by_word["all"] <= 3) & (by_word["letter"] > 0)
    word_flags = (
        is_repeated,
        equals_previous,
        is_short[codes],
        (by_word["letter"] == 0)[codes],
    )
    ratios = [
        *(count / n_chars for count in by_line.values()),
        *(sums(flag, word_offsets) / n_words for flag in word_flags),
    ]
    feature_matrix = np.column_stack(
        [
            n_words[:, None] >= _WORD_COUNT_BOUNDS,
            (n_chars / n_words)[:, None] >= _WORD_LENGTH_BOUNDS,
            *(ratio[:, None] >= _SHARE_BOUNDS for ratio in ratios),
            counts["n_dup_lines"],
            by_word["capital"][first_words] == 1,
            by_word["stop"][last_words] > 0,
        ]
    )
    features = crf.SparseFeatures(*np.nonzero(feature_matrix), len(feature_matrix))
    return _LineStats(line_offsets, counts, features, feature_matrix.shape[1])


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 1000,
    max_chars: int = 4000,
    max_lost_content: float = 0.01,
) -> crf.CRFModel:
    """Fit the line CRF on up to ``max_documents`` labelled excerpts of at most ``max_chars``.

    ``labels`` has ``doc_id`` and ``quality``. Lines from documents with quality 0 are labelled
    boilerplate and all others content; runs of both are spliced into training sequences.
    To avoid losing good text to label noise, the bias towards content is then increased until on
    average at most ``max_lost_content`` of a good excerpt is classified as boilerplate.
    Nulls are ignored. If either class has no examples, the model labels every line as content.
    """
    label_col = (F.col("quality") == 0).cast("int").alias("label")
    doc_labels, texts = sample_labelled_excerpts(
        documents, labels.select("doc_id", label_col), max_documents, max_chars
    )
    stats = _compute_line_stats(pa.array(texts, pa.string()))
    line_labels = np.array(doc_labels, int)[offsets_to_row_indices(stats.offsets)]
    shape = (2, stats.n_features)
    if set(line_labels.tolist()) != {CONTENT, BOILERPLATE}:
        return crf.CRFModel(np.zeros(shape), np.zeros((2, 2)))
    positions, sequences = crf.splice_sequences(stats.offsets, _LINES_BETWEEN_SWITCHES)
    model = crf.fit(
        stats.features, positions, line_labels[positions], sequences, shape, steps=100
    )
    is_content_doc = (np.array(doc_labels) == CONTENT) & (np.diff(stats.offsets) > 0)
    while (
        1 - _label_lines(stats, model)["content_share"][is_content_doc].mean()
        > max_lost_content
    ):
        model.weights[CONTENT, _HAS_A_WORD] += _TILT
    return model


def _label_lines(stats: _LineStats, model: crf.CRFModel) -> dict[str, Any]:
    scores = crf.emissions(model, stats.features)
    is_content = (
        crf.viterbi(scores, model.transitions, crf.PackedSequences(stats.offsets))
        == CONTENT
    )
    totals = {name: sums(count, stats.offsets) for name, count in stats.counts.items()}
    content_chars = sums(stats.counts["word_chars"] * is_content, stats.offsets)
    return totals | {
        "content_share": content_chars / np.maximum(totals["word_chars"], 1),
        "line_is_content": pa.ListArray.from_arrays(stats.offsets, is_content),
    }


def evaluate_quality(
    documents: DataFrame,
    model: crf.CRFModel,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and filter flags from each row's full ``text``, without a shuffle.

    Adds these columns:

    - ``n_words``, ``word_chars`` and ``n_symbols``: word, word character and symbol counts.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    - ``line_is_content``: one flag per line that contains a word.
    - ``content_share``: the fraction of word characters in content lines.
    - ``base_failed``: whether the text has too few words or too much repetition.
    - ``kept``: whether the document passes all checks.

    A null or empty text gets 0 for every metric and fails.
    """
    labelled = with_text_columns(
        documents,
        lambda texts: _label_lines(_compute_line_stats(texts), model),
        _SCHEMA,
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    passes_checks = ~base_failed & (F.col("content_share") >= min_content_share)
    return labelled.withColumns({"base_failed": base_failed, "kept": passes_checks})

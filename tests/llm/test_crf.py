from itertools import pairwise, product

import numpy as np
import pytest

from forecourt.llm import crf
from forecourt.llm.words import counts_to_offsets

LENGTHS = [3, 0, 1, 5, 3, 0, 2]


def enumerate_paths(scores, transitions):
    """Return all label paths for one sequence and their probabilities."""
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    potentials = np.exp(
        [
            sum(row[label] for row, label in zip(scores, path))
            + sum(transitions[label_pair] for label_pair in pairwise(path))
            for path in paths
        ]
    )
    return paths, potentials / potentials.sum()


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    offsets = counts_to_offsets(LENGTHS)
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    best_labels = []
    for start, end in pairwise(offsets):
        paths, probs = enumerate_paths(scores[start:end], transitions)
        best_labels += paths[probs.argmax()]
        for path, prob in zip(paths, probs):
            marginals[np.arange(start, end), np.array(path, int)] += prob
            for label_pair in pairwise(path):
                transition_counts[label_pair] += prob

    actual = crf.forward_backward(scores, transitions, crf.PackedSequences(offsets))
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )
    assert (
        crf.viterbi(scores, transitions, crf.PackedSequences(offsets)).tolist()
        == best_labels
    )


def test_forward_backward_is_stable_on_long_sequences_with_extreme_scores():
    scores = np.random.default_rng(0).normal(scale=2000, size=(5000, 2))
    marginals, _ = crf.forward_backward(
        scores, 5 * np.eye(2), crf.PackedSequences(np.array([0, 5000]))
    )
    assert marginals.sum(axis=1) == pytest.approx(1)


def test_splicing_uses_each_position_once():
    positions, sequences = crf.splice_sequences(
        counts_to_offsets([40, 0, 25]), mean_run=5
    )
    assert sorted(positions) == sorted(sequences.order) == list(range(65))

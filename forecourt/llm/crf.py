"""A linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.words import counts_to_offsets, concat_ranges, offsets_to_row_indices


class SparseFeatures(NamedTuple):
    """Binary features of ``n_items`` items in COO format: ``items[i]`` has feature ``ids[i]``."""

    items: np.ndarray
    ids: np.ndarray
    n_items: int


class CRFModel(NamedTuple):
    """Emission weights (label by feature) and transition weights (label by next label)."""

    weights: np.ndarray
    transitions: np.ndarray


class PackedSequences:
    """Sequences in time-major order, longest first, so each time step is a contiguous slice."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        bounds = counts_to_offsets(batch_sizes)
        step = offsets_to_row_indices(bounds)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        self.order = starts[np.arange(len(step)) - bounds[step]] + step
        self._bounds = bounds.tolist()

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) slices for each time step after the first."""
        steps = range(1, len(self._bounds) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = self._bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def restored(self, values: np.ndarray) -> np.ndarray:
        """Unpack time-major values into the original sequence order."""
        result = np.empty_like(values)
        result[self.order] = values
        return result


def emissions(model: CRFModel, features: SparseFeatures) -> np.ndarray:
    """Compute the emission score of each item for each label."""
    items, ids, n_items = features
    return np.stack(
        [np.bincount(items, row[ids], n_items) for row in model.weights], axis=1
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))[sequences.order]
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(exp_transitions), 1))
    forward = potentials / (potentials @ ones)
    for prev, curr in sequences.links():
        unscaled = (forward[prev] @ exp_transitions) * potentials[curr]
        forward[curr] = unscaled / (unscaled @ ones)

    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in sequences.links(backwards=True):
        weighted_backward = potentials[curr] * backward[curr]
        unscaled = weighted_backward @ exp_transitions.T
        scale = (forward[prev] * unscaled) @ ones
        backward[prev] = unscaled / scale
        pair_sums += forward[prev].T @ (weighted_backward / scale)
    return sequences.restored(forward * backward), pair_sums * exp_transitions


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Decode the most likely labels of each sequence, breaking ties by lowest label index."""
    best_scores = scores[sequences.order].astype(float)
    backpointers = np.zeros(best_scores.shape, np.int64)
    for prev, curr in sequences.links():
        path_scores = best_scores[prev, :, None] + transitions
        backpointers[curr] = path_scores.argmax(axis=1)
        best_scores[curr] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for prev, curr in sequences.links(backwards=True):
        labels[prev] = backpointers[np.arange(curr.start, curr.stop), labels[curr]]
    return sequences.restored(labels)


def splice_sequences(
    offsets: np.ndarray, mean_run: int, runs_per_sequence: int = 4
) -> tuple[np.ndarray, PackedSequences]:
    """Shuffle random runs into new sequences; return their source positions and packed layout.

    Sequences with a single label contain no label changes. Splicing introduces changes at
    known positions, which provides training data for the transition weights.
    """
    rng = np.random.default_rng(0)
    run_bounds = np.union1d(
        offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / mean_run)
    )
    run_order = rng.permutation(len(run_bounds) - 1)
    lengths = np.diff(run_bounds)[run_order]
    spliced_offsets = np.append(
        counts_to_offsets(lengths)[:-1:runs_per_sequence], offsets[-1]
    )
    return concat_ranges(run_bounds[run_order], lengths), PackedSequences(
        spliced_offsets
    )


def fit(
    features: SparseFeatures,
    items: np.ndarray,
    labels: np.ndarray,
    sequences: PackedSequences,
    shape: tuple[int, int],
    *,
    l2_penalty: float = 1.0,
    steps: int = 40,
    learning_rate: float = 0.5,
) -> CRFModel:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels`` with AdaGrad.

    ``items`` holds the item index at each sequence position, and ``shape`` is
    ``(n_labels, n_features)``.
    """
    n_labels, n_features = shape
    model = CRFModel(np.zeros(shape), np.zeros((n_labels, n_labels)))
    one_hot = np.eye(n_labels)[labels]
    packed = one_hot[sequences.order]
    observed_counts = sum(
        packed[prev].T @ packed[curr] for prev, curr in sequences.links()
    )
    sq_grad_sums = [np.ones_like(param) for param in model]
    for _ in range(steps):
        scores = emissions(model, features)[items]
        marginals, expected_counts = forward_backward(
            scores, model.transitions, sequences
        )
        item_grads = [
            np.bincount(items, error, features.n_items)
            for error in (one_hot - marginals).T
        ]
        weight_grads = [
            np.bincount(features.ids, g[features.items], n_features) for g in item_grads
        ]
        for param, data_grad, sq_grad_sum in zip(
            model, (weight_grads, observed_counts - expected_counts), sq_grad_sums
        ):
            gradient = data_grad - l2_penalty * param
            sq_grad_sum += gradient**2
            param += learning_rate * gradient / np.sqrt(sq_grad_sum)
    return model

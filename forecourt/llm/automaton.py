"""A word-level suffix automaton that matches any substring of the indexed passages."""

import pickle
from collections.abc import Sequence

import numpy as np


class SuffixAutomaton:
    """Generalized suffix automaton with linear time and space. State 0 is the empty sequence."""

    def __init__(self, stored: bytes | None = None):
        self._edges, self._link, self._depth = (
            pickle.loads(stored) if stored else ([{}], [-1], [0])
        )

    def stored(self) -> bytes:
        """Serialize the automaton to bytes that the constructor can load."""
        return pickle.dumps((self._edges, self._link, self._depth))

    def _new_state(self, edges: dict[str, int], link: int, depth: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._depth) - 1

    def _step_exactly(self, state: int, word: str) -> int:
        """Find or clone the state whose longest sequence is that of ``state`` plus ``word``."""
        edges = self._edges
        link = self._link
        depth = self._depth
        target = edges[state][word]
        if depth[target] == depth[state] + 1:
            return target
        clone = link[target] = self._new_state(
            dict(edges[target]), link[target], depth[state] + 1
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    def add(self, words: Sequence[str]) -> None:
        """Index a passage. Matches never cross passage boundaries."""
        edges = self._edges
        link = self._link
        depth = self._depth
        last = 0
        for word in words:
            if word in edges[last]:
                last = self._step_exactly(last, word)
                continue
            state = last
            last = self._new_state({}, 0, depth[last] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._step_exactly(state, word)

    def matching_statistics(self, words: Sequence[str]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        edges = self._edges
        link = self._link
        depth = self._depth
        state = length = 0
        lengths = []
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                length = depth[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            lengths.append(length)
        return lengths

    def maximal_matches(
        self, words: Sequence[str], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the [start, end) span of each maximal match of at least ``min_words`` words."""
        lengths = np.array([*self.matching_statistics(words), 0])
        last_indices = np.flatnonzero(
            (lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1])
        )
        return list(
            zip(
                (last_indices + 1 - lengths[last_indices]).tolist(),
                (last_indices + 1).tolist(),
            )
        )

"""A hierarchy of word classes with one leaf per word, at a depth determined by word frequency.

This is a Huffman tree of arity `BRANCHING_FACTOR`, so frequent words have short paths. Words of
equal weight, and the classes built from them, are run-length encoded. The tree's size therefore
scales with the number of distinct counts, which is below sqrt(2 * tokens), not vocabulary size.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

_BRANCH_BITS = 4
BRANCHING_FACTOR = 1 << _BRANCH_BITS

# Cache run indices for this many leading words and trailing classes to avoid a binary search.
_LISTED_NODES = 1 << 16


class TreePaths(NamedTuple):
    """The token, class, branch and class run index for each step on a batch's tree paths."""

    tokens: np.ndarray
    classes: np.ndarray
    choices: np.ndarray
    runs: np.ndarray


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree whose node IDs are the word codes, followed by the classes up to `root`.

    Each run stores its first node ID, its branch `priors`, and the offset from a node's ID to its
    rank by ascending weight. Each block of `BRANCHING_FACTOR` consecutive ranks forms one class.
    """

    words: int
    root: int
    firsts: np.ndarray
    shifts: np.ndarray
    priors: np.ndarray

    @classmethod
    def of_runs(cls, weights: np.ndarray, sizes: np.ndarray) -> ClassTree:
        """Build a tree where run i has `sizes[i]` consecutive codes, each weighted `weights[i]`."""
        order = np.argsort(weights, kind="stable").tolist()
        weights, sizes, num_words = weights.tolist(), sizes.tolist(), int(sizes.sum())
        leaves = deque(order)
        classes = deque()
        start_ranks = {}
        priors = [np.zeros(BRANCHING_FACTOR)] * len(sizes)

        def add_classes(branch_weights: list[float], count: int) -> None:
            classes.append(len(sizes))
            sizes.append(count)
            weights.append(sum(branch_weights))
            priors.append(np.divide(branch_weights, weights[-1]))

        # Pad the lowest-weight class with empty branches so that all other classes are full.
        rank = (
            (1 - num_words) % (BRANCHING_FACTOR - 1)
            if num_words > 1
            else BRANCHING_FACTOR - 1
        )
        pending = [0.0] * rank
        while leaves or classes:
            run = min(
                filter(None, (leaves, classes)), key=lambda runs: weights[runs[0]]
            ).popleft()
            start_ranks[run], weight = rank, weights[run]
            rank += sizes[run]
            num_full, remainder = divmod(len(pending) + sizes[run], BRANCHING_FACTOR)
            if num_full:
                add_classes(pending + [weight] * (BRANCHING_FACTOR - len(pending)), 1)
                pending = []
            if num_full > 1:
                add_classes([weight] * BRANCHING_FACTOR, num_full - 1)
            pending += [weight] * (remainder - len(pending))
        first_nodes = np.cumsum(sizes) - sizes
        rank_offsets = (
            np.array([start_ranks[run] for run in range(len(sizes))]) - first_nodes
        )
        return cls(
            num_words,
            sum(sizes) - 1,
            first_nodes,
            rank_offsets,
            np.array(priors, np.float32),
        )

    def paths(self, codes: np.ndarray) -> TreePaths:
        """Return every step on the path from each of `codes` to the root."""
        tokens = np.arange(len(codes))
        nodes = codes.astype(np.int64)
        steps = []
        runs = self.runs_of(nodes)
        while len(nodes):
            ranks = nodes + self.shifts.take(runs)
            nodes = self.words + (ranks >> _BRANCH_BITS)
            runs = self._find_runs(nodes, self._last_runs, self.root - nodes)
            steps.append((tokens, nodes, ranks & (BRANCHING_FACTOR - 1), runs))
            non_root = np.flatnonzero(nodes != self.root)
            tokens = tokens.take(non_root)
            nodes = nodes.take(non_root)
            runs = runs.take(non_root)
        return TreePaths(*map(np.concatenate, zip(*steps)))

    def runs_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's run index. Word runs come first, in input order."""
        return self._find_runs(nodes, self._first_runs, nodes)

    @cached_property
    def _first_runs(self) -> np.ndarray:
        return self._search_runs(np.arange(_LISTED_NODES))

    @cached_property
    def _last_runs(self) -> np.ndarray:
        return self._search_runs(self.root - np.arange(_LISTED_NODES))

    def _find_runs(
        self, nodes: np.ndarray, cache: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        runs = cache.take(indices, mode="clip")
        misses = np.flatnonzero(indices >= len(cache))
        runs[misses] = self._search_runs(nodes.take(misses))
        return runs

    def _search_runs(self, nodes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts[1:], nodes, "right")

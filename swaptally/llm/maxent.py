"""Per-batch scoring and training for a hashed maximum-entropy language model.

The model uses a hierarchical softmax that predicts a class, then subclasses, then the word
(Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each softmax has a prior from the word
counts and one weight row per feature, indexed by feature hashing (Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models", 2011). Every word keeps its own identity, both
as a prediction target and as context. With all weights at zero this reduces to the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from swaptally.llm.half_floats import from_half
from swaptally.llm.ragged import GOLDEN_RATIO_64, RaggedArray, mix64
from swaptally.llm.word_classes import BRANCHING_FACTOR, ClassTree

# Context lags for each feature: the bigram, the trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Pseudocount added to each row's update count, so that a feature seen once takes only a small step.
_PRIOR_COUNT = 16

# Rows per chunk, small enough to stay in the CPU cache across consecutive operations.
_CACHED_ROWS = 6_000

_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))


@dataclass(frozen=True)
class SoftmaxPaths:
    """The softmax nodes on the class tree path of each token in a batch.

    Each node has a token index, a weight row index per feature, unnormalized probabilities (`odds`)
    and their sum, the target's index into the flattened `odds`, and the target's prior.
    """

    tokens: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray
    priors: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with a class tree over word codes and a hashed weight table."""

    tree: ClassTree
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, code_mass: np.ndarray, hash_bits: int, run_lengths: np.ndarray | int = 1
    ) -> MaxEnt:
        """Create the unigram model. Each mass covers `run_lengths` consecutive codes."""
        tree = ClassTree.of_runs(
            code_mass, np.broadcast_to(run_lengths, len(code_mass))
        )
        return cls(tree, np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32))

    def working_copy(self) -> MaxEnt:
        """Return a copy with half-precision weights upcast to cache-line-aligned float32 rows."""
        row_bytes = _ROW_DTYPE.itemsize
        buffer = np.empty((len(self.weights) + 1) * row_bytes, np.uint8)
        weights = np.ndarray(
            self.weights.shape, np.float32, buffer, -buffer.ctypes.data % row_bytes
        )
        for chunk in _chunk_slices(len(weights)):
            from_half(self.weights[chunk], out=weights[chunk])
        return replace(self, weights=weights)

    def log10_gain(self, codes: RaggedArray) -> np.ndarray:
        """Return each text's log10 likelihood ratio against the unigram model."""
        paths = self._decide(codes)
        ratios = paths.odds.take(paths.chosen) / paths.totals / paths.priors
        gains = np.bincount(paths.tokens, np.log10(ratios), len(codes.values))
        return codes.holding(gains).sums()

    def learn(
        self, codes: RaggedArray, update_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Take one gradient ascent step on the batch's log-likelihood.

        `update_counts` tracks updates per weight row and is modified in place. A row's step size
        decays with the inverse square root of its count. A row that repeats within the batch moves
        by at most twice its mean error.
        """
        paths = self._decide(codes)
        errors = paths.odds
        _scale_rows(errors, -1 / paths.totals)
        errors.ravel()[paths.chosen] += 1
        row_view = self.weights.view(_ROW_DTYPE)[:, 0]
        for row_ids, batch_counts, gradients in _sum_by_row(paths.rows, errors):
            update_counts[row_ids] = total_counts = (
                update_counts.take(row_ids) + batch_counts
            )
            step_sizes = np.minimum(
                learning_rate / np.sqrt(total_counts + _PRIOR_COUNT), 2 / batch_counts
            )
            _scale_rows(gradients, step_sizes.astype(np.float32))
            gradients += self.weights.take(row_ids, axis=0)
            row_view[row_ids] = gradients.view(_ROW_DTYPE)[:, 0]

    def _decide(self, codes: RaggedArray) -> SoftmaxPaths:
        tokens, classes, targets, prior_rows = self.tree.paths(codes.values)
        row_ids = _hash_contexts(codes).take(tokens, axis=1)
        row_ids += classes
        row_ids &= len(self.weights) - 1
        odds = np.empty((len(tokens), BRANCHING_FACTOR), np.float32)
        totals = np.empty(len(tokens), np.float32)
        for chunk in _chunk_slices(len(tokens)):
            logits = self.weights.take(row_ids[0, chunk], axis=0)
            for feature_row_ids in row_ids[1:, chunk]:
                logits += self.weights.take(feature_row_ids, axis=0)
            np.exp(logits.clip(-20, 20, out=logits), out=logits)
            np.multiply(
                logits,
                self.tree.priors.take(prior_rows[chunk], axis=0),
                out=odds[chunk],
            )
            totals[chunk] = np.einsum("ij->i", odds[chunk])
        target_indices = np.arange(len(tokens)) * BRANCHING_FACTOR + targets
        priors = self.tree.priors.take(prior_rows * BRANCHING_FACTOR + targets)
        return SoftmaxPaths(tokens, row_ids, odds, totals, target_indices, priors)


def _chunk_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CACHED_ROWS) for start in range(0, num_rows, _CACHED_ROWS)
    )


def _hash_contexts(codes: RaggedArray) -> np.ndarray:
    """Hash each feature's context words for every token, zero-padding the start of each text."""
    words = codes.holding(codes.values.astype(np.uint64) + 1)
    lagged = {lag: words.lagged(lag) for lag in set().union(*FEATURES)}
    contexts = []
    for feature_id, lags in enumerate(FEATURES, 1):
        context = np.full(1, feature_id, np.uint64)
        for lag in lags:
            context = context * GOLDEN_RATIO_64 + lagged[lag]
        contexts.append(mix64(context).view(np.int64))
    return np.stack(contexts)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> None:
    # Broadcasting over rows this short is slower than repeating the factors, four at a time.
    rows *= (
        factors.repeat(4)
        .reshape(-1, 4)
        .repeat(BRANCHING_FACTOR // 4, axis=0)
        .reshape(rows.shape)
    )


def _sum_by_row(
    row_ids: np.ndarray, errors: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield distinct weight row indices, their occurrence counts and summed errors, in chunks.

    Sorting and differencing cumulative sums is much faster in NumPy than a scatter-add, and viewing
    float pairs as complex numbers halves the number of cumulative sums. The output buffer is
    reused, so each chunk overwrites the previous chunk's sums.
    """
    pairs = row_ids << 32
    pairs |= np.arange(len(errors))
    pairs = pairs.ravel()
    pairs.sort()
    # Start each chunk at a weight row's first pair, so that no row spans two chunks.
    split_points = np.searchsorted(pairs, pairs[::_CACHED_ROWS] >> 32 << 32)
    chunks = np.split(pairs, np.unique(split_points)[1:])
    buffer = np.zeros((max(map(len, chunks)) + 1, BRANCHING_FACTOR), np.float32)
    for chunk in chunks:
        sorted_row_ids = chunk >> 32
        is_boundary = np.ones(len(chunk) + 1, bool)
        np.not_equal(sorted_row_ids[1:], sorted_row_ids[:-1], out=is_boundary[1:-1])
        (boundaries,), prefix_sums = is_boundary.nonzero(), buffer[: len(is_boundary)]
        errors.take(chunk & 0xFFFFFFFF, axis=0, out=prefix_sums[1:], mode="clip")
        complex_view = prefix_sums.view(np.complex64)
        boundary_sums = (
            complex_view.cumsum(axis=0, out=complex_view)
            .take(boundaries, axis=0)
            .view(np.float32)
        )
        buffer[0] = boundary_sums[-1]
        sums = np.subtract(
            boundary_sums[1:], boundary_sums[:-1], out=buffer[1 : len(boundaries)]
        )
        yield sorted_row_ids.take(boundaries[:-1]), boundaries[1:] - boundaries[
            :-1
        ], sums

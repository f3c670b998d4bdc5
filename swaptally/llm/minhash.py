"""Shingle sets and their banded one-permutation MinHash signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa

from swaptally.llm.ragged import GOLDEN_RATIO_64, RaggedArray, hash_words, mix64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of `shingle_words` words; a
    shorter text becomes a single shingle. Two texts are near duplicates if their sets have a
    Jaccard similarity of at least `threshold`. The band count is chosen so that a pair exactly at
    the threshold shares no bucket with probability at most `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bins_per_band: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bins_per_band) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands, and therefore of buckets per text."""
        return bands_needed(self.threshold, self.bins_per_band, self.miss_probability)

    def is_reached(self, intersection_size, union_size):
        """Check whether Jaccard similarity meets the threshold, on arrays or Spark columns."""
        threshold = Fraction(str(self.threshold))
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted shingle set, empty if the text is null or has no words."""
        words = hash_words(texts)
        shingles = words.values
        for lag in range(1, self.shingle_words):
            shingles = mix64(shingles * GOLDEN_RATIO_64 + words.lagged(lag))
        first_shingle_end = np.repeat(
            np.minimum(words.sizes, self.shingle_words) - 1, words.sizes
        )
        bags = words.holding(shingles).where(words.positions >= first_shingle_end)
        for row in range(len(bags)):
            bags[row].sort()
        return bags.where((bags.values != bags.lagged(1)) | (bags.positions == 0))

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket per band for each set. Empty sets get no buckets."""
        signatures = densified_signatures(sets, self.bands * self.bins_per_band)[
            sets.sizes > 0
        ]
        keys = np.arange(self.bands, dtype=np.uint64)
        for minhashes in np.hsplit(signatures, self.bins_per_band):
            keys = mix64(keys * GOLDEN_RATIO_64 + minhashes)
        return RaggedArray.of_sizes(
            keys.ravel().view(np.int64), (sets.sizes > 0) * self.bands
        )


def bands_needed(similarity: float, band_width: int, miss_probability: float) -> int:
    """Return the band count that caps the false negative rate at `miss_probability`."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_width)))


def densified_signatures(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Compute a one-permutation MinHash signature of `num_bins` values for each sorted set.

    The hash range is split into bins, and each bin keeps its minimum. An empty bin probes other
    bins in its own pseudo-random order, identical across sets, and copies the first non-empty one
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Two
    signatures agree in a bin with probability equal to the Jaccard similarity of their sets.
    """
    flat_bins = sets.rows * num_bins + (
        (sets.values >> 32) * np.uint64(num_bins) >> 32
    ).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    minhashes = np.zeros(len(sets) * num_bins, np.uint64)
    is_filled = np.zeros(len(sets) * num_bins, bool)
    minhashes[flat_bins[min_idx]], is_filled[flat_bins[min_idx]] = (
        sets.values[min_idx],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(sets.sizes > 0, num_bins))
    for iteration in count():
        if not len(empty_bins):
            return minhashes.reshape(len(sets), num_bins)
        # The few bins that are still empty belong to tiny sets, so batch more probes per iteration.
        num_probes = 1 << min(iteration, 5)
        probe_hashes = mix64(
            np.arange(num_bins * num_probes, dtype=np.uint64)
            + np.uint64(iteration + 1 << 32)
        )
        row_idx, bin_idx = np.divmod(empty_bins, num_bins)
        probed_bins = (
            (probe_hashes % num_bins)
            .astype(np.int64)
            .reshape(num_bins, num_probes)[bin_idx]
        )
        probed_bins += row_idx[:, None] * num_bins
        source_bins = probed_bins[
            np.arange(len(empty_bins)), is_filled[probed_bins].argmax(axis=1)
        ]
        minhashes[empty_bins] = minhashes[source_bins]
        empty_bins = empty_bins[~is_filled[source_bins]]

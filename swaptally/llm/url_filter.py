"""Rule-based URL filtering, with character-level language models as a fallback.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's
`log_ratio` is the per-character log-likelihood ratio of rejected to accepted. A monotonic
calibration curve, fitted on held-out URLs, maps that ratio to a rejection probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.llm.expressions import or_empty, make_struct
from swaptally.llm.frequent import most_frequent
from swaptally.llm.ragged import RaggedArray
from swaptally.llm.tasks import map_chunks, with_computed_columns
from swaptally.sources.scratch import Snapshot

ALLOW, BLOCK = "allow", "block"

MAX_CONTEXT_LENGTH = 5
MAX_NGRAMS = 500_000
CALIBRATION_FOLDS = 5

# Favor precision: false positives drop good pages, while false negatives still reach text filters.
BLOCK_PROBABILITY = 0.9

# Pseudo-count given to the next lower-order context. With a much smaller value, the models
# would overfit to IDs in URL paths.
SMOOTHING = 64.0

# Symbols are byte values plus 1, and end/start markers. 0 is unused, so a key encodes its length.
_END, _START = 257, 258
_SYMBOL_BITS = 9

_BINS_PER_UNIT = 200
_MAX_LOG_RATIO = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host, its subdomains and the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class _SortedCounts:
    """Counts indexed by sorted keys. A trailing sentinel key keeps binary searches in bounds."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, counts: np.ndarray) -> _SortedCounts:
        unique_keys, inverse = np.unique(
            np.append(keys, np.iinfo(np.int64).max), return_inverse=True
        )
        return cls(unique_keys, np.bincount(inverse, np.append(counts, 0)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


class MarkovModel:
    """A byte-level n-gram model that interpolates each order with the next lower order.

    Pruned n-grams back off to the shorter context, so the effective order depends on frequency.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._ngrams = _SortedCounts.summing(ngrams, counts)
        self._contexts = _SortedCounts.summing(ngrams >> _SYMBOL_BITS, counts)

    def mean_log_likelihood(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's natural log-likelihood, averaged over its bytes and end marker."""
        symbols = _encode_urls(urls)
        probability = np.full(len(symbols.values), 1 / _END)
        for ngrams in _ngrams(symbols):
            contexts = ngrams >> _SYMBOL_BITS
            retained_count = self._contexts.of(contexts)
            # A context is also an n-gram, and its own count includes rare, pruned continuations.
            total = np.maximum(retained_count, self._ngrams.of(contexts)) + SMOOTHING
            probability = (
                self._ngrams.of(ngrams) + (total - retained_count) * probability
            ) / total
        return symbols.holding(np.log(probability)).sums() / symbols.sizes


@dataclass(frozen=True)
class UrlClassifier:
    """The accepted and rejected URL models, with a piecewise-linear calibration curve."""

    accepted: MarkovModel
    rejected: MarkovModel
    ratios: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.5,)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `log_ratio` and `block_probability` columns computed from `url`."""
        broadcast = df.sparkSession.sparkContext.broadcast(self)
        schema = "log_ratio double, block_probability double"
        return with_computed_columns(
            df, "url", lambda urls: broadcast.value._judge(urls), schema
        )

    def calibrated_on(self, labelled_df: DataFrame) -> UrlClassifier:
        """Return this classifier calibrated by isotonic regression on at most 8,001 bins."""
        ratio = F.least(
            F.greatest("log_ratio", F.lit(-_MAX_LOG_RATIO)), F.lit(_MAX_LOG_RATIO)
        )
        grouped = self.score(labelled_df).groupBy(F.round(ratio * _BINS_PER_UNIT))
        bins_df = grouped.agg(
            F.min(ratio), F.max(ratio), F.count("*"), F.count_if("rejected")
        )
        pools: list[_CalibrationBin] = []
        for _, *bin_stats in sorted(bins_df.collect()):
            pool = _CalibrationBin(*bin_stats)
            while pools and not pool.exceeds(pools[-1]):
                pool = pools.pop().joined(pool)
            pools.append(pool)
        if len(pools) < 2:
            return self
        curve = {
            ratio: pool.smoothed
            for pool in pools
            for ratio in (pool.lowest, pool.highest)
        }
        return replace(self, ratios=tuple(curve), probabilities=tuple(curve.values()))

    def _judge(self, urls: pa.Array) -> dict:
        ratios = self.rejected.mean_log_likelihood(
            urls
        ) - self.accepted.mean_log_likelihood(urls)
        probabilities = np.interp(ratios, self.ratios, self.probabilities)
        return {"log_ratio": ratios, "block_probability": probabilities}


class _CalibrationBin(NamedTuple):
    """Total and rejected URL counts for a range of log ratios."""

    lowest: float
    highest: float
    urls: int
    rejected: int

    @property
    def smoothed(self) -> float:
        """The rejection rate, Laplace-smoothed so that small samples never yield 0 or 1."""
        return (self.rejected + 1) / (self.urls + 2)

    def exceeds(self, other: _CalibrationBin) -> bool:
        has_higher_rate = self.rejected * other.urls > other.rejected * self.urls
        return has_higher_rate and self.smoothed > other.smoothed

    def joined(self, upper_bin: _CalibrationBin) -> _CalibrationBin:
        url_count = self.urls + upper_bin.urls
        rejected_count = self.rejected + upper_bin.rejected
        return _CalibrationBin(
            self.lowest, upper_bin.highest, url_count, rejected_count
        )


def train_classifier(
    labelled_df: DataFrame, max_ngrams: int = MAX_NGRAMS
) -> UrlClassifier:
    """Train a classifier on all rows with a non-null `url` and boolean `rejected` label.

    A fifth of the URLs is held out by hash for calibration, and the rest is used for training. All
    n-grams are counted, and each model keeps the `max_ngrams` most frequent. If the log ratio is
    not predictive on the holdout set (e.g. it contains only one class), every probability is 0.5.
    """

    def count_ngrams(chunk: pa.RecordBatch) -> dict:
        symbols = _encode_urls(chunk["url"])
        labels = chunk["rejected"].to_numpy(zero_copy_only=False)[symbols.rows]
        keys = np.concatenate([2 * ngrams + labels for ngrams in _ngrams(symbols)])
        keys, counts = np.unique(keys, return_counts=True)
        return {"rejected": keys % 2 == 1, "ngram": keys // 2, "count": counts}

    def build_model(counts_df: DataFrame) -> MarkovModel:
        top_ngrams = most_frequent(counts_df, ["ngram"], max_ngrams)
        return MarkovModel(
            top_ngrams["ngram"].to_numpy(), top_ngrams["count"].to_numpy()
        )

    urls_df = labelled_df.select("url", "rejected").dropna()
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    schema = "rejected boolean, ngram long, count long"
    totals_df = (
        map_chunks(urls_df.where(~is_holdout), count_ngrams, schema, "url")
        .groupBy("rejected", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    with Snapshot(totals_df, "url-ngrams") as df:
        models = build_model(df.where("NOT rejected")), build_model(
            df.where("rejected")
        )
    return UrlClassifier(*models).calibrated_on(urls_df.where(is_holdout))


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier | None = None,
    block_probability: float = BLOCK_PROBABILITY,
) -> DataFrame:
    """Assign each page (`page_id`, `url`) a `verdict` by rule, falling back to the classifier.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `url`, `log_ratio` and
    `block_probability`. If `classifier` is omitted, one is trained on the URLs that match a rule.
    The longest matching rule applies, with ties broken by rule order. A URL that is null or has no
    `://` gets an empty host and path. Null URLs are scored as empty strings, and long URLs are not
    truncated. Duplicate rows are each counted and get the same verdict, and `page_id` may be null.
    Other columns are ignored, and an empty input produces an empty result.
    """
    host, path = split_url(F.col("url"))
    parsed_df = pages_df.select(
        "page_id", "url", host.alias("host"), path.alias("path")
    )
    labelled_df = (
        parsed_df.select("*", _longest_matching_rule(rules).alias("by"))
        .select("*", "by.*")
        .drop("by")
    )
    if classifier is None:
        classifier = train_classifier(
            labelled_df.withColumn("rejected", F.col("verdict") == BLOCK)
        )
    prediction = F.when(
        F.col("block_probability") >= block_probability, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", prediction).alias("verdict")
    audit_cols = ["url", "log_ratio", "block_probability"]
    return classifier.score(labelled_df).select(
        "page_id", "host", "path", "rule", verdict, *audit_cols
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path, excluding the query and fragment."""
    host, path = (
        F.regexp_extract(or_empty(url), "://([^/?#]*)([^?#]*)", idx) for idx in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        in_domain = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        result = make_struct(rule=F.lit(str(rule)), verdict=F.lit(rule.verdict))
        return F.when(in_domain & F.col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_match)


def _encode_urls(urls: pa.Array) -> RaggedArray:
    url_bytes = RaggedArray.from_bytes(pc.ascii_lower(urls))
    symbols = np.insert(
        url_bytes.values.astype(np.int64) + 1, url_bytes.offsets[1:], _END
    )
    return RaggedArray.of_sizes(symbols, url_bytes.sizes + 1)


def _ngrams(symbols: RaggedArray) -> Iterator[np.ndarray]:
    """Yield bit-packed n-grams of increasing order, with the last symbol in the lowest bits."""
    ngrams = symbols.values
    yield ngrams
    for lag in range(1, MAX_CONTEXT_LENGTH + 1):
        lagged = symbols.lagged(lag)
        ngrams = ngrams | np.where(lagged == 0, _START, lagged) << _SYMBOL_BITS * lag
        yield ngrams

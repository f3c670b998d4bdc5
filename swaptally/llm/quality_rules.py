"""Quality rules, applied as a cascade that short-circuits at a document's first failed rule.

Each rule's cost and rejection rate are estimated on a sample, and the rules with the most
rejections per second run first (Hellerstein and Stonebraker, "Predicate Migration", 1993). The
order affects the cost and the reported rule, but never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.expressions import (
    let,
    map_ngrams,
    or_empty,
    make_struct,
    split_words,
)
from swaptally.sources.scratch import Snapshot

SAMPLE_DOCUMENTS = 1000
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Timing differences below this threshold are noise.
_MIN_DURATION_SECONDS = 0.005


@dataclass(frozen=True)
class TextMetrics:
    """Metrics used by quality rules, computed from a non-null text column and its words."""

    text: Column
    words: Column

    @property
    def n_words(self) -> Column:
        """Number of words, delimited by ASCII whitespace."""
        return F.size(self.words).cast("long")

    @property
    def word_chars(self) -> Column:
        """Total number of code points in all words."""
        return F.length(F.array_join(self.words, "")).cast("long")

    @property
    def n_symbols(self) -> Column:
        """Number of symbol characters typical of markup and spam."""
        return self.count_of("[#*$%&|<>]")

    @property
    def lines(self) -> Column:
        """Non-blank lines of the text."""
        return F.filter(F.split(self.text, "\n"), lambda line: line.rlike(r"\S"))

    @property
    def n_dup_lines(self) -> Column:
        """Number of non-blank lines that duplicate an earlier line."""
        num_duplicates = let(
            self.lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        )
        return num_duplicates.cast("long")

    @property
    def n_repeat_words(self) -> Column:
        """Number of words covered by a repeated trigram, including its first occurrence."""
        return _count_repeated_ngram_words(self.words, 3).cast("long")

    def count_of(self, pattern: str) -> Column:
        """Count the matches of a regular expression in the text."""
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true when a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: QualityRule
    rejected: float
    seconds: float


BASE_RULES = (
    QualityRule("few_words", lambda metrics: metrics.n_words < 50),
    QualityRule(
        "repeated_phrases", lambda metrics: 2 * metrics.n_repeat_words > metrics.n_words
    ),
)

# Inspired by the filters in Rae et al., "Scaling Language Models" (2021), but with no word list
# or maximum length, so they apply to any whitespace-delimited language.
STYLE_RULES = (
    QualityRule(
        "repeated_lines",
        lambda metrics: 2 * metrics.n_dup_lines > F.size(metrics.lines),
    ),
    QualityRule("symbols", lambda metrics: 10 * metrics.n_symbols > metrics.n_words),
    QualityRule(
        "word_length",
        lambda metrics: ~F.try_divide(metrics.word_chars, metrics.n_words).between(
            3, 12
        ),
    ),
    QualityRule(
        "capitals", lambda metrics: 2 * metrics.count_of(r"\p{Lu}") > metrics.word_chars
    ),
    QualityRule(
        "few_letters",
        lambda metrics: 2 * metrics.count_of(r"[^\s\p{L}\p{M}]") > metrics.word_chars,
    ),
)

RULES = BASE_RULES + STYLE_RULES


def evaluate_on_text(func: Callable[[TextMetrics], Column]) -> Column:
    """Evaluate `func` on the metrics of the `text` column, splitting it into words only once."""
    return let(
        split_words("text"), lambda words: func(TextMetrics(or_empty("text"), words))
    )


def first_failed_rule(rules: Sequence[QualityRule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null. Later rules are not evaluated."""
    reasons = [F.when(rule.rejects(metrics), rule.name) for rule in rules]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def estimate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_size: int = SAMPLE_DOCUMENTS
) -> list[RuleEstimate]:
    """Measure each rule's rejection rate and runtime on about `sample_size` random documents.

    The overhead of starting a job, reading the sample and splitting it into words is subtracted,
    since a cascade incurs it only once.
    """
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sampled_docs = docs.select("text").sample(fraction, seed=0).hint("rebalance")
    with Snapshot(sampled_docs, "rule-sample") as sample:

        def profile_rule(rule: QualityRule) -> RuleEstimate:
            rate_df = sample.agg(
                F.avg(F.zeroifnull(evaluate_on_text(rule.rejects).cast("int")))
            )
            start_time = perf_counter()
            return RuleEstimate(
                rule, rate_df.first()[0] or 0.0, perf_counter() - start_time
            )

        noop_rule = QualityRule("idle", lambda metrics: metrics.n_words < 0)
        noop_before, *raw_estimates, noop_after = map(
            profile_rule, [noop_rule, *rules, noop_rule]
        )
    overhead = min(noop_before.seconds, noop_after.seconds)
    return [
        RuleEstimate(
            est.rule, est.rejected, max(est.seconds - overhead, _MIN_DURATION_SECONDS)
        )
        for est in raw_estimates
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by rejections per second, descending. Break ties by cost, then input order."""
    ranked = sorted(
        estimates, key=lambda est: (-est.rejected / est.seconds, est.seconds)
    )
    return [estimate.rule for estimate in ranked]


def apply_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add `rejected_by`: the first rule in the cascade that rejects the row's `text`, or null.

    Null text is treated as empty, and text is never truncated. Rows are evaluated independently,
    so duplicates get the same result and empty input stays empty. Other columns are preserved and
    may contain nulls; an existing `rejected_by` column is replaced.
    """
    return docs.withColumn("rejected_by", _rejection_reason(docs, rules))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that `apply_rules` does not reject, with all columns unchanged."""
    return docs.where(_rejection_reason(docs, rules).isNull())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = STYLE_RULES
) -> DataFrame:
    """Return each row's `doc_id`, its `METRIC_COLUMNS`, and the `base_failed` and `kept` flags.

    The base rules are evaluated on the computed metrics, and only rows that pass them enter the
    cascade of `rules`. Edge cases are handled as in `apply_rules`, but other columns are dropped.
    """
    metrics_struct = evaluate_on_text(
        lambda metrics: make_struct(
            **{name: getattr(metrics, name) for name in METRIC_COLUMNS}
        )
    )
    metrics_df = docs.select("doc_id", "text", metrics_struct.alias("measures"))
    # The struct has a field for each `TextMetrics` property that the base rules read.
    base_failed = first_failed_rule(BASE_RULES, F.col("measures")).isNotNull()
    passes_rules = F.when(base_failed, False).otherwise(
        _rejection_reason(docs, rules).isNull()
    )
    return metrics_df.select(
        "doc_id",
        "measures.*",
        *alias_columns(base_failed=base_failed, kept=passes_rules),
    )


def _rejection_reason(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    ordered_rules = order_rules(estimate_rules(docs, rules))
    return evaluate_on_text(lambda metrics: first_failed_rule(ordered_rules, metrics))


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count words in repeated n-grams by sorting on hash and comparing neighbours word by word.

    Each n-gram's position replaces the low bits of its hash, since primitives sort much faster.
    """

    def count_covered_words(keys: Column, pos_mask: Column) -> Column:
        def get_start(key: Column) -> Column:
            return key.bitwiseAND(pos_mask).cast("int")

        def is_same_ngram(key: Column, other: Column) -> Column:
            same_words = F.slice(words, get_start(key) + 1, n) == F.slice(
                words, get_start(other) + 1, n
            )
            return (
                key.bitwiseOR(pos_mask).eqNullSafe(other.bitwiseOR(pos_mask))
                & same_words
            )

        def is_repeated(key: Column, idx: Column) -> Column:
            return is_same_ngram(key, F.get(keys, idx - 1)) | is_same_ngram(
                key, F.get(keys, idx + 1)
            )

        spans = F.transform(
            F.filter(keys, is_repeated),
            lambda key: F.sequence(get_start(key), get_start(key) + n - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_with_mask(pos_mask: Column) -> Column:
        keys = map_ngrams(
            words, n, lambda key, pos: key.bitwiseOR(pos_mask) - pos_mask + pos
        )
        return let(
            F.sort_array(keys),
            lambda sorted_keys: count_covered_words(sorted_keys, pos_mask),
        )

    position_bits = F.length(F.bin(F.size(words)))
    return let(
        F.call_function("shiftleft", F.lit(1).cast("long"), position_bits) - 1,
        count_with_mask,
    )

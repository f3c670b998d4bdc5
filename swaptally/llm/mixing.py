"""Mixing sources to target weights by systematic sampling.

Every document in a source has the same, possibly fractional, expected copy count. These counts are
accumulated within the source and shifted by one random offset, and a document is emitted once per
integer in its interval (Madow, "On the Theory of Systematic Sampling", 1949). Its copy count is
therefore the expected count rounded up or down. Documents are ordered by size, which keeps the
sampled word count within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.llm.expressions import split_words
from swaptally.operators.joins import broadcast_join_if_small, lookup_join
from swaptally.operators.ordered import SLICE, accumulate, slice_hot_keys
from swaptally.sources.scratch import Snapshot, materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_SIZE_CLASSES_PER_DOUBLING = 32

# Decimal sums are exact, so they do not depend on how the documents are partitioned into slices.
_COPIES_TYPE = "decimal(30, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. `weigh` adds a `weight` to a DataFrame with one row per `source`.

    A budget of `volume` times the corpus word count is allocated to sources by weight. Each source
    is capped at `max_copies` times its own word count, and the excess is redistributed.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0


def weights_by_name(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to `others` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source") == name, weight) for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(others)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = ["is_null", "source"]
        keyed = sources.withColumns({"all": F.lit(0), "is_null": F.isnull("source")})
        sliced = slice_hot_keys(keyed, ["all"], order_by).withColumn("rank", F.lit(1))
        ranked = accumulate(sliced, ["all"], SLICE, order_by, {"rank": F.sum})
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.lit(list(weights))[weight_idx].alias("weight")
        )

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of `docs` (`doc_id`, `text`, `source`).

    Each output row has `doc_id`, its `size` in words, its source's `source_size` and `target`, the
    sampled word count (`taken`), and `copies`. The result depends only on the rows and the seed,
    since documents of similar size are ordered by a hash. Null or empty text has size 0, and a
    source without words gets no copies. Null is treated as a separate source. Duplicate rows and
    rows with a null id are sampled like any other. Other columns are ignored, and empty input
    produces empty output.
    """
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = _count_copies(
        docs.select("doc_id", "text", "source"), F.struct("doc_id"), config
    )
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row as many times as `plan_mix` specifies, with all columns unchanged."""
    plan = _count_copies(docs, F.struct("*"), config)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _count_copies(docs: DataFrame, payload: Column, config: MixConfig) -> DataFrame:
    """Compute `copies` per document. The `payload` struct is kept as `row` and shuffled once."""
    sampling_cols = alias_columns(
        source_key=F.xxhash64(F.isnull("source"), "source"),
        size=F.size(split_words("text")).cast("long"),
        draw=_deterministic_uniform(config.seed, "doc_id", "text"),
    )
    sized_docs = docs.select(*sampling_cols, "source", payload.alias("row")).withColumn(
        "size_class", F.floor(F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    )
    stratified = broadcast_join_if_small(
        sized_docs.drop("source"),
        _build_strata(sized_docs, config),
        ["source_key", "size_class"],
        "left",
    )
    # Split large strata by `draw` to avoid task skew from a hot source or a large number of copies.
    slice_id = F.shiftleft("size_class", 32) + F.floor(F.col("draw") * F.col("slices"))
    sliced = stratified.withColumns({SLICE: slice_id, "so_far": F.col("expected")})
    running_totals = accumulate(
        sliced, ["source_key"], SLICE, ["draw"], {"so_far": F.sum}
    )
    interval_end = F.col("so_far").cast(_COPIES_TYPE) + _deterministic_uniform(
        config.seed, "source_key"
    ).cast(_COPIES_TYPE)
    copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return running_totals.withColumn("copies", copies.cast("int"))


def _build_strata(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `slices`, `expected` copies, and source size and target per source and size class."""
    aggregations = alias_columns(documents=F.count("*"), words=F.sum("size"))
    stratum_counts = sized_docs.groupBy("source_key", "source", "size_class").agg(
        *aggregations
    )
    with Snapshot(stratum_counts, "strata") as strata:
        total_docs, total_words = strata.agg(F.sum("documents"), F.sum("words")).first()
        sources = strata.groupBy("source_key", "source").agg(
            F.sum("words").alias("source_size")
        )
        with Snapshot(config.weigh(sources), "sources") as weighted_sources:
            targets = _allocate_source_targets(
                weighted_sources, config.volume * (total_words or 0), config.max_copies
            )
            num_partitions = int(
                sized_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            derived_cols = alias_columns(
                slices=F.ceil(F.col("documents") * num_partitions / (total_docs or 1)),
                expected=F.zeroifnull(F.try_divide("target", "source_size")).cast(
                    _COPIES_TYPE
                ),
            )
            with_targets = lookup_join(strata, targets, ["source_key"])
            columns = [
                "source_key",
                "size_class",
                "source_size",
                "target",
                *derived_cols,
            ]
            return materialize(with_targets.select(columns), "mix")


def _allocate_source_targets(
    sources: DataFrame, word_budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` word count by weighted water-filling.

    Words per unit of weight increase until the capped allocations sum to the budget. Every pass
    caps at least one more source and collects only three aggregates to the driver.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight").cast("double")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = F.least(weight * words_per_weight, cap).alias("target")
            return sources.select("source_key", "source_size", target)
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a reproducible pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) / float(1 << 52)

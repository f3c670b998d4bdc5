"""Mergeable aggregates that update incrementally without reprocessing earlier rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

Transform = Callable[[DataFrame], DataFrame]
MergeRules = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class State:
    """The definition of an aggregate, shared by full builds, batch refreshes and streams.

    `contributions` maps each input row to a partial aggregate. `merge` combines partial aggregates
    into one row per key, and must be associative and commutative. The stored state is partitioned
    by the keys in `partition_by`.
    """

    name: str
    keys: tuple[str, ...]
    contributions: Transform
    merge: Transform
    partition_by: tuple[str, ...] = ()

    @classmethod
    def grouped(
        cls,
        name: str,
        keys: tuple[str, ...],
        contributions: Transform,
        rules: MergeRules,
        partition_by: tuple[str, ...] = (),
    ) -> State:
        """Create a state that merges each column with its aggregate function in `rules`."""
        merge = partial(merge_by, keys=keys, rules=rules)
        return cls(name, keys, contributions, merge, partition_by)

    def build(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` into one state row per key."""
        return self.merge(self.contributions(df))


def merge_by(parts: DataFrame, keys: Sequence[str], rules: MergeRules) -> DataFrame:
    """Merge partial aggregates by key. Map-side aggregation limits skew from hot keys."""
    return parts.groupBy(*keys).agg(
        *(agg_fn(column).alias(column) for column, agg_fn in rules.items())
    )

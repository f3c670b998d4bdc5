"""Count nested intervals without a pairwise range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaptally.functions.decimals import or_zero
from swaptally.operators.joins import lookup_join, union_all
from swaptally.operators.mergeable import merge_by
from swaptally.operators.ordered import before

_BITS = 64


def count_nested(outer: DataFrame, inner: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the inner intervals strictly contained in each distinct outer interval, as `nested`.

    Both DataFrames have `keys` and integer `start` and `end` columns, with `start` < `end`.

    Of two starts, the smaller has a 0 at the most significant bit where they differ. An outer and
    an inner interval therefore share at most one (bit, higher bits) group, within which a running
    count ordered by `end` checks the end condition. This takes O(n log n) rather than O(n^2).
    """
    group_keys = [*keys, "bit", "higher_bits"]
    outer_bits = _explode_start_bits(
        outer.select(*keys, "start", "end").distinct()
    ).where("NOT is_set AND shiftright(start, bit) != shiftright(end, bit)")
    ends = union_all(
        df.select(*group_keys, "end", F.lit(weight).alias("intervals"))
        for df, weight in [
            (outer_bits, 0),
            (_explode_start_bits(inner).where("is_set"), 1),
        ]
    )
    # Pre-aggregate to one row per distinct end, so windows stay small even for hot keys.
    running_counts = merge_by(
        ends, [*group_keys, "end"], {"intervals": F.sum}
    ).withColumn(
        "passed", or_zero(F.sum("intervals").over(before(group_keys, ["end"])))
    )
    return (
        lookup_join(outer_bits, running_counts, [*group_keys, "end"])
        .groupBy(*keys, "start", "end")
        .agg(F.sum("passed").alias("nested"))
    )


def _explode_start_bits(intervals: DataFrame) -> DataFrame:
    """Return one row per bit of `start`, flipping the sign bit so negatives sort correctly."""
    prefix_expr = f"shiftrightunsigned(start ^ shiftleft(1L, {_BITS - 1}), bit)"
    bits = intervals.selectExpr("*", f"explode(sequence(0, {_BITS - 1})) AS bit")
    return bits.selectExpr(
        "*",
        f"({prefix_expr} & 1) = 1 AS is_set",
        f"shiftrightunsigned({prefix_expr}, 1) AS higher_bits",
    )

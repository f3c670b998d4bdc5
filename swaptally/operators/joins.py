"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_TILE = 500

_BYTES_PER_VALUE = 24


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` to `lookup` without sending all rows of a hot key in `df` to one task.

    Adaptive query execution (AQE) broadcasts a side that it measures as small, and otherwise splits
    skewed partitions across tasks. It only splits if both sides come directly from a shuffle and
    nothing downstream reuses the join's partitioning, which is not the case next to an aggregation
    on the same keys. Adding the keys' hash as an extra join key satisfies both conditions.
    """
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides to hash alike"
        )
    key_hash = F.hash(*keys).alias("_key_hash")
    left = df.select("*", key_hash)
    right = lookup.select("*", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_join_if_small(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a small `lookup` to avoid shuffling a wide `df`, or fall back to `lookup_join`.

    AQE would shuffle `df` before it knows the size of the other side, so the lookup, which should
    be materialized, is counted first. It is broadcast only if all its columns are fixed-width and
    its estimated size is within `MAX_BROADCAST_BYTES`.
    """
    is_fixed_width = all(
        isinstance(field.dataType, NumericType | BooleanType) for field in lookup.schema
    )
    if (
        is_fixed_width
        and lookup.count() * len(lookup.columns) * _BYTES_PER_VALUE
        <= MAX_BROADCAST_BYTES
    ):
        return df.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(df, lookup, keys, how)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where few input rows produce many pairs.

    AQE detects skew by input bytes and would leave those pairs in one task. This splits each key's
    rows into tiles on both sides and distributes the tile pairs over a fixed number of partitions.
    Each side is scanned more than once, and `key` must be the only column they share.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = union_all(
        df.select(key, F.lit(side).alias("side")) for side, df in sides.items()
    )
    row_counts = {side: F.count_if(F.col("side") == side) for side in sides}
    tile_counts = (
        F.ceil(count / ROWS_PER_TILE).alias(side) for side, count in row_counts.items()
    )
    tiles_per_key = (
        tagged_keys.groupBy(key).agg(*tile_counts).where("_left > 0 AND _right > 0")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(this_side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(sides[this_side], tiles_per_key, [key])
            .withColumn(
                this_side,
                F.pmod(F.xxhash64(*sides[this_side].columns), F.col(this_side)),
            )
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .repartition(num_partitions, key, *sides)
        )

    pairs = (
        salt_and_replicate("_left", "_right")
        .hint("merge")
        .join(salt_and_replicate("_right", "_left"), [key, *sides])
    )
    return pairs.drop(*sides)


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `allow_missing`, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)

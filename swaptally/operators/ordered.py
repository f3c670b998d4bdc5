"""Order-dependent operators that avoid processing all rows of a hot key in one task.

A plain window partitioned by key sorts each key in a single task. These operators window over
buckets of a key's rows instead, and pass only one summary row per bucket through a per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swaptally.functions.clock import DAY, period_number
from swaptally.functions.columns import ColumnOrName
from swaptally.operators.joins import lookup_join
from swaptally.operators.mergeable import MergeRules, merge_by
from swaptally.sources.scratch import Snapshot, materialize

SLICE = "slice"
MIN_HOT_ROWS = 10_000

_TICKS_PER_BUCKET = 10_000


def so_far(
    keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window over a key's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def before(
    keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window over a key's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition each hot key's rows by `order_by` and add the partition id as `slice`.

    `slice` is null for other keys, whose rows are neither shuffled nor copied. Tied rows are also
    spread across slices, so even a large group of duplicates is split.
    """
    key_hash = F.xxhash64(*keys)
    unsliced = rows.withColumn(SLICE, F.lit(None).cast("int"))
    hot_key_hashes = _find_hot_key_hashes(rows, key_hash)
    if not hot_key_hashes:
        return unsliced
    is_hot = key_hash.isin(hot_key_hashes)
    # Ids and range boundaries are non-deterministic across task retries, so materialize both.
    with_ids = rows.where(is_hot).withColumn("_id", F.monotonically_increasing_id())
    hot_snapshot = Snapshot(with_ids, "hot-rows")
    partitioned = hot_snapshot.rows.repartitionByRange(key_hash, *order_by, "_id").drop(
        "_id"
    )
    sliced = materialize(
        partitioned.withColumn(SLICE, F.spark_partition_id()), "slices"
    )
    hot_snapshot.discard()
    return unsliced.where(~is_hot).unionByName(sliced)


def filter_hot_key_rows(rows: DataFrame) -> DataFrame:
    """Return the rows of hot keys. The optimizer prunes the scan of all other rows."""
    return rows.where(F.isnotnull(SLICE))


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_by: Sequence[ColumnOrName],
    rules: MergeRules,
) -> DataFrame:
    """Replace each column in `rules` with its running sum, minimum or maximum per key.

    `bucket_col` must be non-decreasing in `order_by` order, and may be null for keys that need no
    splitting. Each bucket starts with a carry-in row that aggregates all earlier buckets, so a
    window within the bucket gives the result for the whole key.
    """
    grain = [*keys, bucket_col]
    bucket_totals = merge_by(rows.where(F.isnotnull(bucket_col)), grain, rules)
    preceding_window = before(keys, [bucket_col])
    carry_in_rows = bucket_totals.select(
        *grain,
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in rules.items()
        ),
        (F.count("*").over(preceding_window) > 0).alias("_opening"),
    ).where("_opening")
    bucket_window = so_far(grain, [F.desc("_opening"), *order_by])
    return (
        rows.withColumn("_opening", F.lit(False))
        .unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(bucket_window) for name, agg_fn in rules.items()}
        )
        .where("NOT _opening")
        .drop("_opening")
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left-join each row to its key's latest `history` row at or before its `time_col`.

    `time_col` holds integer ticks, such as seconds or days, and `history` has one row per key and
    tick. Unmatched rows get nulls. Each distinct key and tick is resolved once, so a bucket holds
    at most two rows per tick regardless of how often a key occurs in `rows`.
    """
    grain = [*keys, time_col]
    value_cols = [name for name in history.columns if name not in grain]
    history_rows = history.select(
        *grain,
        F.lit(False).alias("_asked"),
        F.struct(time_col, *value_cols).alias("_fact"),
    )
    lookup_keys = rows.select(*grain, F.lit(True).alias("_asked")).distinct()
    timeline = history_rows.unionByName(
        lookup_keys, allowMissingColumns=True
    ).withColumn("_bucket", period_number(time_col, _TICKS_PER_BUCKET))
    as_of_values = (
        accumulate(timeline, keys, "_bucket", [time_col, "_asked"], {"_fact": F.max})
        .where("_asked")
        .select(*grain, *(f"_fact.{name}" for name in value_cols))
    )
    return lookup_join(rows, as_of_values, grain, "left")


def with_lookback_rows(seconds: DataFrame) -> DataFrame:
    """Assign each row to the `day` of its `second`, and copy it to the next day as `is_lookback`.

    A window partitioned by key and `day` then covers the trailing 24 hours of each original row.
    With one row per key and second, a partition never holds more than two days of rows.
    """
    exploded = seconds.withColumn("is_lookback", F.explode(F.lit([False, True])))
    return exploded.withColumn(
        "day", period_number("second", DAY) + F.expr("int(is_lookback)")
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top `limit` rows per key, with the row number in the column named by `rank`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= limit)


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the most frequent keys, capped at the number of shuffle partitions.

    Any key beyond the cap has fewer rows than an average partition, so it needs no splitting.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_counts = (
        rows.groupBy(key_hash).count().where(F.col("count") >= MIN_HOT_ROWS)
    )
    return [
        key for key, _ in hot_key_counts.orderBy(F.desc("count")).take(num_partitions)
    ]

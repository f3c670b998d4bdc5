"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.where(F.isnull(column))


def find_duplicate_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate values with their `occurrences`. Nulls are ignored."""
    counts_df = (
        df.dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.where("occurrences > 1")


def is_unaccepted(column: str, accepted: Collection[str]) -> Column:
    """Check whether a value is non-null and not in `accepted`."""
    return F.isnotnull(column) & ~F.col(column).isin(list(accepted))


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Collection[str]
) -> DataFrame:
    """Return values not in `accepted`, with their `occurrences`. Nulls are ignored."""
    invalid_df = df.where(is_unaccepted(column, accepted))
    return invalid_df.groupBy(column).agg(F.count("*").alias("occurrences"))


def find_orphan_keys(
    child_df: DataFrame,
    child_key: str,
    parent_df: DataFrame,
    parent_key: str,
    count_expr: Column | None = None,
) -> DataFrame:
    """Return each child key missing from the parent as `orphan_key`, with its `child_rows` count.

    If `child_df` is pre-aggregated, pass the aggregate that computes that count as `count_expr`.
    """
    child_rows = (F.count("*") if count_expr is None else count_expr).alias(
        "child_rows"
    )
    key_counts_df = child_df.groupBy(F.col(child_key).alias("orphan_key")).agg(
        child_rows
    )
    return key_counts_df.join(
        parent_df.select(F.col(parent_key).alias("orphan_key")),
        "orphan_key",
        "left_anti",
    )

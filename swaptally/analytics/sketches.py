"""Estimates from bounded-size sketches: distinct traders, quantiles and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import as_double
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TIMESTAMP,
    HAS_POSITIVE_VOLUME,
    filter_trades,
)
from swaptally.sources.scratch import output_folder
from swaptally.sources.tables import publish

# 2^13 registers take at most 8 KiB and have a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# A key is hot if it accounts for at least 1 / HOT_KEY_SHARE_DIVISOR of all trades.
HOT_KEY_SHARE_DIVISOR = 200
NUM_HASH_BUCKETS = 2**14


def daily_trader_sketches(staged: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog sketch of the traders for each token and day."""
    # Hash the address first because the sketch skips empty strings.
    trader_sketch = F.hll_sketch_agg(F.xxhash64("trader"), SKETCH_BITS)
    return (
        filter_trades(staged, HAS_TIMESTAMP)
        .groupBy("token_mint", clock.date_of("block_timestamp").alias("trade_date"))
        .agg(*alias_columns(trades=F.count("*"), traders=trader_sketch))
    )


def approx_token_traders(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct traders per token by day, week and month, using only daily sketches."""
    period_sketches = daily_sketches.selectExpr(
        "*",
        "stack(3, 'day', trade_date, 'week', trunc(trade_date, 'week'),"
        " 'month', trunc(trade_date, 'month')) AS (period, period_start)",
    )
    estimated_traders = F.hll_sketch_estimate(F.hll_union_agg("traders"))
    return period_sketches.groupBy("token_mint", "period", "period_start").agg(
        *alias_columns(
            trades=F.sum("trades"), traders=F.least(estimated_traders, F.sum("trades"))
        )
    )


def approx_trade_size_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of USD trade size per exchange and direction."""
    size_quantiles = F.percentile_approx(
        as_double("volume_usd"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_trades(staged, HAS_DIRECTION, HAS_POSITIVE_VOLUME)
        .groupBy("dex", "trade_direction")
        .agg(
            F.count("*").alias("trades"),
            *(
                size_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_hot_keys(staged: DataFrame) -> DataFrame:
    """Return the markets, tokens and traders that account for at least 0.5% of all trades.

    The first pass counts trades in a fixed number of hash buckets. A hot key always hashes to a hot
    bucket, so the second pass counts only the few keys in those buckets. The result is exact.
    """
    bucketed_keys = staged.selectExpr(
        "stack(3, 'market', market, 'token', other_mint, 'trader', trader) AS (kind, hot_key)"
    ).withColumn("bucket", F.pmod(F.xxhash64("hot_key"), F.lit(NUM_HASH_BUCKETS)))
    hot_buckets = (
        bucketed_keys.groupBy("kind", "bucket")
        .agg(F.count("*").alias("trades"))
        .withColumn("total_trades", F.sum("trades").over(Window.partitionBy("kind")))
        .where(_is_hot("trades"))
    )
    # Safe to broadcast at any input size: at most HOT_KEY_SHARE_DIVISOR buckets per kind are hot.
    return (
        bucketed_keys.join(F.broadcast(hot_buckets), ["kind", "bucket"])
        .groupBy("kind", "hot_key")
        .agg(
            *alias_columns(
                estimated_trades=F.count("*"), total_trades=F.max("total_trades")
            )
        )
        .where(_is_hot("estimated_trades"))
    )


def approx_token_traders_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a compact sketch per token and day, and estimate distinct traders from them."""
    sketches = daily_trader_sketches(Dataset(spark, data_dir).staged)
    stored_sketches = publish(
        sketches, f"{output_folder(spark, output_dir)}/trader_sketches"
    )
    return approx_token_traders(stored_sketches)


def approx_trade_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per exchange and direction."""
    return approx_trade_size_quantiles(Dataset(spark, data_dir).staged)


def approx_hot_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (heavy hitters) without keeping a count for every key."""
    return approx_hot_keys(Dataset(spark, data_dir).staged)


def _is_hot(count_column: str) -> Column:
    return F.col(count_column) * HOT_KEY_SHARE_DIVISOR >= F.col("total_trades")

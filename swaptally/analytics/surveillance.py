"""Market abuse detection: liquidity drops, wash trading and launch sniping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY, ratio, sum_of_sums, sum_where
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_LIQUIDITY,
    HAS_MARKET,
    HAS_TOKEN,
    HAS_TRADER,
    HAS_TIMESTAMP,
    HAS_POSITIVE_VOLUME,
    bought_usd,
    is_buy,
    is_sell,
    filter_trades,
    net_proceeds_usd,
)
from swaptally.operators.joins import lookup_join
from swaptally.operators.ordered import with_lookback_rows
from swaptally.sources.scratch import materialize

# A pool counts as dropped at 1/5 of its peak liquidity or less, and recovered at 1/2 or more.
DROP_DIVISOR = 5
RECOVERY_DIVISOR = 2
WASH_TOLERANCE_PERCENT = 1
EARLY_SECONDS = 60


def liquidity_drops(staged: DataFrame) -> DataFrame:
    """Return pools that fell to a fifth of their trailing 24-hour peak, with subsequent buys."""
    liquidity = F.col("total_liquidity").cast("decimal(21,9)")
    per_second_stats = materialize(
        filter_trades(staged, HAS_TIMESTAMP, HAS_MARKET, HAS_LIQUIDITY)
        .groupBy("market", clock.to_seconds("block_timestamp").alias("second"))
        .agg(
            *alias_columns(
                high=F.max(liquidity),
                low=F.min(liquidity),
                buys=F.count_if(is_buy()),
                bought_usd=bought_usd(),
            )
        ),
        "market-seconds",
    )
    first_drops = (
        _with_trailing_peak(per_second_stats)
        .where(F.col("low") * DROP_DIVISOR <= F.col("peak"))
        .groupBy("market")
        .agg(
            *alias_columns(
                drop_second=F.min("second"),
                peak_liquidity=F.min_by("peak", "second").cast(QUANTITY),
                low_liquidity=F.min_by("low", "second").cast(QUANTITY),
            )
        )
    )
    is_after_drop = F.expr("second > drop_second")
    is_recovered = F.col("high") * RECOVERY_DIVISOR >= F.col("peak_liquidity")
    dropped_at = clock.from_seconds("drop_second").alias("dropped_at")
    return (
        lookup_join(per_second_stats, first_drops, ["market"])
        .groupBy("market", dropped_at, "peak_liquidity", "low_liquidity")
        .agg(
            *alias_columns(
                buys_after=sum_where(is_after_drop, "buys"),
                bought_after_usd=sum_of_sums(
                    F.when(is_after_drop, F.col("bought_usd")).otherwise(0)
                ),
                recovered=F.bool_or(is_after_drop & is_recovered),
            )
        )
    )


def wash_trading(staged: DataFrame) -> DataFrame:
    """Return daily volume per market from traders who buy and sell similar amounts in a minute."""
    per_minute_stats = (
        filter_trades(staged, HAS_DIRECTION, HAS_TIMESTAMP, HAS_POSITIVE_VOLUME)
        .withColumn("minute_start", clock.period_start("block_timestamp", clock.MINUTE))
        .groupBy("market", "token_mint", "trader", "minute_start")
        .agg(
            *alias_columns(
                trades=F.count("*"),
                volume_usd=F.try_sum("volume_usd"),
                bought=sum_where(is_buy(), "token_amount"),
                sold=sum_where(is_sell(), "token_amount"),
            )
        )
    )
    # Amounts are positive, so a trader who only buys or only sells is never within the tolerance.
    within_tolerance = (
        f"abs(bought - sold) * 100 <= greatest(bought, sold) * {WASH_TOLERANCE_PERCENT}"
    )
    is_wash = F.expr(f"{HAS_TRADER} AND {within_tolerance}")
    daily_stats = per_minute_stats.groupBy(
        "market", clock.date_of("minute_start").alias("trade_date")
    ).agg(
        *alias_columns(
            volume_usd=sum_of_sums("volume_usd"),
            wash_trades=sum_where(is_wash, "trades"),
            wash_volume_usd=sum_of_sums(
                F.when(is_wash, F.col("volume_usd")).otherwise(0)
            ),
            wash_traders=F.count_distinct(F.when(is_wash, F.col("trader"))),
        )
    )
    return daily_stats.withColumn("wash_share", ratio("wash_volume_usd", "volume_usd"))


def early_buyers(staged: DataFrame) -> DataFrame:
    """Return each token's first-minute buyers, with net proceeds and number of launches sniped."""
    trades = filter_trades(staged, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TRADER, HAS_TOKEN)
    launches = trades.groupBy("token_mint").agg(
        F.min("block_timestamp").alias("launched_at")
    )
    age = F.col("age")
    is_early_buy = is_buy() & (age <= EARLY_SECONDS)
    buyers = materialize(
        lookup_join(trades, materialize(launches, "launches"), ["token_mint"])
        .withColumn("age", clock.seconds_between("launched_at", "block_timestamp"))
        .groupBy("token_mint", "trader", "launched_at")
        .agg(
            *alias_columns(
                entry_seconds=F.min(F.when(is_early_buy, age)),
                early_tokens=sum_where(is_early_buy, "token_amount").cast(QUANTITY),
                net_usd=net_proceeds_usd(),
            )
        )
        .where("entry_seconds IS NOT NULL"),
        "early-buyers",
    )
    token_totals = buyers.groupBy("token_mint").agg(
        F.sum("early_tokens").alias("all_early_tokens")
    )
    launch_counts = buyers.groupBy("trader").agg(F.count("*").alias("launches"))
    joined = lookup_join(
        lookup_join(buyers, token_totals, ["token_mint"]), launch_counts, ["trader"]
    )
    return joined.select(
        "token_mint",
        "trader",
        "launched_at",
        "entry_seconds",
        "early_tokens",
        ratio("early_tokens", "all_early_tokens").alias("early_share"),
        "net_usd",
        "launches",
    )


def liquidity_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools that lost most of their liquidity within a day."""
    return liquidity_drops(Dataset(spark, data_dir).staged)


def wash_trading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each market's daily volume that comes from wash trading."""
    return wash_trading(Dataset(spark, data_dir).staged)


def early_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wallets that bought each token in its first minute."""
    return early_buyers(Dataset(spark, data_dir).staged)


def _with_trailing_peak(per_second_stats: DataFrame) -> DataFrame:
    """Add `peak`, the market's maximum liquidity over the 24 hours before each row.

    The range is split into the current day so far and the previous day from the same time onward.
    Both are expanding frames, which Spark evaluates in one pass; a sliding frame is quadratic.
    """
    day_window = Window.partitionBy("market", "day")
    current_day_window = day_window.orderBy("time_of_day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_day_window = day_window.orderBy(F.desc("time_of_day")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    is_lookback = F.col("is_lookback")
    high = F.col("high")
    peak = F.greatest(
        F.max(F.when(~is_lookback, high)).over(current_day_window),
        F.max(F.when(is_lookback, high)).over(previous_day_window),
    )
    with_lookback = with_lookback_rows(per_second_stats).withColumn(
        "time_of_day", F.col("second") % clock.DAY
    )
    return with_lookback.withColumn("peak", peak).where(~is_lookback)

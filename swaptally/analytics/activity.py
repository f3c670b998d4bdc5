"""Volume and participation over time, per token, exchange and trader cohort.

Each report pre-aggregates trades to one row per key and period before applying window functions,
so window size is bounded by the number of periods rather than the key's trade count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import (
    from_parts,
    reduce_precision,
    net_quantity,
    or_zero,
    ratio,
    running_sum_of_sums,
    subtract,
    summable_parts,
)
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TOKEN,
    HAS_TRADER,
    HAS_TIMESTAMP,
    HAS_POSITIVE_VOLUME,
    bought_usd,
    is_buy,
    is_sell,
    filter_trades,
    sold_usd,
)
from swaptally.models.states import (
    VOLUME_MERGE_RULES,
    merged_volume,
    volume_contribution,
)
from swaptally.operators.mergeable import merge_by
from swaptally.operators.ordered import top_per_key, with_lookback_rows

TRAILING_WINDOW_SECONDS = {
    "volume_5m": 5 * clock.MINUTE,
    "volume_1h": clock.HOUR,
    "volume_24h": clock.DAY,
}
TOP_TRENDING_TOKENS = 10


def token_daily_stats(staged_df: DataFrame) -> DataFrame:
    """Compute each token's daily activity, net inflow and USD VWAP across all markets."""
    daily_df = (
        filter_trades(staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_POSITIVE_VOLUME)
        .groupBy("token_mint", clock.date_of("block_timestamp").alias("trade_date"))
        .agg(
            *alias_columns(
                buys=F.count_if(is_buy()),
                sells=F.count_if(is_sell()),
                traders=F.count_distinct("trader"),
                markets=F.count_distinct("market"),
                volume_usd=F.try_sum("volume_usd"),
                net_inflow_usd=subtract(bought_usd(), sold_usd()),
                vwap_usd=ratio(F.try_sum("volume_usd"), F.sum("token_amount")),
            )
        )
    )
    previous_day_vwap = _previous_period_value(
        "vwap_usd", "trade_date", F.date_sub("trade_date", 1)
    )
    return daily_df.withColumn("price_ratio", ratio("vwap_usd", previous_day_vwap))


def token_trailing_volume(staged_df: DataFrame) -> DataFrame:
    """Compute each token's trailing 5-minute, 1-hour and 24-hour activity per traded second.

    Spark recomputes a sliding frame for each row but updates an expanding frame incrementally, so
    each trailing total is computed as the difference of two cumulative sums.
    """
    measures = alias_columns(
        volume=F.try_sum("volume_usd"),
        tokens=F.sum("token_amount"),
        trades=F.count("*"),
    )
    second = clock.to_seconds("block_timestamp").alias("second")
    per_second_df = (
        filter_trades(staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_POSITIVE_VOLUME)
        .groupBy("token_mint", second)
        .agg(*measures)
    )
    two_day_window = Window.partitionBy("token_mint", "day").orderBy("second")

    def cumulative_window(offset_seconds: int) -> WindowSpec:
        return two_day_window.rangeBetween(Window.unboundedPreceding, -offset_seconds)

    def cumulative_sums(column: str, duration: int) -> list[Column]:
        return [
            or_zero(F.sum(column).over(cumulative_window(offset)))
            for offset in (0, duration)
        ]

    def trailing_volume(duration: int) -> Column:
        def part_delta(part: str) -> Column:
            end_sum, start_sum = cumulative_sums(f"volume_{part}", duration)
            return reduce_precision(end_sum, part) - reduce_precision(start_sum, part)

        return from_parts(part_delta)

    trailing_df = with_lookback_rows(
        per_second_df.withColumns(summable_parts("volume"))
    ).select(
        "token_mint",
        *alias_columns(
            block_timestamp=clock.from_seconds("second"),
            **{
                name: trailing_volume(duration)
                for name, duration in TRAILING_WINDOW_SECONDS.items()
            },
            trades_24h=F.try_subtract(*cumulative_sums("trades", clock.DAY)),
            tokens_24h=net_quantity(*cumulative_sums("tokens", clock.DAY)),
        ),
        "is_lookback",
    )
    with_vwap_df = trailing_df.withColumn("vwap_24h", ratio("volume_24h", "tokens_24h"))
    return with_vwap_df.where("NOT is_lookback").drop("tokens_24h", "is_lookback")


def dex_volume_rollup(staged_df: DataFrame, anchors: Anchors) -> DataFrame:
    """Roll up volume, traders and market share by day, exchange and anchor, with all subtotals.

    A rollup duplicates each row once per level, so trades are first pre-aggregated to one row per
    group and trader, and separately to one row per group and market.
    """
    grain = ["trade_date", "dex", "symbol"]
    level = (
        F.when(F.grouping("trade_date") == 1, "all")
        .when(F.grouping("dex") == 1, "day")
        .when(F.grouping("symbol") == 1, "dex")
        .otherwise("anchor")
    )
    trades_df = filter_trades(staged_df, HAS_TIMESTAMP).select(
        *alias_columns(
            trade_date=clock.date_of("block_timestamp"),
            symbol=anchors.symbol("anchor_mint"),
        ),
        *alias_columns(dex="dex", trader="trader", market="market", trades=F.lit(1)),
        *volume_contribution(),
    )
    merge_rules = {"trades": F.sum, **VOLUME_MERGE_RULES}
    totals = alias_columns(
        **{name: agg_fn(name) for name, agg_fn in merge_rules.items()}
    )
    market_rollup_df = (
        merge_by(trades_df, [*grain, "market"], merge_rules)
        .rollup(grain)
        .agg(*alias_columns(level=level, markets=F.count_distinct("market")), *totals)
    )
    trader_rollup_df = (
        trades_df.select(*grain, "trader")
        .distinct()
        .rollup(grain)
        .agg(*alias_columns(level=level, traders=F.count_distinct("trader")))
    )
    join_key = F.struct("level", *grain).alias("group")
    rollup_df = (
        market_rollup_df.select("*", join_key)
        .join(trader_rollup_df.select(join_key, "traders"), "group")
        .select(
            "group.*",
            "trades",
            "traders",
            "markets",
            merged_volume().alias("volume_usd"),
        )
    )
    parent_day = F.expr("if(level = 'day', NULL, trade_date)")
    parent_dex = F.expr("if(level = 'anchor', dex, NULL)")
    parent_window = Window.partitionBy("level", parent_day, parent_dex)
    parent_volume = running_sum_of_sums("volume_usd", parent_window)
    volume_share = F.when(F.col("level") != "all", ratio("volume_usd", parent_volume))
    return rollup_df.withColumn("volume_share", volume_share)


def trending_tokens(
    staged_df: DataFrame, limit: int = TOP_TRENDING_TOKENS
) -> DataFrame:
    """Return each hour's top tokens by hour-over-hour growth in USD volume."""
    previous_hour = F.expr("hour_start - INTERVAL 1 HOUR")
    previous_volume = _previous_period_value("volume_usd", "hour_start", previous_hour)
    growth_df = (
        filter_trades(
            staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN, HAS_POSITIVE_VOLUME
        )
        .withColumn("hour_start", clock.period_start("block_timestamp", clock.HOUR))
        .groupBy("token_mint", "hour_start")
        .agg(
            *alias_columns(
                volume_usd=F.try_sum("volume_usd"), traders=F.count_distinct("trader")
            )
        )
        .withColumn("previous_volume_usd", previous_volume.otherwise(0))
        .withColumn("growth_usd", subtract("volume_usd", "previous_volume_usd"))
        .where("volume_usd > previous_volume_usd")
    )
    order_by = [F.desc("growth_usd"), "token_mint"]
    return top_per_key(growth_df, ["hour_start"], order_by, limit, "trend_rank").select(
        "hour_start",
        "trend_rank",
        "token_mint",
        "volume_usd",
        "previous_volume_usd",
        "growth_usd",
        "traders",
    )


def trader_cohort_retention(staged_df: DataFrame) -> DataFrame:
    """Compute weekly retention and volume for trader cohorts, defined by first trading week."""
    trades_df = filter_trades(staged_df, HAS_TIMESTAMP, HAS_TRADER).select(
        "trader", clock.week_of("block_timestamp").alias("week"), *volume_contribution()
    )
    trader_weeks_df = merge_by(
        trades_df, ("trader", "week"), VOLUME_MERGE_RULES
    ).withColumns(
        {
            "cohort_week": F.min("week").over(Window.partitionBy("trader")),
            "active_traders": F.lit(1),
        }
    )
    cohorts_df = merge_by(
        trader_weeks_df,
        ("cohort_week", "week"),
        {"active_traders": F.sum, **VOLUME_MERGE_RULES},
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_traders").over(Window.partitionBy("cohort_week"))
    return cohorts_df.select(
        "cohort_week",
        *alias_columns(
            weeks_since=(F.datediff("week", "cohort_week") / 7).cast("int"),
            cohort_size=cohort_size,
            active_traders="active_traders",
            retention=ratio("active_traders", cohort_size),
            volume_usd=merged_volume(),
        ),
    )


def token_daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity, net inflow and price per token."""
    return token_daily_stats(Dataset(spark, data_dir).staged)


def token_trailing_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 5-minute, 1-hour and 24-hour activity per token."""
    return token_trailing_volume(Dataset(spark, data_dir).staged)


def dex_volume_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and market share by day, exchange and anchor."""
    dataset = Dataset(spark, data_dir)
    return dex_volume_rollup(dataset.staged, dataset.anchors)


def trending_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten tokens by volume growth."""
    return trending_tokens(Dataset(spark, data_dir).staged)


def trader_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new traders."""
    return trader_cohort_retention(Dataset(spark, data_dir).staged)


def _previous_period_value(
    value_col: str, period_col: str, previous_period: Column
) -> Column:
    """Return a token's value in the immediately preceding period, or null if it has no such row."""
    window = Window.partitionBy("token_mint").orderBy(period_col)
    return F.when(
        F.lag(period_col).over(window) == previous_period, F.lag(value_col).over(window)
    )

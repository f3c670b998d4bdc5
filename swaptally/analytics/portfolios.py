"""Trader holdings, portfolio valuations and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import (
    add,
    as_double,
    multiply,
    net_quantity,
    or_zero,
    ratio,
    running_sum_of_sums,
    sum_of_sums,
)
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TOKEN,
    HAS_TRADER,
    HAS_TIMESTAMP,
    filter_trades,
    net_proceeds_usd,
    token_change,
)
from swaptally.models import marts
from swaptally.models.states import TRADER_STATE
from swaptally.operators.joins import lookup_join
from swaptally.operators.ordered import as_of_join, so_far, top_per_key
from swaptally.plans.build import load_or_build_models
from swaptally.sources.scratch import materialize

LEADERBOARD_SIZE = 100
TOP_HOLDERS = 10


def unrealized_pnl(trader_state_df: DataFrame, token_state_df: DataFrame) -> DataFrame:
    """Value open positions at the mart price. Their cost is already included in realized PnL."""
    positions_df = marts.trader_pnl(trader_state_df, token_state_df, "sol_usd_price")
    return (
        positions_df.where(F.col("position_status") == marts.OPEN)
        .withColumn("unrealized_pnl_sol", multiply("net_tokens", "current_price"))
        .withColumn("total_pnl_sol", add("realized_pnl_sol", "unrealized_pnl_sol"))
        .select(
            "trader",
            "token_mint",
            "net_tokens",
            "current_price",
            "realized_pnl_sol",
            "unrealized_pnl_sol",
            "total_pnl_sol",
            (as_double("total_pnl_sol") * as_double("sol_usd_price")).alias(
                "total_pnl_usd"
            ),
        )
    )


def daily_portfolio_values(staged_df: DataFrame) -> DataFrame:
    """Compute end-of-day holdings at as-of prices and cumulative cash flow per active trader-day.

    Trades are pre-aggregated to one row per position and day, so every window and array below is
    bounded by the number of days rather than the number of trades.
    """
    daily_positions_df = materialize(
        filter_trades(staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN)
        .groupBy(
            "trader",
            "token_mint",
            F.unix_date(clock.date_of("block_timestamp")).alias("day"),
        )
        .agg(
            *alias_columns(
                change=F.sum(token_change()),
                tokens=F.sum("token_amount"),
                volume_usd=F.try_sum(or_zero("volume_usd")),
                net_usd=net_proceeds_usd(),
            )
        ),
        "position-days",
    )
    mark_prices_df = daily_positions_df.groupBy("token_mint", "day").agg(
        ratio(sum_of_sums("volume_usd"), F.sum("tokens")).alias("mark")
    )
    holdings_df = (
        as_of_join(
            _forward_fill_holdings(daily_positions_df),
            mark_prices_df,
            ["token_mint"],
            "day",
        )
        .groupBy("trader", "day")
        .agg(
            *alias_columns(
                tokens_held=F.count("*"), holdings_usd=F.expr("sum(balance * mark)")
            )
        )
    )
    cash_flow_df = (
        daily_positions_df.groupBy("trader", "day")
        .agg(sum_of_sums("net_usd").alias("net_usd"))
        .withColumn(
            "cash_flow_usd", running_sum_of_sums("net_usd", so_far(["trader"], ["day"]))
        )
    )
    return cash_flow_df.join(holdings_df, ["trader", "day"], "left").select(
        "trader",
        *alias_columns(
            trade_date=F.date_from_unix_date("day"),
            tokens_held=or_zero("tokens_held"),
            holdings_usd=or_zero("holdings_usd"),
        ),
        "cash_flow_usd",
    )


def trader_leaderboard(
    trader_pnl_df: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top traders by realized USD PnL, with their win rate on closed positions."""
    pnl_usd = or_zero("realized_pnl_usd")
    # Exclude positions with only anchor-to-anchor swaps, which are flat but were never opened.
    is_closed = (F.col("position_status") == marts.CLOSED) & (
        F.col("tokens_bought") > 0
    )
    is_win = is_closed & (F.col("realized_pnl_sol") > 0)
    traders_df = (
        trader_pnl_df.where(HAS_TRADER)
        .groupBy("trader")
        .agg(
            *alias_columns(
                realized_pnl_usd=F.try_sum(pnl_usd),
                total_volume_usd=F.try_sum(or_zero("total_volume_usd")),
                positions=F.count("*"),
                closed_positions=F.count_if(is_closed),
                win_rate=ratio(F.count_if(is_win), F.count_if(is_closed)),
                best_token=F.min(F.struct(-pnl_usd, "token_mint"))["token_mint"],
            )
        )
    )
    order_by = (F.desc("realized_pnl_usd"), "trader")
    leaders_df = traders_df.orderBy(*order_by).limit(limit)
    return leaders_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("pnl_rank"), "*"
    )


def token_top_holders(
    trader_state_df: DataFrame, limit: int = TOP_HOLDERS
) -> DataFrame:
    """Return each token's largest holders by net purchases, with their share of total holdings."""
    holders_df = (
        filter_trades(trader_state_df, HAS_TRADER, "tokens_bought > tokens_sold")
        .withColumn("net_tokens", net_quantity("tokens_bought", "tokens_sold"))
        .select("token_mint", "trader", "net_tokens")
    )
    totals_df = holders_df.groupBy("token_mint").agg(
        *alias_columns(holders=F.count("*"), held=F.sum("net_tokens"))
    )
    order_by = [F.desc("net_tokens"), "trader"]
    top_holders_df = top_per_key(
        holders_df, ["token_mint"], order_by, limit, "holder_rank"
    ).withColumn(
        "held_so_far", F.sum("net_tokens").over(so_far(["token_mint"], ["holder_rank"]))
    )
    return top_holders_df.join(totals_df, "token_mint").select(
        "token_mint",
        "holder_rank",
        "trader",
        "net_tokens",
        "holders",
        *alias_columns(
            holding_share=ratio("net_tokens", "held"),
            cumulative_share=ratio("held_so_far", "held"),
        ),
    )


def unrealized_pnl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute unrealized and total PnL for every open position."""
    models = load_or_build_models(Dataset(spark, data_dir), output_dir)
    return unrealized_pnl(models.trader_state, models.token_state)


def daily_portfolio_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's equity curve over their active days."""
    return daily_portfolio_values(Dataset(spark, data_dir).staged)


def trader_leaderboard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 100 traders by realized USD PnL."""
    return trader_leaderboard(
        load_or_build_models(Dataset(spark, data_dir), output_dir).trader_pnl
    )


def token_top_holders_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each token's ten largest holders and its holder concentration."""
    models = load_or_build_models(Dataset(spark, data_dir), output_dir, TRADER_STATE)
    return token_top_holders(models.trader_state)


def _forward_fill_holdings(daily_positions_df: DataFrame) -> DataFrame:
    """Forward-fill each positive balance across the trader's active days until it next changes."""
    position_keys = ["trader", "token_mint"]
    intervals_df = daily_positions_df.select(
        *position_keys,
        *alias_columns(
            since="day",
            until=F.lead("day").over(Window.partitionBy(position_keys).orderBy("day")),
            balance=F.sum("change").over(so_far(position_keys, ["day"])),
        ),
    ).where("balance > 0")
    active_days_df = daily_positions_df.groupBy("trader").agg(
        F.collect_set("day").alias("days")
    )
    return lookup_join(intervals_df, active_days_df, ["trader"]).selectExpr(
        *position_keys,
        "double(balance) AS balance",
        "explode(filter(days, day -> day >= since AND (until IS NULL OR day < until))) AS day",
    )

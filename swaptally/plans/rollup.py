"""Daily token states and their weekly rollup, computed without rescanning the trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import divide, sum_of_sums
from swaptally.functions.trades import HAS_TIMESTAMP, is_buy, filter_trades
from swaptally.models import states
from swaptally.operators.mergeable import State, merge_by
from swaptally.sources.scratch import output_folder
from swaptally.sources.state_tables import StateTable

_MERGE_RULES = {
    "trade_count": F.sum,
    **states.VOLUME_MERGE_RULES,
    "buys": F.sum,
    "buy_price_sum": sum_of_sums,
    "first_trade": F.min,
    "last_trade": F.max,
    "deepest": F.max,
}


def _day_contributions(staged: DataFrame) -> DataFrame:
    return filter_trades(staged, HAS_TIMESTAMP).select(
        "token_mint",
        *states.volume_contribution(),
        *alias_columns(
            trade_date=clock.date_of("block_timestamp"),
            trade_count=F.lit(1),
            buys=states.one_if(is_buy()),
            buy_price_sum=states.quantity_if(is_buy(), "price_in_anchor"),
            first_trade="block_timestamp",
            last_trade="block_timestamp",
            deepest=states.liquidity_sort_key("market"),
        ),
    )


TOKEN_DAYS = State.grouped(
    "token_days", ("token_mint", "trade_date"), _day_contributions, _MERGE_RULES
)


def roll_up_to_weeks(token_days: DataFrame) -> DataFrame:
    """Roll up daily token states into weeks starting on Monday.

    The result is identical to aggregating the trades directly.
    """
    daily_df = token_days.withColumns(
        {"week_start": clock.week_of("trade_date"), "active_days": F.lit(1)}
    )
    weekly_df = merge_by(
        daily_df, ("token_mint", "week_start"), {"active_days": F.sum, **_MERGE_RULES}
    )
    return weekly_df.select(
        "token_mint",
        "week_start",
        "active_days",
        "trade_count",
        *alias_columns(
            volume_usd=states.merged_volume(),
            avg_buy_price=divide("buy_price_sum", "buys"),
        ),
        "first_trade",
        "last_trade",
        *alias_columns(
            max_liquidity="deepest.total_liquidity", best_market="deepest.market"
        ),
    )


def weekly_state_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist one state row per token and day, then roll them up by week."""
    daily_table = StateTable(spark, output_folder(spark, output_dir), TOKEN_DAYS)
    daily_table.rebuild(Dataset(spark, data_dir).staged)
    return roll_up_to_weeks(daily_table.read())

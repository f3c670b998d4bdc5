"""OHLCV candles per market, token and anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TIMESTAMP,
    trade_order_struct,
    filter_trades,
)
from swaptally.models.states import (
    VOLUME_MERGE_RULES,
    merged_volume,
    volume_contribution,
)
from swaptally.operators.mergeable import State

SERIES_KEYS = ("market", "token_mint", "anchor_mint")
MAX_FILLED_HOURS = 24

_MERGE_AGGREGATES = {
    "opening": F.min,
    "high_price": F.max,
    "low_price": F.min,
    "closing": F.max,
    "trades": F.sum,
    "token_volume": F.sum,
    **VOLUME_MERGE_RULES,
}


def candle_state(name: str, start_col: str, interval_seconds: int) -> State:
    """Define the mergeable candle state for a given interval, for both batch and streaming."""

    def build_contributions(staged_df: DataFrame) -> DataFrame:
        tick = trade_order_struct("price_in_anchor")
        return filter_trades(staged_df, HAS_DIRECTION, HAS_TIMESTAMP).select(
            *SERIES_KEYS,
            clock.period_start("block_timestamp", interval_seconds).alias(start_col),
            *alias_columns(
                opening=tick,
                high_price="price_in_anchor",
                low_price="price_in_anchor",
                closing=tick,
                trades=F.lit(1),
                token_volume=F.col("token_amount").cast(QUANTITY),
            ),
            *volume_contribution(),
        )

    return State.grouped(
        name, (*SERIES_KEYS, start_col), build_contributions, _MERGE_AGGREGATES
    )


def finalize_candles(state_df: DataFrame) -> DataFrame:
    """Convert `candle_state` rows to open, high, low, close and volume columns."""
    return state_df.select(
        *(name for name in state_df.columns if name not in _MERGE_AGGREGATES),
        F.col("opening.price_in_anchor").alias("open_price"),
        "high_price",
        "low_price",
        F.col("closing.price_in_anchor").alias("close_price"),
        "trades",
        "token_volume",
        merged_volume().alias("volume_usd"),
    )


def hourly_candles(staged_df: DataFrame) -> DataFrame:
    """Build hourly candles, forward-filling the close for up to 24 hours between traded hours."""
    candles_df = finalize_candles(
        candle_state("hourly_candles", "hour_start", clock.HOUR).build(staged_df)
    )
    next_start = F.lead("hour_start").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("hour_start")
    )
    gap_hours = clock.period_number(
        clock.seconds_between("hour_start", next_start), clock.HOUR
    )
    hours_to_fill = F.least(
        F.coalesce(gap_hours - 1, F.lit(0)), F.lit(MAX_FILLED_HOURS)
    )
    exploded_df = candles_df.withColumn("filled", hours_to_fill).selectExpr(
        "*", "explode(sequence(0, filled)) AS age"
    )

    is_gap = F.col("age") > 0
    close_price = F.col("close_price")
    hour_start = clock.from_seconds(
        clock.to_seconds("hour_start") + F.col("age") * clock.HOUR
    )
    fill_values = {
        **dict.fromkeys(("open_price", "high_price", "low_price"), close_price),
        **dict.fromkeys(("trades", "token_volume", "volume_usd"), F.lit(0)),
    }
    filled_cols = {
        name: F.when(is_gap, value).otherwise(F.col(name))
        for name, value in fill_values.items()
    }
    return exploded_df.withColumns({"hour_start": hour_start, **filled_cols}).drop(
        "filled", "age"
    )


def hourly_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled hourly price candles per market for charting."""
    return hourly_candles(Dataset(spark, data_dir).staged)

"""Streaming candles, sliding volume windows and trader sessions, updated as late trades arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.analytics import candles
from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import or_zero, sum_of_sums
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TRADER,
    HAS_TIMESTAMP,
    is_buy,
    is_sell,
    filter_trades,
)
from swaptally.models.states import (
    VOLUME_MERGE_RULES,
    merged_volume,
    one_if,
    volume_contribution,
)
from swaptally.operators.mergeable import State, merge_by
from swaptally.operators.ordered import before, so_far
from swaptally.streaming.runner import stream_trades_into_state

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
SESSION_GAP_SECONDS = 30 * clock.MINUTE

_VOLUME_WINDOW_AGGREGATIONS = {
    "buys": F.sum,
    "sells": F.sum,
    "buy_volume_usd": sum_of_sums,
    "sell_volume_usd": sum_of_sums,
    "largest_trade_usd": F.max,
}

_SESSION_AGGREGATIONS = {
    "session_start": F.min,
    "session_end": F.max,
    "trades": F.sum,
    "buys": F.sum,
    "sells": F.sum,
    **VOLUME_MERGE_RULES,
}


def _build_volume_window_partials(staged: DataFrame) -> DataFrame:
    volume = F.col("volume_usd")
    window = F.window("block_timestamp", WINDOW_LENGTH, WINDOW_SLIDE)
    return filter_trades(staged, HAS_DIRECTION, HAS_TIMESTAMP).select(
        "token_mint",
        *alias_columns(
            window_start=window["start"],
            buys=one_if(is_buy()),
            sells=one_if(is_sell()),
            buy_volume_usd=or_zero(F.when(is_buy(), volume)),
            sell_volume_usd=or_zero(F.when(is_sell(), volume)),
            largest_trade_usd=volume,
        ),
    )


def _build_session_partials(staged: DataFrame) -> DataFrame:
    return filter_trades(staged, HAS_TIMESTAMP, HAS_TRADER).select(
        "trader",
        *volume_contribution(),
        *alias_columns(
            session_start="block_timestamp",
            session_end="block_timestamp",
            trades=F.lit(1),
            buys=one_if(is_buy()),
            sells=one_if(is_sell()),
        ),
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each trader's activity spans that are at most the session gap apart.

    Spans starting in the same gap-sized time bucket always belong to one session. Pre-aggregating
    them limits the per-trader window to two rows an hour, even for the most active bot.
    """
    period = clock.period_number(clock.to_seconds("session_start"), SESSION_GAP_SECONDS)
    preaggregated = merge_by(
        spans.withColumn("period", period), ("trader", "period"), _SESSION_AGGREGATIONS
    )
    last_activity = F.max("session_end").over(before(["trader"], ["period"]))
    gap_seconds = clock.seconds_between(last_activity, "session_start")
    flagged = preaggregated.withColumn("resumes", gap_seconds > SESSION_GAP_SECONDS)
    with_session_id = flagged.withColumn(
        "number", F.count_if("resumes").over(so_far(["trader"], ["period"]))
    )
    return merge_by(with_session_id, ("trader", "number"), _SESSION_AGGREGATIONS).drop(
        "number"
    )


MINUTE_CANDLES = candles.candle_state("minute_candles", "minute_start", clock.MINUTE)

VOLUME_WINDOWS = State.grouped(
    "volume_windows",
    ("token_mint", "window_start"),
    _build_volume_window_partials,
    _VOLUME_WINDOW_AGGREGATIONS,
)

TRADER_SESSIONS = State(
    "trader_sessions",
    ("trader", "session_start"),
    _build_session_partials,
    _merge_sessions,
)


def summarize_sessions(trader_sessions: DataFrame) -> DataFrame:
    """Return each trader's current sessions with their trade counts and volume."""
    return trader_sessions.withColumn("volume_usd", merged_volume()).drop("has_volume")


def stream_minute_candles_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades into one-minute candles per market."""
    return candles.finalize_candles(
        stream_trades_into_state(Dataset(spark, data_dir), MINUTE_CANDLES, output_dir)
    )


def stream_token_volume_windows_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades into per-token buy and sell totals over one-hour sliding windows."""
    return stream_trades_into_state(
        Dataset(spark, data_dir), VOLUME_WINDOWS, output_dir
    )


def stream_trader_sessions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the trade stream per trader; a late trade can extend a session or merge two."""
    return summarize_sessions(
        stream_trades_into_state(Dataset(spark, data_dir), TRADER_SESSIONS, output_dir)
    )

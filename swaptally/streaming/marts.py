"""Streaming jobs for the market, token and trader states. Results match a full build exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swaptally.dataset import Dataset
from swaptally.models import marts
from swaptally.models.staging import stage_trades
from swaptally.models.states import MARKET_STATE, TOKEN_STATE, TRADER_STATE
from swaptally.plans.build import open_or_init_states
from swaptally.sources.trade_store import apply_defaults
from swaptally.streaming.runner import (
    await_all,
    build_feeds,
    maintain_state,
    replay_folder,
    stream_trades_into_state,
)


def stream_market_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades into the market state and return each market's latest price."""
    dataset = Dataset(spark, data_dir)
    return marts.market_prices(
        stream_trades_into_state(dataset, MARKET_STATE, output_dir), dataset.anchors
    )


def stream_token_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades into the token state and return each token's best market and price."""
    return marts.token_prices(
        stream_trades_into_state(Dataset(spark, data_dir), TOKEN_STATE, output_dir)
    )


def stream_trader_positions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades into the trader state and return the totals per trader and token."""
    dataset = Dataset(spark, data_dir)
    return marts.trader_positions(
        stream_trades_into_state(dataset, TRADER_STATE, output_dir)
    )


def stream_pnl_after_backfill_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the trader and token states once, stream the inserts into them, and return PnL."""
    dataset = Dataset(spark, data_dir)
    folder = replay_folder(spark, output_dir, "inserts")
    states = (TRADER_STATE, TOKEN_STATE)
    trader_table, token_table = open_or_init_states(
        dataset, folder, dict.fromkeys(states, True)
    )
    for feed, inserts in build_feeds(dataset, "trade_inserts", folder).items():
        staged = stage_trades(apply_defaults(inserts), dataset.anchors, "batch_id")
        await_all(
            [maintain_state(staged, state, folder, feed=feed) for state in states]
        )
    return marts.trader_pnl(trader_table.read(), token_table.read())

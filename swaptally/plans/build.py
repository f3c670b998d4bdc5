"""Full builds: stage the history, write the state tables and derive the marts from them."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.functions.json_text import json_object
from swaptally.models import marts
from swaptally.models.catalog import Models
from swaptally.models.states import (
    MARKET_STATE,
    TOKEN_STATE,
    TRADER_STATE,
    TRADER_TOTALS,
)
from swaptally.operators.mergeable import State
from swaptally.plans.warehouse import Warehouse
from swaptally.sources.state_tables import StateTable

logger = logging.getLogger(__name__)


def build_models(
    trades: DataFrame, anchors: Anchors, output_dir: str | None = None
) -> Models:
    """Rebuild and overwrite every table the five endpoints read, and return the models.

    They cover the raw swaps in `trades` and any later appends to the trade store in `output_dir`.
    """
    warehouse = Warehouse(trades.sparkSession, output_dir, anchors, trades)
    warehouse.rebuild()
    warehouse.store_pairs()
    return warehouse.models()


def build_from_history(
    dataset: Dataset, output_dir: str | None, *states: State
) -> Models:
    """Like `build_models`, but rebuild only the given states from a dataset's history."""
    warehouse = Warehouse.of(dataset, output_dir)
    warehouse.rebuild(states)
    return warehouse.models()


def open_or_init_states(
    dataset: Dataset, output_dir: str | None, backfill: Mapping[State, bool]
) -> list[StateTable]:
    """Open state tables, backfilling missing ones or creating them empty as `backfill` dictates."""
    warehouse = Warehouse.of(dataset, output_dir)
    for state, should_backfill in backfill.items():
        if not should_backfill:
            warehouse.tables[state].initialize(dataset.staged, backfill=False)
    warehouse.start(list(backfill))
    return [warehouse.tables[state] for state in backfill]


def load_or_build_models(
    dataset: Dataset, output_dir: str | None, *required: State
) -> Models:
    """Load the existing models, first building any `required` states that are missing.

    Unlike a full build, this preserves incremental updates from refreshes and streams.
    """
    if not output_dir and not required:
        return dataset.models
    warehouse = Warehouse.of(dataset, output_dir)
    warehouse.start(required)
    return warehouse.models()


def preview(model: DataFrame, num_rows: int = 1) -> list[str]:
    """Return up to `num_rows` arbitrary rows of a model as JSON, for inspecting a build."""
    return [row[0] for row in model.limit(num_rows).select(json_object("*")).collect()]


def staged_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw swaps and add anchor, direction, execution price and USD volume."""
    return Dataset(spark, data_dir).staged


def market_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the market state and return each market's latest price."""
    return build_from_history(
        Dataset(spark, data_dir), output_dir, MARKET_STATE
    ).market_prices


def token_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token state and return each token's price in its most liquid market."""
    return build_from_history(
        Dataset(spark, data_dir), output_dir, TOKEN_STATE
    ).token_prices


def trader_positions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trader state and return the totals per trader and token."""
    models = build_from_history(Dataset(spark, data_dir), output_dir, TRADER_STATE)
    return marts.trader_positions(models.trader_state)


def trader_pnl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trader and token states and return profit and loss per position."""
    dataset = Dataset(spark, data_dir)
    return build_from_history(dataset, output_dir, TRADER_STATE, TOKEN_STATE).trader_pnl


def pair_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most liquid market for each token pair, sorted by pair."""
    warehouse = Warehouse.of(Dataset(spark, data_dir), output_dir)
    warehouse.store_pairs()
    return warehouse.models().pair_prices


def trader_stats_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-trader counts and volumes, sorted by trader, so lookups avoid scanning trades."""
    return build_from_history(
        Dataset(spark, data_dir), output_dir, TRADER_TOTALS
    ).trader_stats


def build_all_models_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all seven models, register them as SQL views and return their sizes."""
    dataset = Dataset(spark, data_dir)
    models = build_models(dataset.trades, dataset.anchors, output_dir)
    models.register_views()
    for mart in ("market_prices", "token_prices"):
        for line in preview(models[mart]):
            logger.info("%s: %s", mart, line)
    return models.sizes()

"""Incremental refresh: merge insert batches into persisted states without rescanning history.

Rerunning a job on the same output directory reuses the states and merges only the new batches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.models import marts
from swaptally.models.states import (
    MARKET_STATE,
    TOKEN_STATE,
    TRADER_STATE,
    TRADER_TOTALS,
    merged_volume,
    trader_state_version,
)
from swaptally.plans.build import open_or_init_states
from swaptally.sources.scratch import output_folder
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch
from swaptally.sources.trade_store import (
    list_insert_batches,
    filter_by_batch,
    partition_by_batch,
)

# Two schema versions of a minimal trader state: V2 widens a column, drops one and adds one.
POSITION_TOTALS_V1 = trader_state_version(
    "position_totals", trade_count="int", first_trade="timestamp_ntz"
)
POSITION_TOTALS_V2 = trader_state_version(
    "position_totals", trade_count="bigint", tokens_bought="decimal(38,9)"
)


def merge_inserts(data: Dataset, *tables: StateTable) -> None:
    """Merge pending insert batches into each state table.

    The batches are read and staged once for all tables. Each batch commits independently and
    merge order does not matter, so they run concurrently.
    """
    tasks = product(list_insert_batches(data.inserts), tables)
    pending = [(batch, table) for batch, table in tasks if not table.holds(batch)]
    with partition_by_batch(
        data.staged_inserts, (batch for batch, _ in pending)
    ) as inserts:

        def merge_batch(task: tuple[Batch, StateTable]) -> None:
            batch, table = task
            table.add(table.state.contributions(filter_by_batch(inserts, batch)), batch)

        map_concurrently(data.spark, merge_batch, pending)


def refresh_market_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the inserts into the market state; return the prices and each market's last batch."""
    data = Dataset(spark, data_dir)
    (market_table,) = open_or_init_states(data, output_dir, {MARKET_STATE: True})
    merge_inserts(data, market_table)
    return marts.market_prices(market_table.read(), data.anchors, "last_batch_id")


def refresh_token_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the inserts into the token state; return the prices and each token's last batch."""
    data = Dataset(spark, data_dir)
    (token_table,) = open_or_init_states(data, output_dir, {TOKEN_STATE: True})
    merge_inserts(data, token_table)
    return marts.token_prices(token_table.read(), "last_batch_id")


def refresh_trader_pnl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the inserts into the trader and token states, and reprice every position."""
    data = Dataset(spark, data_dir)
    trader_table, token_table = open_or_init_states(
        data, output_dir, {TRADER_STATE: True, TOKEN_STATE: True}
    )
    merge_inserts(data, trader_table, token_table)
    return marts.trader_pnl(trader_table.read(), token_table.read(), "last_batch_id")


def refresh_trader_stats_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the inserts into the persisted per-trader counts and volumes."""
    data = Dataset(spark, data_dir)
    (totals_table,) = open_or_init_states(data, output_dir, {TRADER_TOTALS: True})
    merge_inserts(data, totals_table)
    return marts.trader_stats(totals_table.read())


def pnl_without_backfill_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute PnL since go-live: positions start empty, while prices are fully backfilled."""
    data = Dataset(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir)}/since_go_live"
    trader_table, token_table = open_or_init_states(
        data, output_path, {TRADER_STATE: False, TOKEN_STATE: True}
    )
    merge_inserts(data, trader_table, token_table)
    return marts.trader_pnl(trader_table.read(), token_table.read())


def pnl_with_lagging_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh only the positions and value them using the existing, possibly stale, token state."""
    data = Dataset(spark, data_dir)
    trader_table, token_table = open_or_init_states(
        data, output_dir, {TRADER_STATE: True, TOKEN_STATE: True}
    )
    merge_inserts(data, trader_table)
    return marts.trader_pnl(trader_table.read(), token_table.read())


def state_schema_sync_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the persisted position totals to the V2 schema, then merge the inserts.

    The added column is not backfilled, so it covers the inserts only.
    """
    data = Dataset(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    StateTable(spark, output_path, POSITION_TOTALS_V1).initialize(data.staged)
    totals_table = StateTable(spark, output_path, POSITION_TOTALS_V2)
    totals_table.sync_columns(POSITION_TOTALS_V2.build(data.staged_inserts).schema)
    merge_inserts(data, totals_table)
    return totals_table.read().select(
        "trader",
        F.col("other_mint").alias("token_mint"),
        "trade_count",
        merged_volume().alias("total_volume_usd"),
        "tokens_bought",
    )

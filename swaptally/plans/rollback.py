"""Roll back a bad insert batch from the trade store and all state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import or_zero
from swaptally.models.catalog import Models
from swaptally.models.staging import stage_trades
from swaptally.operators.joins import lookup_join, union_all
from swaptally.plans.warehouse import Warehouse
from swaptally.sources.tables import Table
from swaptally.sources.trade_store import (
    apply_defaults,
    list_insert_batches,
    filter_by_batch,
    partition_by_batch,
)

_ROW_KEY = ["mart", "mart_key", "trader"]


def roll_back_batch(warehouse: Warehouse, batch_id: int) -> DataFrame:
    """Roll back a batch from the trade store and the states, and return the restated rows.

    A max aggregate is not invertible, so the affected keys, and only those, are recomputed from
    the remaining trades. The batch's swaps, the pre-rollback values and the report are persisted
    under `withdrawals/<batch_id>`, where they also serve as checkpoints for a retry. The batch
    stays marked as committed, so a corrected batch needs a new ID. Rolling back a batch that has
    not been ingested restates nothing and is not recorded.
    """
    swaps_table, snapshot_table, report_table = (
        Table(warehouse.spark, f"{warehouse.folder}/withdrawals/{batch_id}/{name}")
        for name in ("swaps", "values_before", "restated")
    )
    if report_table.exists():
        return report_table.read()
    warehouse.start()
    if out_of_sync := warehouse.out_of_step():
        raise ValueError(
            f"The trade store and {', '.join(out_of_sync)} do not hold the same batches"
        )
    if not swaps_table.exists():
        batch_swaps = warehouse.store.read_with_batches().where(
            F.col("batch_id") == batch_id
        )
        if batch_swaps.isEmpty():
            models = warehouse.models()
            return _find_restated_rows(
                _find_affected_rows(models, models.staged_trades.limit(0)), models
            )
        swaps_table.replace(batch_swaps)
    reverted_trades = stage_trades(swaps_table.read(), warehouse.anchors)
    if not snapshot_table.exists():
        snapshot_table.replace(_find_affected_rows(warehouse.models(), reverted_trades))
    warehouse.store.withdraw(batch_id)
    remaining_trades = warehouse.staged()
    state_tables = warehouse.tables.values()
    map_concurrently(
        warehouse.spark,
        lambda table: table.restate(reverted_trades, remaining_trades),
        state_tables,
    )
    report_table.replace(_find_restated_rows(snapshot_table.read(), warehouse.models()))
    return report_table.read()


def rollback_insert_batch_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Merge all inserts, roll back one batch (the first by default), and return restated rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.of(data, output_dir)
    batches = list_insert_batches(data.inserts)
    warehouse.store_history()
    warehouse.start()
    pending = [batch for batch in batches if not warehouse.holds(batch)]
    with partition_by_batch(apply_defaults(data.inserts), pending) as inserts:
        map_concurrently(
            spark,
            lambda batch: warehouse.take(filter_by_batch(inserts, batch), batch),
            pending,
        )
    first_batch_id = batches[0].number if batches else 0
    return roll_back_batch(warehouse, first_batch_id if batch_id is None else batch_id)


def _find_affected_rows(models: Models, reverted_trades: DataFrame) -> DataFrame:
    """Return mart rows derived from the reverted trades, plus other positions in their tokens."""
    trade_keys = reverted_trades.selectExpr(
        "stack(3, 'market_prices', market, '', 'token_prices', other_mint, '', "
        "'trader_pnl', other_mint, trader) AS (mart, mart_key, trader)"
    )
    counts = trade_keys.groupBy(_ROW_KEY).agg(F.count("*").alias("withdrawn_trades"))
    affected_keys = trade_keys.select("mart", "mart_key").distinct()
    affected_rows = lookup_join(
        _usd_values(models), affected_keys, affected_keys.columns, "left_semi"
    )
    return affected_rows.join(counts, _ROW_KEY, "left").select(
        *_ROW_KEY,
        *alias_columns(withdrawn_trades=or_zero("withdrawn_trades"), usd_before="usd"),
    )


def _find_restated_rows(before_df: DataFrame, models: Models) -> DataFrame:
    after_df = _usd_values(models).withColumn("remains", F.lit(True))
    after_columns = alias_columns(
        usd_after="usd", time_after="time", removed=F.isnull("remains")
    )
    comparison = before_df.join(after_df, _ROW_KEY, "left").select(
        *before_df.columns, *after_columns
    )
    return comparison.where("withdrawn_trades > 0 OR NOT usd_before <=> usd_after")


def _usd_values(models: Models) -> DataFrame:
    exprs_by_mart = {
        "market_prices": ("market", "''", "price_usd", "last_updated"),
        "token_prices": ("token_mint", "''", "price_usd", "last_updated"),
        "trader_pnl": ("token_mint", "trader", "realized_pnl_usd", "last_trade"),
    }
    return union_all(
        models[mart].selectExpr(f"'{mart}'", *exprs).toDF(*_ROW_KEY, "usd", "time")
        for mart, exprs in exprs_by_mart.items()
    )

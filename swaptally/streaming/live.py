"""Live pipeline that applies each incoming swap to the trade store and every model exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY
from swaptally.models.catalog import MODELS
from swaptally.operators.joins import union_all
from swaptally.plans.warehouse import Warehouse
from swaptally.sources.folders import Folder
from swaptally.sources.tables import Batch
from swaptally.sources.trade_store import apply_defaults
from swaptally.streaming.runner import (
    await_all,
    build_feeds,
    replay_folder,
    start_stream,
)

# The column summed for each model to detect a lost or duplicated batch.
CONTROL_COLUMNS = {
    "staged_trades": "anchor_amount",
    "market_state": "latest.total_liquidity",
    "token_state": "deepest.total_liquidity",
    "trader_state": "trade_count",
    "market_prices": "price_sol",
    "token_prices": "price_sol",
    "trader_pnl": "realized_pnl_sol",
}

_REBUILT_MARKER = "_rebuilt"


def maintain_warehouse(
    trades: DataFrame, warehouse: Warehouse, interval: str | None = None, feed: str = ""
) -> StreamingQuery:
    """Append each micro-batch of raw swaps to the trade store and merge it into every state."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        try:
            warehouse.take(batch_df.persist(), batch)
        finally:
            batch_df.unpersist()

    warehouse.start()
    return start_stream(
        trades, "warehouse", warehouse.folder, process_batch, interval, feed
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, exact sum and latest trade time for the store and each served model."""

    def compute_totals(
        name: str, df: DataFrame, sum_column: str, time_expr: str
    ) -> DataFrame:
        total = F.when(F.count(sum_column) == 0, 0).otherwise(
            F.try_sum(F.col(sum_column).cast(QUANTITY))
        )
        latest_time = F.max(F.expr(time_expr).cast("timestamp_ntz"))
        return df.select(
            alias_columns(
                model=F.lit(name),
                row_count=F.count("*"),
                control_total=total,
                newest=latest_time,
            )
        )

    models = warehouse.models()
    model_totals = (
        compute_totals(name, models[name], sum_column, MODELS[name].time_column)
        for name, sum_column in CONTROL_COLUMNS.items()
    )
    store_totals = compute_totals(
        "trade_store", warehouse.store.read(), "amount_in", "NULL"
    )
    return union_all([store_totals, *model_totals])


def live_store_and_models_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the history, stream inserts into the store and models, and return control totals.

    Between the first two slices, all models are rebuilt from the store, once per output folder, as
    they would be after a model change. The stream then resumes without data loss.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.of(dataset, replay_folder(spark, output_dir, "live"))
    warehouse.store_history()
    folder = Folder(spark, warehouse.folder)
    for index, (feed, inserts) in enumerate(
        build_feeds(dataset, "trade_inserts", folder.path).items()
    ):
        if index == 1 and not folder.holds(_REBUILT_MARKER):
            warehouse.rebuild()
            folder.publish_text(_REBUILT_MARKER, "")
        await_all([maintain_warehouse(apply_defaults(inserts), warehouse, feed=feed)])
    return control_totals(warehouse)

"""Storage layout, column defaults and insert batches for the source table of swaps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.sources import schemas
from swaptally.sources.scratch import Snapshot
from swaptally.sources.tables import Batch, Table

HISTORY = Batch("history", 0)


def apply_defaults(inserts: DataFrame) -> DataFrame:
    """Fill nulls with column defaults: the ingestion time, an empty string or 0.

    The timestamp comes from `inserted_at` instead of the wall clock, so retries are deterministic.
    """
    return inserts.withColumns(
        {
            field.name: F.coalesce(field.name, _default_value(field))
            for field in schemas.TRADES
        }
    )


def list_insert_batches(inserts: DataFrame) -> list[Batch]:
    """Return the distinct batches in `inserts`, in ascending `batch_id` order."""
    batch_ids = sorted(
        row.batch_id for row in inserts.select("batch_id").distinct().collect()
    )
    return [Batch("inserts", batch_id) for batch_id in batch_ids]


def partition_by_batch(inserts: DataFrame, batches: Iterable[Batch]) -> Snapshot:
    """Snapshot the inserts of `batches` in a single scan.

    The snapshot is partitioned by `batch_id` so that `filter_by_batch` can prune partitions.
    """
    in_batches = F.col("batch_id").isin(sorted({batch.number for batch in batches}))
    return Snapshot(inserts.where(in_batches), "pending-inserts", ["batch_id"])


def filter_by_batch(inserts: DataFrame, batch: Batch) -> DataFrame:
    """Return the inserts that belong to `batch`."""
    return inserts.where(F.col("batch_id") == batch.number)


def with_batch_id(trades: DataFrame) -> DataFrame:
    """Select the trade columns and `batch_id`, which is null for rows not from an insert batch."""
    batch_id = F.col("batch_id") if "batch_id" in trades.columns else F.lit(None)
    return trades.select(
        *schemas.TRADE_COLUMNS, batch_id.cast("bigint").alias("batch_id")
    )


class TradeStore:
    """Raw, uncleaned swaps, partitioned by day and sorted by hour, trader and market."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=["trade_date"])

    def append(self, trades: DataFrame, batch: Batch) -> None:
        """Idempotently append a batch without modifying existing files."""
        block_time = clock.parse_seconds("block_timestamp")
        layout_cols = alias_columns(
            trade_hour=F.hour(block_time), trade_date=clock.date_of(block_time)
        )
        self.table.append(
            _sort_for_storage(with_batch_id(trades).select("*", *layout_cols)), batch
        )

    def fold_recent(self) -> None:
        """Compact recent batches once streaming appends have produced many small files."""
        self.table.fold_recent(_sort_for_storage)

    def withdraw(self, batch_id: int) -> None:
        """Delete the swaps of an insert batch, rewriting only the affected parts."""
        in_batch = F.col("batch_id").eqNullSafe(batch_id)
        matches = {
            part: self.table.read([part]).where(in_batch) for part in self.table.parts()
        }
        if affected_parts := [
            part for part, rows in matches.items() if not rows.isEmpty()
        ]:
            self.table.rewrite(
                lambda rows: _sort_for_storage(rows.where(~in_batch)), affected_parts
            )

    def read_with_batches(self) -> DataFrame:
        """Read all swaps with `batch_id`, which is null for rows not from an insert batch."""
        return self.table.read().select(*schemas.TRADE_COLUMNS, "batch_id")

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read all swaps, or only an inclusive date range using partition pruning."""
        trades = self.table.read()
        if start_date:
            trades = trades.where(F.col("trade_date") >= start_date)
        if end_date:
            trades = trades.where(F.col("trade_date") <= end_date)
        return trades.select(*schemas.TRADE_COLUMNS)


def _sort_for_storage(rows: DataFrame) -> DataFrame:
    # Salt the sort key with the input partition ID to spread a bot's busiest hour across tasks.
    salted = rows.withColumn("origin", F.spark_partition_id())
    return salted.orderBy(
        "trade_date", "trade_hour", "trader", "market", "origin"
    ).drop("origin")


def _default_value(field: StructField) -> Column:
    if field.name == "block_timestamp":
        return clock.format_block_time("inserted_at")
    return F.lit("" if field.dataType == schemas.TEXT else 0)

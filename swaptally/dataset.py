"""Access to the input tables and the derived DataFrames that jobs read."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swaptally.functions.anchors import Anchors
from swaptally.models.catalog import Models
from swaptally.models.staging import stage_trades
from swaptally.sources import schemas
from swaptally.sources.folders import Folder
from swaptally.sources.trade_store import apply_defaults


class Dataset:
    """The input tables in `data_dir`, each a Parquet file or directory named `<table>.parquet`.

    Tables are opened lazily and always read with their declared schemas.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self._data_dir}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Check whether a table exists in the data directory."""
        return Folder(self.spark, self._data_dir).holds(f"{table}.parquet")

    @cached_property
    def anchors(self) -> Anchors:
        """The quote currencies."""
        return Anchors.from_table(self._read("anchors", schemas.ANCHORS))

    @cached_property
    def trades(self) -> DataFrame:
        """Raw historical swaps."""
        return self._read("trades", schemas.TRADES)

    @cached_property
    def inserts(self) -> DataFrame:
        """Batches of swaps inserted after the historical snapshot. Omitted values are null."""
        return self._read("trade_inserts", schemas.TRADE_INSERTS)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Archived CSV files of swaps, one row per line."""
        return self._read("trade_csv_lines", schemas.CSV_LINES)

    @cached_property
    def requests(self) -> DataFrame:
        """The API request log."""
        return self._read("api_requests", schemas.API_REQUESTS)

    @cached_property
    def wallet_labels(self) -> DataFrame:
        """Wallets labelled as bot or non-bot."""
        return self._read("wallet_labels", schemas.WALLET_LABELS)

    @cached_property
    def trades_with_inserts(self) -> DataFrame:
        """The trade store's contents after all inserts. `batch_id` is null for historical rows."""
        return self.trades.unionByName(
            apply_defaults(self.inserts), allowMissingColumns=True
        )

    @cached_property
    def staged(self) -> DataFrame:
        """Staged historical trades."""
        return stage_trades(self.trades, self.anchors)

    @cached_property
    def staged_inserts(self) -> DataFrame:
        """Staged inserts with defaults applied, including `batch_id` and `inserted_at`."""
        return stage_trades(
            apply_defaults(self.inserts), self.anchors, "batch_id", "inserted_at"
        )

    @cached_property
    def staged_with_inserts(self) -> DataFrame:
        """The staged union of historical trades and inserts."""
        return stage_trades(self.trades_with_inserts, self.anchors)

    @cached_property
    def models(self) -> Models:
        """Models over the historical trades, computed on read and not materialized."""
        return Models(self.staged, self.anchors)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

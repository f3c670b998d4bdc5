"""Manage the trade store and its downstream models in a single output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.models.catalog import PAIR_MART, Models
from swaptally.models.staging import stage_trades
from swaptally.models.states import MARKET_STATE, SERVED_STATES
from swaptally.operators.joins import union_all
from swaptally.operators.mergeable import State
from swaptally.sources import schemas
from swaptally.sources.scratch import output_folder
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch, Table, CommittedBatches
from swaptally.sources.trade_store import HISTORY, TradeStore, with_batch_id


class Warehouse:
    """The trade store, state tables and pair mart in one output directory.

    Trades are read from the store, plus `history` unless it has already been loaded into the store.
    Each table tracks its committed batches, so a batch replayed after an interruption is applied
    only to the tables that are missing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        anchors: Anchors,
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = output_folder(spark, output_dir)
        self.anchors = anchors
        self.store = TradeStore(spark, f"{self.folder}/trade_store")
        self.tables = {
            state: StateTable(spark, self.folder, state) for state in SERVED_STATES
        }
        self._pairs = Table(spark, f"{self.folder}/{PAIR_MART}")
        self._history = (
            spark.read.schema(schemas.TRADES).parquet() if history is None else history
        )

    @classmethod
    def of(cls, data: Dataset, output_dir: str | None) -> Warehouse:
        """Create a warehouse that uses the dataset's `trades` as its history."""
        return cls(data.spark, output_dir, data.anchors, data.trades)

    def staged(self) -> DataFrame:
        """Stage all current trades, with `batch_id` set on those from insert batches."""
        sources = [self.store.read_with_batches()] if self.store.table.exists() else []
        if not self.store.table.holds(HISTORY):
            sources.append(with_batch_id(self._history))
        return stage_trades(union_all(sources), self.anchors, "batch_id")

    def models(self) -> Models:
        """Return the current models. Missing models and a stale pair mart are computed on read."""
        existing_tables = [table for table in self.tables.values() if table.exists()]
        persisted = {table.state.name: table.read() for table in existing_tables}
        if MARKET_STATE.name in persisted and self._pairs.holds(self._market_version()):
            persisted[PAIR_MART] = self._pairs.read()
        return Models(self.staged().drop("batch_id"), self.anchors, persisted)

    def rebuild(self, states: Sequence[State] = SERVED_STATES) -> None:
        """Rebuild the given states from all trades, marking the store's batches as committed.

        Each state scans only the columns it needs, which is cheaper than caching the trades.
        """
        staged = self.staged()
        committed_batches = self.store.table.batches()
        tables = [self.tables[state] for state in states]
        map_concurrently(
            self.spark, lambda table: table.rebuild(staged, committed_batches), tables
        )

    def start(self, states: Sequence[State] = SERVED_STATES) -> None:
        """Build any of the given states that are missing, leaving existing ones unchanged."""
        if missing := [state for state in states if not self.tables[state].exists()]:
            self.rebuild(missing)

    def store_history(self) -> None:
        """Load the history into the store once, making the output directory self-contained."""
        self.store.append(self._history, HISTORY)

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch is committed to the store and every state table."""
        return all(
            table.holds(batch) for table in (self.store.table, *self.tables.values())
        )

    def take(self, trades: DataFrame, batch: Batch) -> None:
        """Ingest a batch of raw swaps into the store, then every state, exactly once per table."""
        self.start()
        self.store.append(trades, batch)
        staged = stage_trades(with_batch_id(trades), self.anchors, "batch_id")

        def merge_batch(table: StateTable) -> None:
            table.add(table.state.contributions(staged), batch)

        pending_tables = [
            table for table in self.tables.values() if not table.holds(batch)
        ]
        map_concurrently(self.spark, merge_batch, pending_tables)
        self.store.fold_recent()

    def out_of_step(self) -> list[str]:
        """Return the names of states whose committed batches differ from the trade store's."""

        def get_committed_inserts(table: Table) -> CommittedBatches:
            return table.batches() | {HISTORY.sender: []}

        expected = get_committed_inserts(self.store.table)
        return [
            state.name
            for state, state_table in self.tables.items()
            if get_committed_inserts(state_table.table) != expected
        ]

    def store_pairs(self) -> None:
        """Persist the pair mart, sorted by pair. It is served until the market state changes."""
        self.start([MARKET_STATE])
        version = self._market_version()
        if not self._pairs.holds(version):
            pairs = self.models().pair_prices.orderBy("mint_a", "mint_b")
            self._pairs.replace(pairs, {version.sender: [[version.number] * 2]})

    def _market_version(self) -> Batch:
        return Batch(MARKET_STATE.name, self.tables[MARKET_STATE].table.version())

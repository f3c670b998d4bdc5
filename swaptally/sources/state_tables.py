"""Incremental state tables whose update cost scales with the batch rather than the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swaptally.operators.joins import broadcast_join_if_small
from swaptally.operators.mergeable import State, Transform
from swaptally.sources.scratch import Snapshot
from swaptally.sources.tables import Batch, Table, CommittedBatches


class StateTable:
    """A `State` stored in `<output_dir>/<state name>`, sorted by key so that lookups skip files.

    Each batch is aggregated into partial state rows and appended as a new part. Parts are merged
    on read, and the writer compacts recent parts when there are too many.
    """

    def __init__(self, spark: SparkSession, output_dir: str, state: State):
        self.state = state
        self.table = Table(
            spark, f"{output_dir}/{state.name}", partition_by=state.partition_by
        )

    def exists(self) -> bool:
        """Return whether the state has been initialized."""
        return self.table.exists()

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        return self.table.holds(batch)

    def rebuild(
        self, source_df: DataFrame, batches: CommittedBatches | None = None
    ) -> None:
        """Overwrite the table with the state built from `source_df`, which includes `batches`."""
        self.table.replace(self._sorted(self.state.build(source_df)), batches)

    def restate(self, changed_df: DataFrame, source_df: DataFrame) -> None:
        """Recompute the keys affected by `changed_df` from `source_df`, keeping all other keys."""
        key_hash = F.xxhash64(*self.state.keys).alias("_key")
        hashes = self.state.contributions(changed_df).select(key_hash).distinct()
        with Snapshot(hashes, "restated-keys") as affected_keys:

            def join_affected(df: DataFrame, how: str) -> DataFrame:
                keyed = df.select("*", key_hash)
                return broadcast_join_if_small(
                    keyed, affected_keys, ["_key"], how
                ).drop("_key")

            recomputed = self.state.merge(
                join_affected(self.state.contributions(source_df), "left_semi")
            )
            self.table.rewrite(
                lambda df: self._folded(
                    join_affected(df, "left_anti").unionByName(recomputed)
                )
            )

    def initialize(self, history: DataFrame, backfill: bool = True) -> None:
        """Create the state if it does not exist, either backfilled from `history` or empty."""
        if self.exists():
            return
        if backfill:
            self.rebuild(history)
        else:
            self.table.create(self.state.build(history).schema)

    def add(self, contributions: DataFrame, batch: Batch) -> None:
        """Idempotently merge one batch of `State.contributions` into the state."""
        changes = self.state.merge(contributions).sortWithinPartitions(*self.state.keys)
        self.table.append(changes, batch)
        self.table.fold_recent(self._folded)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return one row per key.

        `key_filter` is applied before merging and must keep or drop all rows of a key together.
        """
        parts = self.table.parts()
        df = self.table.read(parts)
        if key_filter:
            df = key_filter(df)
        return self.state.merge(df) if len(parts) > 1 else df

    def compact(self) -> None:
        """Compact the table into one sorted part so that reads avoid a shuffle."""
        if len(self.table.parts()) > 1:
            self.table.rewrite(self._folded)

    def sync_columns(self, schema: StructType) -> None:
        """Migrate to `schema`: drop removed columns, cast existing ones, add new ones as null."""
        stored_schema = self.table.read().schema
        if stored_schema.simpleString() == schema.simpleString():
            return
        columns = [
            (F.col(field.name) if field.name in stored_schema.names else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
        self.table.rewrite(lambda df: self._folded(df.select(columns)))

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._sorted(self.state.merge(df))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.state.keys)

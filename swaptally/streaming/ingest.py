"""Streaming ingestion of swaps: staging of incoming CSV files, and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.models.staging import stage_trades
from swaptally.sources import csv_files, schemas
from swaptally.sources.tables import Batch, Table
from swaptally.streaming.runner import (
    await_all,
    build_feeds,
    replay_folder,
    start_stream,
)

STAGED_TABLE = "csv_staged_trades"
REJECTED_TABLE = "csv_rejected_lines"
SWAPS_TABLE = "deduplicated_swaps"

# Deduplication state holds every swap key ever seen and outgrows the default on-heap state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stage_csv_files(
    raw_lines: DataFrame,
    anchors: Anchors,
    output_dir: str,
    interval: str | None = None,
    feed: str = "",
) -> StreamingQuery:
    """Parse a stream of CSV lines and append the staged trades to `STAGED_TABLE`.

    `raw_lines` is either `csv_files.read_text` of a watched folder, or archived lines that already
    have a file name and line number. Lines that fail to load are written to `REJECTED_TABLE` with
    their file name and line number.
    """
    staged_table = Table(raw_lines.sparkSession, f"{output_dir}/{STAGED_TABLE}")
    rejected_table = Table(raw_lines.sparkSession, f"{output_dir}/{REJECTED_TABLE}")
    empty_trades = raw_lines.sparkSession.read.schema(schemas.TRADES).parquet()
    staged_table.create(stage_trades(empty_trades, anchors).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lines = (
            batch_df
            if "line_no" in batch_df.columns
            else csv_files.number_batch_lines(batch_df)
        )
        parsed = csv_files.parse_lines(lines).persist()
        try:
            staged_table.append(
                stage_trades(csv_files.loaded_trades(parsed), anchors), batch
            )
            rejected_table.append(csv_files.rejected_lines(parsed), batch)
        finally:
            parsed.unpersist()
        staged_table.fold_recent()
        rejected_table.fold_recent()

    return start_stream(
        raw_lines, STAGED_TABLE, output_dir, process_batch, interval, feed
    )


def deduplicate_swaps(
    trades: DataFrame, output_dir: str, interval: str | None = None, feed: str = ""
) -> StreamingQuery:
    """Append deduplicated swaps, routing rows without a signature to a separate partition.

    No watermark is used: a duplicate may arrive at any time, and with a different block timestamp.
    """
    table = swaps_table(trades.sparkSession, output_dir)
    key_columns = list(schemas.SWAP_KEY)
    deduplicated = _deduplicate_within_partitions(
        trades.where("signature != ''"), key_columns
    ).dropDuplicates(key_columns)
    unidentified = trades.where("signature = '' OR signature IS NULL")
    routed = deduplicated.withColumn("outcome", F.lit("unique")).unionByName(
        unidentified.withColumn("outcome", F.lit("unidentified"))
    )
    table.create(routed.schema)
    append_batch = _append_stateful(table)
    with _with_default_settings(trades.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_stream(
            routed, SWAPS_TABLE, output_dir, append_batch, interval, feed
        )


def swaps_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the `deduplicate_swaps` sink, partitioned by `outcome` (unique or unidentified)."""
    return Table(spark, f"{output_dir}/{SWAPS_TABLE}", partition_by=["outcome"])


def stream_csv_staging_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each CSV file exactly once as it is archived, and return the staged trades."""
    dataset = Dataset(spark, data_dir)
    folder = replay_folder(spark, output_dir, "csv_files")
    for feed, lines in build_feeds(dataset, "trade_csv_lines", folder).items():
        await_all([stage_csv_files(lines, dataset.anchors, folder, feed=feed)])
    return Table(spark, f"{folder}/{STAGED_TABLE}").read()


def stream_swap_dedup_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades and return deduplicated swaps, no matter how late duplicates arrive."""
    dataset = Dataset(spark, data_dir)
    folder = replay_folder(spark, output_dir, "trades")
    for feed, trades in build_feeds(dataset, "trades", folder).items():
        await_all([deduplicate_swaps(trades, folder, feed=feed)])
    return swaps_table(spark, folder).read().where("outcome = 'unique'").drop("outcome")


def _deduplicate_within_partitions(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key and input partition, spreading a hot key across many tasks.

    Streaming `dropDuplicates` does no map-side reduction before its shuffle. A row is dropped here
    only if its key was already emitted, so the result does not depend on the input partitioning.
    """
    with_partition_id = df.withColumn("lane", F.spark_partition_id())
    return with_partition_id.dropDuplicates([*key_columns, "lane"]).drop("lane")


def _append_stateful(table: Table) -> Callable[[DataFrame, Batch], None]:
    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # A replayed batch adds no rows, but must still run for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch)
            table.fold_recent()

    return append_batch


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. Queries copy them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

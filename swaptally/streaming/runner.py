"""Helpers for writing streams to tables with exactly-once semantics across restarts.

The aggregates cover all time and must include arbitrarily late trades, so a watermark could never
evict their state. They therefore keep no state on the executors: each micro-batch is aggregated
independently and merged into a `StateTable`, which skips batches it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swaptally.dataset import Dataset
from swaptally.models.staging import stage_trades
from swaptally.operators.mergeable import State
from swaptally.sources import schemas
from swaptally.sources.folders import Folder
from swaptally.sources.scratch import output_folder
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch
from swaptally.streaming.feeds import split_stream_by_hash, watch_table

_POLL_SECONDS = 1

# Streamable tables, with their schemas and hash keys. Rows sharing a key must stay in one slice.
_STREAMED_TABLES = {
    "trades": (schemas.TRADES, schemas.SWAP_KEY),
    "trade_inserts": (schemas.TRADE_INSERTS, schemas.SWAP_KEY),
    "trade_csv_lines": (schemas.CSV_LINES, ("file_name",)),
}


def start_stream(
    stream: DataFrame,
    name: str,
    output_dir: str,
    process_batch: Callable[[DataFrame, Batch], None],
    interval: str | None = None,
    feed: str = "",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, resuming from checkpoint `name` in `output_dir`.

    With a trigger `interval` such as `10 seconds`, the query runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled runs. Several streams can
    write to the same tables sequentially if each has its own `feed` name.
    """
    checkpoint = Folder(stream.sparkSession, f"{output_dir}/checkpoints/{name}/{feed}")
    # Tie the writer ID to the checkpoint, since a new checkpoint restarts batch IDs at 0.
    writer_id = checkpoint.remember("sender", f"stream-{uuid4().hex}")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Batch(writer_id, batch_id)
            )
        )
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def maintain_state(
    staged: DataFrame,
    state: State,
    output_dir: str,
    interval: str | None = None,
    feed: str = "",
) -> StreamingQuery:
    """Merge a stream of staged trades into a state table, creating an empty one if missing."""
    table = StateTable(staged.sparkSession, output_dir, state)
    table.initialize(staged, backfill=False)
    contributions = state.contributions(staged)
    return start_stream(
        contributions, state.name, output_dir, table.add, interval, feed
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def replay_folder(spark: SparkSession, output_dir: str | None, table_name: str) -> str:
    """Return the output path for a table replay, separate from states that already include it."""
    return f"{output_folder(spark, output_dir)}/replayed_{table_name}"


def build_feeds(dataset: Dataset, table_name: str, folder: str) -> dict[str, DataFrame]:
    """Split a table into streams keyed by feed name, to be written to `folder` sequentially."""
    schema, key_columns = _STREAMED_TABLES[table_name]
    return split_stream_by_hash(
        watch_table(dataset.spark, dataset.path(table_name), schema),
        key_columns,
        folder,
    )


def stream_trades_into_state(
    dataset: Dataset, state: State, output_dir: str | None
) -> DataFrame:
    """Stream a dataset's trades into a state table, compact it to one row per key and return it."""
    folder = replay_folder(dataset.spark, output_dir, "trades")
    for feed, trades in build_feeds(dataset, "trades", folder).items():
        await_all(
            [
                maintain_state(
                    stage_trades(trades, dataset.anchors), state, folder, feed=feed
                )
            ]
        )
    table = StateTable(dataset.spark, folder, state)
    table.compact()
    return table.read()

"""Retention: expire old staged trades and inactive state rows. No other job expires data."""

from __future__ import annotations

import logging
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.functions.clock import date_of, timestamp_literal
from swaptally.functions.columns import alias_columns
from swaptally.models.catalog import MODELS
from swaptally.models.states import STATES
from swaptally.operators.joins import union_all
from swaptally.plans.build import open_or_init_states
from swaptally.sources.scratch import output_folder
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Table

logger = logging.getLogger(__name__)

RETENTION_BY_LAYER = {"staging": timedelta(days=7), "intermediate": timedelta(days=30)}

DEFAULT_AS_OF = datetime(2026, 4, 11)


def filter_retained(df: DataFrame, time_column: str, cutoff: datetime) -> DataFrame:
    """Return rows with a timestamp at or after `cutoff`. Rows with a null timestamp are dropped."""
    return df.where(F.col(time_column) >= timestamp_literal(cutoff))


def staged_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the staged trades table, partitioned by `trade_date`."""
    return Table(spark, f"{output_dir}/staged_trades", partition_by=["trade_date"])


def store_staged(staged: DataFrame, output_dir: str) -> None:
    """Write staged trades partitioned by date, so a day can expire without rewriting data."""
    dated_trades = staged.withColumn("trade_date", date_of("block_timestamp"))
    staged_table(staged.sparkSession, output_dir).replace(
        dated_trades.hint("rebalance", "trade_date")
    )


def apply_retention(spark: SparkSession, output_dir: str, as_of: datetime) -> DataFrame:
    """Remove expired rows from the staged trades and state tables; return a summary per model.

    Retained state rows keep their all-time aggregates. Directories that a model no longer
    references are logged for their owner to delete.
    """
    state_tables = {
        state.name: StateTable(spark, output_dir, state) for state in STATES
    }

    def expire_rows(name: str) -> DataFrame:
        layer, time_column = MODELS[name]
        cutoff = as_of - RETENTION_BY_LAYER[layer]
        if name in state_tables:
            # Compact first, or an active key's older partial aggregates would be expired.
            state_tables[name].compact()
            table = state_tables[name].table
            initial_count = table.read().count()
            table.rewrite(lambda df: filter_retained(df, time_column, cutoff))
        else:
            table = staged_table(spark, output_dir)
            initial_count = table.read().count()
            _expire_partitions(table, cutoff)
        for location in table.obsolete_locations():
            logger.info("%s no longer needs %s", name, location)
        return table.read().select(
            *alias_columns(
                model=F.lit(name),
                cutoff=timestamp_literal(cutoff),
                kept_rows=F.count("*"),
                removed_rows=initial_count - F.count("*"),
                oldest_kept=F.min(time_column),
            )
        )

    models_with_retention = [
        name for name, info in MODELS.items() if info.layer in RETENTION_BY_LAYER
    ]
    return union_all(map_concurrently(spark, expire_rows, models_with_retention))


def retention_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Retain 7 days of staged trades and 30 days of state rows, creating missing tables first."""
    data = Dataset(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    if not staged_table(spark, output_path).exists():
        store_staged(data.staged, output_path)
    open_or_init_states(data, output_path, dict.fromkeys(STATES, True))
    return apply_retention(spark, output_path, as_of)


def _expire_partitions(table: Table, cutoff: datetime) -> None:
    """Drop expired and null-date partitions. Only a partition spanning the cutoff is rewritten."""
    cutoff_date = cutoff.date().isoformat()
    table.keep_partitions(lambda day: day[0].isdigit() and day >= cutoff_date)
    boundary_parts = [
        part for part in table.parts() if part.endswith(f"={cutoff_date}")
    ]
    if boundary_parts and cutoff.time() != time.min:
        table.rewrite(
            lambda df: filter_retained(df, "block_timestamp", cutoff), boundary_parts
        )

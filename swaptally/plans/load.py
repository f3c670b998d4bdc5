"""Swap ingestion: CSV loads, trade store appends and the end-to-end load, build and test run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.plans.build import build_models
from swaptally.quality.model_tests import run_model_tests
from swaptally.sources import csv_files
from swaptally.sources.scratch import output_folder
from swaptally.sources.tables import publish
from swaptally.sources.trade_store import (
    HISTORY,
    TradeStore,
    apply_defaults,
    list_insert_batches,
    filter_by_batch,
    partition_by_batch,
)

CSV_LOAD_TABLE = "csv_load"


def load_build_test(
    lines: DataFrame, anchors: Anchors, output_dir: str | None = None
) -> DataFrame:
    """Load CSV lines, build and test all models, and return a test summary per model.

    Test failures do not roll back the build. Each result is written to the `test_results` table.
    """
    base_dir = output_folder(lines.sparkSession, output_dir)
    trades = csv_files.loaded_trades(
        csv_files.load_lines(lines, f"{base_dir}/{CSV_LOAD_TABLE}")
    )
    models = build_models(trades, anchors, base_dir)
    results = publish(run_model_tests(models), f"{base_dir}/test_results")
    return results.groupBy("model").agg(
        *alias_columns(
            row_count=F.max("row_count"),
            tests=F.count("*"),
            failed_tests=F.count_if(~F.col("passed")),
            failures=F.sum("failures"),
        )
    )


def csv_trade_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into a typed table, quarantine invalid lines and return the swaps."""
    return csv_files.loaded_trades(_load_archived_lines(spark, data_dir, output_dir))


def csv_rejected_lines_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files and return the rejected lines with their rejection reasons."""
    return csv_files.rejected_lines(_load_archived_lines(spark, data_dir, output_dir))


def load_build_test_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from CSV files to tested marts."""
    dataset = Dataset(spark, data_dir)
    return load_build_test(dataset.csv_lines, dataset.anchors, output_dir)


def trade_store_append_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the history and pending insert batches to the trade store and return its contents."""
    dataset = Dataset(spark, data_dir)
    store = TradeStore(spark, f"{output_folder(spark, output_dir)}/trade_store")
    store.append(dataset.trades, HISTORY)
    pending = [
        batch
        for batch in list_insert_batches(dataset.inserts)
        if not store.table.holds(batch)
    ]
    with partition_by_batch(apply_defaults(dataset.inserts), pending) as inserts:
        map_concurrently(
            spark,
            lambda batch: store.append(filter_by_batch(inserts, batch), batch),
            pending,
        )
    return store.read()


def _load_archived_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    path = f"{output_folder(spark, output_dir)}/{CSV_LOAD_TABLE}"
    return csv_files.load_lines(Dataset(spark, data_dir).csv_lines, path)

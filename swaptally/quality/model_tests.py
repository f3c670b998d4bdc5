"""Not-null, uniqueness and accepted-values tests for the seven models."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.models.catalog import Models
from swaptally.models.marts import CLOSED, OPEN
from swaptally.models.states import STATES
from swaptally.operators.checks import is_unaccepted, find_duplicate_values
from swaptally.operators.joins import union_all
from swaptally.plans.warehouse import Warehouse
from swaptally.sources.scratch import output_folder
from swaptally.sources.tables import Batch, Table
from swaptally.sources.trade_store import (
    HISTORY,
    apply_defaults,
    list_insert_batches,
    filter_by_batch,
    partition_by_batch,
)

_TEST_KEY = ("model", "column_name", "check_name")


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for one model."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted_values: Mapping[str, Collection[str]] = field(default_factory=dict)


def declared_expectations(anchors: Anchors) -> dict[str, Expectations]:
    """Return the expectations for each model, keyed by model name."""
    return {
        "staged_trades": Expectations(
            not_null=(
                "signature",
                "trader",
                "market",
                "anchor_mint",
                "other_mint",
                "volume_usd",
                "block_timestamp",
            ),
            accepted_values={"anchor_mint": anchors.mints},
        ),
        "market_state": Expectations(not_null=("market",), unique=("market",)),
        "token_state": Expectations(
            not_null=("token_mint", "last_updated"), unique=("token_mint",)
        ),
        "trader_state": Expectations(not_null=("trader", "other_mint")),
        "market_prices": Expectations(
            not_null=("market", "price_usd"), unique=("market",)
        ),
        "token_prices": Expectations(
            not_null=("token_mint", "price_usd"), unique=("token_mint",)
        ),
        "trader_pnl": Expectations(
            not_null=("trader", "token_mint"),
            accepted_values={"position_status": (OPEN, CLOSED)},
        ),
    }


def count_failures(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return one row per test of a model, with its `failures` count.

    Not-null tests count null rows, accepted-values tests count distinct invalid values, and
    uniqueness tests count duplicated values. The first two kinds run in a single pass, which also
    adds the model's `row_count` to their results.
    """
    tests = [
        _result_struct(name, "not_null", F.count_if(F.isnull(name)))
        for name in expectations.not_null
    ]
    for name, accepted in expectations.accepted_values.items():
        invalid_count = F.count_distinct(
            F.when(is_unaccepted(name, accepted), F.col(name))
        )
        tests.append(_result_struct(name, "accepted_values", invalid_count))
    results = [_explode_results(df, tests, F.count("*"))] if tests else []
    for name in expectations.unique:
        unique_tests = [_result_struct(name, "unique", F.count("*"))]
        results.append(
            _explode_results(find_duplicate_values(df, name), unique_tests, F.lit(None))
        )
    return union_all(results)


def run_model_tests(models: Models) -> DataFrame:
    """Run all declared tests, whether or not earlier ones fail."""
    results = union_all(
        count_failures(models[name], expectations).withColumn("model", F.lit(name))
        for name, expectations in declared_expectations(models.anchors).items()
    )
    return results.selectExpr(
        *_TEST_KEY, "failures", "failures = 0 AS passed", "row_count"
    )


def record_tests(warehouse: Warehouse, test_log: Table, batch: Batch) -> None:
    """Test the served models after `batch` and log the results, unless already logged."""
    if not test_log.holds(batch):
        batch_id = F.lit(None if batch == HISTORY else batch.number)
        run_columns = alias_columns(
            run=F.lit(test_log.version()).cast("bigint"),
            batch_id=batch_id.cast("bigint"),
        )
        results = run_model_tests(warehouse.models()).select(*run_columns, "*")
        test_log.append(results.hint("rebalance"), batch)
        test_log.fold_recent()


def quality_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test models built from the history and the raw inserts, without filling in nulls."""
    dataset = Dataset(spark, data_dir)
    raw_trades = dataset.trades.unionByName(
        dataset.inserts.drop("batch_id", "inserted_at")
    )
    # These states contain null keys, so they must not overwrite the served states.
    warehouse_dir = f"{output_folder(spark, output_dir)}/as_delivered"
    warehouse = Warehouse(spark, warehouse_dir, dataset.anchors, raw_trades)
    warehouse.rebuild(STATES)
    return run_model_tests(warehouse.models()).drop("row_count")


def served_model_tests_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the stored models after merging each insert batch and report changes in failures."""
    dataset = Dataset(spark, data_dir)
    # Use a dedicated directory so no other job can merge a batch before the previous one is tested.
    warehouse = Warehouse.of(dataset, f"{output_folder(spark, output_dir)}/tested")
    test_log = Table(spark, f"{warehouse.folder}/test_log")
    warehouse.start()
    record_tests(warehouse, test_log, HISTORY)
    pending = [
        batch
        for batch in list_insert_batches(dataset.inserts)
        if not test_log.holds(batch)
    ]
    with partition_by_batch(apply_defaults(dataset.inserts), pending) as inserts:
        for batch in pending:
            warehouse.take(filter_by_batch(inserts, batch), batch)
            record_tests(warehouse, test_log, batch)
    previous_failures = F.lag("failures").over(
        Window.partitionBy(*_TEST_KEY).orderBy("run")
    )
    change = (F.col("failures") - previous_failures).alias("failures_change")
    results = test_log.read().select(
        "batch_id", *_TEST_KEY, "failures", "passed", change
    )
    return results.where("batch_id IS NOT NULL")


def _result_struct(column: str, check: str, failures: Column) -> Column:
    return F.struct(
        *alias_columns(
            column_name=F.lit(column), check_name=F.lit(check), failures=failures
        )
    )


def _explode_results(
    df: DataFrame, results: list[Column], row_count: Column
) -> DataFrame:
    return df.select(F.inline(F.array(*results)), row_count.alias("row_count"))

"""Tests for the lifecycle of temporary data in the shared scratch directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swaptally.sources.scratch import (
    intermediates,
    materialize,
    shared_folder,
    store_result,
)
from swaptally.sources.tables import Batch
from swaptally.sources.trade_store import filter_by_batch, partition_by_batch
from tests.comparison import get_physical_plan


def stored(spark, prefix):
    return len(list(Path(shared_folder(spark)).glob(f"{prefix}-*")))


def test_intermediates_cleans_up_only_its_own_snapshots_on_error(spark):
    outer_df = materialize(spark.range(3), "before_the_block")
    with pytest.raises(ZeroDivisionError), intermediates():
        materialize(outer_df, "in_the_block")
        assert stored(spark, "in_the_block") == 1
        raise ZeroDivisionError
    assert stored(spark, "in_the_block") == 0 and outer_df.count() == 3


def test_store_result_drops_intermediates_and_keeps_result_until_scope_exit(spark):
    with intermediates():
        result = store_result(
            lambda: materialize(spark.range(5), "step").where("id > 1"), "answer"
        )
        assert stored(spark, "step") == 0 and result.rows.count() == 3
    assert stored(spark, "answer") == 0


def test_filter_by_batch_uses_partition_pruning(spark):
    inserts = spark.range(40).withColumn("batch_id", F.col("id") % 4 - 1)
    first = Batch("inserts", -1)
    last = Batch("inserts", 2)
    with partition_by_batch(inserts, [first, last, last]) as pending:
        assert pending.count() == 20 and filter_by_batch(pending, first).count() == 10
        assert "PartitionFilters: [isnotnull(batch_id" in get_physical_plan(
            filter_by_batch(pending, first)
        )
    with partition_by_batch(inserts, []) as pending:
        assert pending.isEmpty()
    assert stored(spark, "pending-inserts") == 0

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.models.states import TRADER_STATE
from swaptally.sources.folders import Folder, VersionLog
from swaptally.sources.releases import Releases
from swaptally.sources.scratch import Snapshot, shared_folder
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch, Table
from swaptally.sources.trade_store import HISTORY, TradeStore
from tests.builders import buy, create_df, only, build_staged_trades, values


@pytest.fixture
def few_parts(monkeypatch):
    monkeypatch.setattr("swaptally.sources.tables.MAX_PARTS", 3)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_append_is_idempotent_across_table_instances(spark, output_dir):
    for batch_id in (2, 0, 2, 1, 0):
        Table(spark, output_dir).append(
            spark.range(batch_id, batch_id + 1), Batch("feed", batch_id)
        )
    table = Table(spark, output_dir)
    assert ids(table) == [0, 1, 2]
    assert not table.holds(Batch("feed", 3)) and not table.holds(
        Batch("another feed", 1)
    )


def test_concurrent_appends_commit_each_batch_once(spark, output_dir):
    table = Table(spark, output_dir)
    batch_ids = [*range(8), *range(8)]
    map_concurrently(
        spark,
        lambda n: table.append(spark.range(n, n + 1), Batch("feed", n)),
        batch_ids,
    )
    assert ids(Table(spark, output_dir)) == list(range(8))


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = Table(spark, output_dir)
    table.replace(spark.range(2))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(PySparkException):
        table.append(failing_df, Batch("feed", 1))
    table.append(spark.range(5, 6), Batch("feed", 1))
    assert ids(table) == [0, 1, 5]


def test_replace_retains_old_files_and_is_visible_to_other_readers(spark, output_dir):
    writer = Table(spark, output_dir)
    reader = Table(spark, output_dir)
    writer.append(spark.range(2), Batch("feed", 0))
    previous_df = reader.read()
    previous_locations = reader.locations()
    writer.replace(spark.range(7, 8))
    assert (previous_df.count(), ids(reader)) == (2, [7])
    assert reader.obsolete_locations() == previous_locations
    assert not reader.holds(Batch("feed", 0))


def test_append_rejects_schema_mismatch(spark, output_dir):
    table = Table(spark, output_dir)
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns differ"):
        table.append(spark.range(1).selectExpr("string(id) AS id"), Batch("feed", 0))


def test_finds_latest_version_with_few_existence_checks(spark, tmp_path, monkeypatch):
    for version in range(1234):
        (tmp_path / f"{version:012d}").touch()
    calls, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder, "holds", lambda *args: calls.append(args) or original_holds(*args)
    )
    assert VersionLog(spark, str(tmp_path)).count() == 1234 and len(calls) < 50


def test_failed_publish_preserves_previous_release(spark, output_dir):
    releases = Releases(spark, output_dir)
    releases.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).selectExpr("if(id < 1, id, raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        releases.publish({"a": spark.range(2), "b": failing_df})
    assert [df.count() for df in Releases(spark, output_dir).read().values()] == [1, 1]


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, output_dir).read()


@pytest.mark.usefixtures("few_parts")
def test_compaction_preserves_rows_and_batch_ids(spark, output_dir):
    table = Table(spark, output_dir, partition_by=["parity"])
    for batch_id in (0, 1, 2, 3, 4, 0):
        table.append(
            spark.range(2).selectExpr("id", "id % 2 AS parity"), Batch("feed", batch_id)
        )
        table.fold_recent()
    assert len(table.parts()) <= 3
    assert ids(table) == [0] * 5 + [1] * 5


@pytest.mark.usefixtures("few_parts")
def test_compacts_small_batches_without_rewriting_large_history(
    spark, sample_dir, output_dir
):
    state = StateTable(spark, output_dir, TRADER_STATE)
    state.rebuild(Dataset(spark, sample_dir).staged)
    (history_part,) = state.table.parts()
    update_df = TRADER_STATE.contributions(build_staged_trades(spark, buy(1, 1)))
    for batch_id in (0, 1, 2, 3, 4, 0):
        state.add(update_df, Batch("feed", batch_id))
    assert history_part in state.table.parts() and len(state.table.parts()) <= 3

    state.compact()
    state.add(update_df, Batch("feed", 4))
    assert len(state.table.parts()) == 1
    assert only(state.read().where("trader = 'alice'")).trade_count == 5


@pytest.mark.usefixtures("few_parts")
def test_compaction_counts_concurrent_batches_once(spark, output_dir):
    state = StateTable(spark, output_dir, TRADER_STATE)
    update_df = TRADER_STATE.contributions(build_staged_trades(spark, buy(1, 1)))
    map_concurrently(
        spark, lambda batch_id: state.add(update_df, Batch("feed", batch_id)), range(12)
    )
    assert only(state.read()).trade_count == 12


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rebuilt_state_is_globally_sorted_across_files(spark, sample_dir, output_dir):
    StateTable(spark, output_dir, TRADER_STATE).rebuild(
        Dataset(spark, sample_dir).staged
    )
    keys_per_file = [
        [
            (row["trader"], row["other_mint"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        for file in sorted(Path(output_dir).rglob("*.parquet"))
    ]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and keys == sorted(set(keys))


def test_trade_store_files_are_sorted_by_hour_trader_and_market(
    spark, awkward_dir, output_dir
):
    store = TradeStore(spark, output_dir)
    store.append(Dataset(spark, awkward_dir).trades, HISTORY)
    files = list(Path(output_dir).rglob("*.parquet"))
    assert len(files) > 1
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["trade_hour"], row["trader"], row["market"]) for row in rows]
        assert keys == sorted(keys)


def test_trade_store_reads_date_range_across_batches(spark, output_dir):
    store = TradeStore(spark, output_dir)
    daily_trades = [buy(1, 1, second=day * 86400, slot=day) for day in range(3)]
    store.append(
        create_df(spark, [*daily_trades, buy(1, 1, block_timestamp="")]), HISTORY
    )
    store.append(create_df(spark, daily_trades[1:]), Batch("inserts", 1))
    assert store.read().count() == 6
    assert values(store.read(date(2026, 3, 3), date(2026, 3, 3)), "slot") == [
        (1,),
        (1,),
    ]


def test_snapshots_use_configured_checkpoint_dir(spark):
    snapshot = Snapshot(spark.range(3), "example")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert snapshot.rows.count() == 3 and list(checkpoint_dir.glob("example-*"))
    snapshot.discard()
    assert not list(checkpoint_dir.glob("example-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

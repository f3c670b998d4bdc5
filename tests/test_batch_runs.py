"""Tests for rerunning jobs that write tables to the same output directory."""

import json
import logging
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from swaptally.models.states import STATES
from swaptally.plans import build, load, refresh, retention, serve
from swaptally.quality.consistency import orphan_keys_job
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch, Table
from tests.builders import (
    ANCHORS,
    at,
    buy,
    make_csv_file_rows,
    csv_line,
    create_df,
    make_insert_row,
    only,
    sell,
    build_staged_trades,
    values,
)

SECONDS_PER_DAY = 86400


def test_rebuild_is_idempotent_and_exposes_models(
    spark, dataset_of, output_dir, caplog
):
    data_dir = dataset_of(buy(2, 1), sell(2, 3, market="other"))
    first_summary = sorted(
        build.build_all_models_job(spark, data_dir, output_dir).collect()
    )
    caplog.clear()
    with caplog.at_level(logging.INFO, build.logger.name):
        assert (
            sorted(build.build_all_models_job(spark, data_dir, output_dir).collect())
            == first_summary
        )

    assert all(spark.table(row.model).count() == row.row_count for row in first_summary)
    assert only(spark.sql("SELECT realized_pnl_usd FROM trader_pnl"))[0] == 200
    previews = dict(message.split(": ", 1) for message in caplog.messages)
    assert json.loads(previews["token_prices"])["token_mint"] == "tok"
    assert "price_usd" in json.loads(previews["market_prices"])


def test_data_test_failures_are_recorded_without_rolling_back_build(
    spark, dataset_of, output_dir
):
    lines = make_csv_file_rows(
        "swaps.csv", [csv_line(buy(1, 1, block_timestamp="soon")), "junk"]
    )
    data_dir = dataset_of(lines=lines)
    for _ in range(2):
        summary_df = load.load_build_test_job(spark, data_dir, output_dir)
        assert {row.row_count for row in summary_df.collect()} == {1}
    results_df = Table(spark, f"{output_dir}/test_results").read()
    assert results_df.count() == 24
    assert values(results_df.where("NOT passed"), "model", "column_name") == [
        ("staged_trades", "block_timestamp"),
        ("token_state", "last_updated"),
    ]


def test_trade_store_appends_each_batch_once_and_fills_defaults(
    spark, dataset_of, output_dir
):
    insert_with_nulls = make_insert_row(
        1, buy(1, None, trader=None, block_timestamp=None), second=61.5
    )
    load.trade_store_append_job(
        spark, dataset_of(buy(1, 1), inserts=[insert_with_nulls]), output_dir
    )
    updated_dir = dataset_of(
        buy(1, 1), inserts=[insert_with_nulls, make_insert_row(2, buy(1, 1))]
    )
    stored_df = load.trade_store_append_job(spark, updated_dir, output_dir)
    assert values(stored_df, "trader", "amount_in", "block_timestamp") == [
        ("", 0, "2026-03-02 00:01:01.500000000"),
        *[("alice", 1, "2026-03-02 00:00:00.000000000")] * 2,
    ]


def test_refresh_processes_only_new_batches_without_rereading_history(
    spark, dataset_of, output_dir
):
    first_batch = make_insert_row(1, sell("4.999999999", 6))
    before_df = refresh.refresh_trader_pnl_job(
        spark, dataset_of(buy(5, 5), inserts=[first_batch]), output_dir
    )
    assert values(before_df, "net_tokens", "position_status") == [
        (Decimal("1E-9"), "OPEN")
    ]

    inserts_only_dir = dataset_of(
        inserts=[first_batch, make_insert_row(2, sell("0.000000001", 1))]
    )
    after_df = refresh.refresh_trader_pnl_job(spark, inserts_only_dir, output_dir)
    assert values(
        after_df, "trade_count", "realized_pnl_sol", "position_status", "last_batch_id"
    ) == [(3, 2, "CLOSED", 2)]


def test_lookups_and_consistency_checks_read_refreshed_tables(
    spark, dataset_of, output_dir
):
    request = {
        "request_id": 1,
        "requested_at": at(0),
        "endpoint": "market_price",
        "market": "new",
    }
    data_dir = dataset_of(
        buy(1, 1),
        inserts=[make_insert_row(1, buy(1, 1, market="new"))],
        requests=[request],
    )
    assert serve.market_price_lookup_job(spark, data_dir, output_dir).isEmpty()
    assert only(orphan_keys_job(spark, data_dir, output_dir)).orphan_key == "new"

    refresh.refresh_market_prices_job(spark, data_dir, output_dir)
    assert (
        only(serve.market_price_lookup_job(spark, data_dir, output_dir)).market == "new"
    )
    assert orphan_keys_job(spark, data_dir, output_dir).isEmpty()


def test_late_arriving_insert_updates_batch_id_but_not_price(spark, dataset_of):
    late_insert = make_insert_row(4, buy(1, 1, second=0, sol_usd_price=1))
    prices_df = refresh.refresh_market_prices_job(
        spark, dataset_of(buy(1, 1, second=9), inserts=[late_insert])
    )
    assert values(prices_df, "sol_usd_price", "last_updated", "last_batch_id") == [
        (100, at(9), 4)
    ]


def test_schema_sync_preserves_stored_values_and_is_idempotent(
    spark, dataset_of, output_dir
):
    history = [buy(5, 1, trader=name) for name in ("buys", "idle", "sells")]
    inserts = [
        make_insert_row(1, buy(2, 1, trader="buys")),
        make_insert_row(1, sell(2, 1, trader="sells")),
    ]
    data_dir = dataset_of(*history, inserts=inserts)
    for _ in range(2):
        totals_df = refresh.state_schema_sync_job(spark, data_dir, output_dir)
        assert values(totals_df, "trader", "trade_count", "tokens_bought") == [
            ("buys", 2, 2),
            ("idle", 1, None),
            ("sells", 2, 0),
        ]
    stored_dtypes = dict(Table(spark, f"{output_dir}/position_totals").read().dtypes)
    assert (
        stored_dtypes["trade_count"] == "bigint" and "first_trade" not in stored_dtypes
    )


def test_retention_preserves_all_time_totals_and_is_idempotent(spark, output_dir):
    old_trades = [buy(1, 1), buy(1, 1, trader="gone"), buy(1, 1, block_timestamp="")]
    recent_df = build_staged_trades(spark, buy(1, 1, second=33 * SECONDS_PER_DAY))
    retention.store_staged(
        build_staged_trades(spark, *old_trades).unionByName(recent_df), output_dir
    )
    build.build_models(create_df(spark, old_trades), ANCHORS, output_dir)
    for state in STATES:
        StateTable(spark, output_dir, state).add(
            state.contributions(recent_df), Batch("feed", 0)
        )
    as_of = at(0) + timedelta(days=40)

    report_df = retention.apply_retention(spark, output_dir, as_of)
    assert values(report_df, "model", "kept_rows", "removed_rows") == [
        ("market_state", 1, 0),
        ("staged_trades", 1, 3),
        ("token_state", 1, 0),
        ("trader_state", 1, 1),
    ]
    assert only(Table(spark, f"{output_dir}/trader_state").read()).trade_count == 3
    assert (
        values(retention.apply_retention(spark, output_dir, as_of), "removed_rows")
        == [(0,)] * 4
    )


def test_retention_rewrites_only_the_partition_containing_the_cutoff(
    spark, dataset_of, output_dir
):
    data_dir = dataset_of(
        *(buy(1, 1, second=half_days * SECONDS_PER_DAY // 2) for half_days in range(8))
    )
    staged_table = retention.staged_table(spark, output_dir)

    def run_retention(cutoff_days):
        as_of = at(0) + timedelta(days=7 + cutoff_days)
        report_df = retention.retention_sweep_job(spark, data_dir, output_dir, as_of)
        files = set(Path(output_dir, "staged_trades").rglob("*.parquet"))
        return only(report_df.where("model = 'staged_trades'"))[2:], files

    report, files = run_retention(1)
    assert (report, len(files)) == ((6, 2, at(SECONDS_PER_DAY)), 4)
    report, files_after = run_retention(2.25)
    (rewritten_file,) = files_after - files
    assert (report, rewritten_file.parent.name) == (
        (3, 3, at(2.5 * SECONDS_PER_DAY)),
        "trade_date=2026-03-04",
    )
    assert [path[-2:] for path in staged_table.obsolete_locations()] == [
        "02",
        "03",
        "04",
    ]
    assert run_retention(9)[0] == (0, 3, None)


def test_rebuild_refreshes_trader_stats(spark, dataset_of, output_dir):
    request = {"request_id": 1, "endpoint": "trader_stats", "trader": "alice"}
    build.trader_stats_job(spark, dataset_of(buy(1, 1)), output_dir)
    updated_dir = dataset_of(*[buy(1, 1)] * 7, requests=[request])
    build.build_all_models_job(spark, updated_dir, output_dir)
    assert only(serve.trader_stats_lookup_job(spark, updated_dir, output_dir)).buys == 7
    assert (
        '"buys":7'
        in only(serve.api_json_responses_job(spark, updated_dir, output_dir)).body
    )


def test_stale_pair_mart_is_not_served(spark, dataset_of, output_dir):
    request = {
        "request_id": 1,
        "endpoint": "pair_price",
        "mint": "tok",
        "mint_b": "sol",
    }
    deeper_pool_insert = make_insert_row(
        1, buy(1, 1, market="deeper", total_liquidity_a=9000)
    )
    data_dir = dataset_of(buy(1, 1), inserts=[deeper_pool_insert], requests=[request])
    build.build_all_models_job(spark, data_dir, output_dir)
    refresh.refresh_market_prices_job(spark, data_dir, output_dir)
    assert (
        only(serve.pair_price_lookup_job(spark, data_dir, output_dir)).market
        == "deeper"
    )


def test_repeated_export_exposes_no_duplicates_to_external_readers(
    spark, dataset_of, output_dir, caplog
):
    data_dir = dataset_of(buy(1, 1), buy(1, 1, market="other"))
    with caplog.at_level(logging.INFO, serve.logger.name):
        for _ in range(2):
            serve.price_marts_json_export_job(spark, data_dir, output_dir)
    export_paths = dict(message.split(": ", 1) for message in caplog.messages)
    assert values(spark.read.json(export_paths["market_prices"]), "market") == [
        ("other",),
        ("pool",),
    ]
    with pytest.raises(AnalysisException):
        spark.read.json(f"{output_dir}/{serve.PRICE_EXPORT}")

"""Test consistent batch ingestion into the store and models, with checks, history and rollback."""

from decimal import Decimal

import pytest

from swaptally.dataset import Dataset
from swaptally.models.states import MARKET_STATE
from swaptally.plans import serve
from swaptally.plans.price_history import token_price_history_job
from swaptally.plans.refresh import refresh_token_prices_job
from swaptally.plans.rollback import rollback_insert_batch_job, roll_back_batch
from swaptally.plans.warehouse import Warehouse
from swaptally.quality.model_tests import run_model_tests, served_model_tests_job
from swaptally.sources.tables import Table
from swaptally.streaming.live import live_store_and_models_job
from tests.builders import ANCHORS, SOL, at, buy, make_insert_row, only, sell, values


@pytest.fixture
def stopped_and_rerun(spark, output_dir, monkeypatch):
    """Return a runner that fails a job before it commits a given table version, then retries it."""
    original_commit = Table._commit

    def fail_and_retry(
        job, data_dir, table_name, version, before_retry=lambda: None, **options
    ):
        def commit_or_fail(table, manifest):
            if (
                table._folder.path.endswith(table_name)
                and table.version() + 1 == version
            ):
                raise OSError("machine lost")
            original_commit(table, manifest)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="machine lost"
        ):
            patch.setattr(Table, "_commit", commit_or_fail)
            job(spark, data_dir, output_dir, **options)
        before_retry()
        return job(spark, data_dir, output_dir, **options)

    return fail_and_retry


def make_buy_with_liquidity(liquidity, cost, **columns):
    return buy(1, cost, total_liquidity_a=liquidity, total_liquidity_b=0, **columns)


@pytest.mark.parametrize("rebuilt", [False, True])
def test_batch_retried_after_store_commit_is_applied_exactly_once(
    spark, dataset_of, output_dir, stopped_and_rerun, rebuilt
):
    def maybe_rebuild():
        if rebuilt:
            Warehouse(spark, f"{output_dir}/replayed_live", ANCHORS).rebuild()

    inserts = [
        make_insert_row(1, buy(1, 2**power, signature=f"s{power}"))
        for power in range(1, 9)
    ]
    data_dir = dataset_of(
        buy(1, 1), inserts=[*inserts, make_insert_row(2, buy(1, None))]
    )
    totals_df = stopped_and_rerun(
        live_store_and_models_job, data_dir, "trader_state", 2, maybe_rebuild
    )
    actual = {
        row.model: (row.row_count, row.control_total) for row in totals_df.collect()
    }
    assert (actual["trade_store"], actual["staged_trades"]) == ((10, 511), (9, 511))
    assert (actual["trader_state"], actual["trader_pnl"]) == ((1, 9), (1, -511))


def test_rollback_fully_reverts_batch(spark, dataset_of, output_dir, stopped_and_rerun):
    history = [
        make_buy_with_liquidity(10, 1),
        make_buy_with_liquidity(10, 1, trader="bob"),
        buy(1, 1, "calm", market="calm"),
    ]
    bad_trades = [
        make_buy_with_liquidity(99, 5, second=9, sol_usd_price=7),
        buy(1, 1, "new", market="new"),
        make_buy_with_liquidity(10, 1),
    ]
    inserts = [
        make_insert_row(1, make_buy_with_liquidity(10, 1)),
        *(make_insert_row(2, trade) for trade in bad_trades),
    ]
    data_dir = dataset_of(*history, inserts=inserts)

    assert rollback_insert_batch_job(
        spark, dataset_of(*history), output_dir, batch_id=2
    ).isEmpty()
    report_df = stopped_and_rerun(
        rollback_insert_batch_job, data_dir, "token_state", 4, batch_id=2
    )
    expected = [
        ("market_prices", "new", "", 1, 200, None, None, True),
        ("market_prices", "pool", "", 2, 14, 200, at(0), False),
        ("token_prices", "new", "", 1, 100, None, None, True),
        ("token_prices", "tok", "", 2, 35, 100, at(0), False),
        ("trader_pnl", "new", "alice", 1, -100, None, None, True),
        ("trader_pnl", "tok", "alice", 2, -56, -200, at(0), False),
        ("trader_pnl", "tok", "bob", 0, -7, -100, at(0), False),
    ]
    assert values(report_df, *report_df.columns) == expected
    rerun_df = rollback_insert_batch_job(spark, data_dir, output_dir, batch_id=2)
    assert values(rerun_df, *rerun_df.columns) == expected

    warehouse = Warehouse(spark, output_dir, ANCHORS)
    assert warehouse.store.read().count() == 4
    for state, table in warehouse.tables.items():
        assert sorted(table.read().collect()) == sorted(
            state.build(warehouse.staged()).collect()
        )


def test_rollback_rejects_states_with_batches_missing_from_store(
    spark, dataset_of, output_dir
):
    data_dir = dataset_of(buy(1, 1), inserts=[make_insert_row(1, buy(1, 1))])
    refresh_token_prices_job(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="token_state do not hold the same batches"):
        roll_back_batch(Warehouse.of(Dataset(spark, data_dir), output_dir), 1)


def test_price_history_adds_version_when_batch_changes_price(
    dataset_of, stopped_and_rerun
):
    batches = {
        1: [make_buy_with_liquidity(5, 9, second=50)],
        4: [
            make_buy_with_liquidity(20, 2),
            make_buy_with_liquidity(30, 3),
            make_buy_with_liquidity(1, 7, token=""),
        ],
        6: [make_buy_with_liquidity(40, 4, second=-99)],
    }
    inserts = [
        make_insert_row(batch_id, trade)
        for batch_id, trades in batches.items()
        for trade in trades
    ]
    data_dir = dataset_of(make_buy_with_liquidity(10, 1), inserts=inserts)
    history_df = stopped_and_rerun(
        token_price_history_job, data_dir, "price_versions", 3
    )
    assert values(history_df, *history_df.columns[:5], "price_sol") == [
        ("", 1, 4, None, True, 7),
        ("tok", 1, None, 4, False, 1),
        ("tok", 2, 4, 6, False, 3),
        ("tok", 3, 6, None, True, 4),
    ]


def test_current_price_versions_match_refreshed_mart(spark, sample_dir):
    current_df = token_price_history_job(spark, sample_dir).where("is_current")
    columns = ["token_mint", *current_df.columns[5:]]
    refreshed_df = refresh_token_prices_job(spark, sample_dir)
    assert values(current_df, *columns) == values(refreshed_df, *columns)


def test_model_tests_report_failure_count_change_per_batch(
    dataset_of, stopped_and_rerun
):
    no_timestamp_trade = buy(1, 1, block_timestamp="")
    inserts = [
        make_insert_row(1, no_timestamp_trade),
        make_insert_row(2, buy(1, 0)),
        make_insert_row(3, buy(1, 1, trader=None)),
    ]
    data_dir = dataset_of(no_timestamp_trade, inserts=inserts)
    results_df = stopped_and_rerun(served_model_tests_job, data_dir, "test_log", 2)
    assert results_df.count() == 72
    failed_or_changed_df = results_df.where("NOT passed OR failures_change != 0")
    assert values(
        failed_or_changed_df, "batch_id", "model", "failures", "failures_change"
    ) == [
        (1, "staged_trades", 2, 1),
        (1, "token_state", 1, 0),
        (2, "staged_trades", 2, 0),
        (2, "token_state", 1, 0),
        (3, "staged_trades", 2, 0),
        (3, "token_state", 0, -1),
    ]


def test_duplicate_state_rows_fail_uniqueness_checks(spark, dataset_of, output_dir):
    warehouse = Warehouse.of(Dataset(spark, dataset_of(buy(1, 1))), output_dir)
    warehouse.rebuild()
    warehouse.tables[MARKET_STATE].table.rewrite(lambda df: df.union(df))
    failed_df = run_model_tests(warehouse.models()).where("NOT passed")
    assert values(failed_df, "model", "check_name") == [
        ("market_prices", "unique"),
        ("market_state", "unique"),
    ]


def test_each_endpoint_reads_its_own_published_mart(spark, dataset_of, output_dir):
    data_dir = dataset_of(buy(4, 2), inserts=[make_insert_row(1, sell(1, 3, second=1))])
    for _ in range(2):
        published_df = serve.publish_endpoint_marts_job(spark, data_dir, output_dir)
        assert values(
            published_df, "endpoint", "key_1", "key_2", "priceSol", "sells"
        ) == [
            ("market_price", "pool", "", Decimal("0.5"), None),
            ("pair_price", SOL, "tok", Decimal("0.5"), None),
            ("token_price", "tok", "", 3, None),
            ("trader_pnl", "alice", "tok", None, None),
            ("trader_stats", "alice", "", None, 1),
        ]
    endpoints = serve.published_endpoints(spark, output_dir, ANCHORS)
    pair_df = endpoints.pair_price("tok", SOL)
    assert (
        only(pair_df)
        == only(endpoints.pair_price(SOL, "tok"))
        == only(endpoints.market_price("pool"))
    )
    assert all("/pair_price/" in file for file in pair_df.inputFiles())
    assert tuple(only(endpoints.trader_pnl("alice", "tok"))) == (1, 100)

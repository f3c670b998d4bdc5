from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swaptally.analytics.prices import oriented_market_prices
from swaptally.dataset import Dataset
from swaptally.models import marts
from swaptally.models.states import STATES, TRADER_STATE
from swaptally.operators.joins import union_all
from swaptally.plans.rollup import TOKEN_DAYS
from swaptally.streaming.windows import MINUTE_CANDLES, TRADER_SESSIONS
from tests.builders import (
    SOL,
    USDC,
    at,
    buy,
    build_models,
    only,
    sell,
    build_staged_trades,
    swap,
    values,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("trade", "price_sol", "price_usd"),
    [
        (sell(1, 1), "0.5", 50),
        (buy(1, 1), 2, 200),
        (buy(1, 1, anchor=USDC), 0, "0.5"),
        (sell(1, 1, anchor=USDC), 0, 2),
        (swap(USDC, 1, SOL, 1), "0.5", 50),
    ],
)
def test_latest_trade_direction_determines_spot_price(
    spark, trade, price_sol, price_usd
):
    row = only(build_models(spark, trade).market_prices)
    assert (row.price_sol, row.price_usd) == (Decimal(price_sol), Decimal(price_usd))
    assert (row.market_cap_sol, row.market_cap_usd) == (
        3000 * row.price_sol,
        3000 * row.price_usd,
    )


@pytest.mark.parametrize("trade", [buy(10, 6), sell(10, 4)])
def test_oriented_price_is_independent_of_trade_direction(spark, trade):
    assert only(
        oriented_market_prices(build_staged_trades(spark, trade))
    ).oriented_price == Decimal("0.5")


def test_latest_trade_is_ranked_by_nanosecond_timestamp_before_slot_with_nulls_last(
    spark,
):
    models = build_models(
        spark,
        buy(
            1,
            1,
            slot=1,
            sol_usd_price=7,
            block_timestamp="2026-03-02 00:00:00.000000002",
        ),
        sell(
            1,
            1,
            slot=2,
            sol_usd_price=8,
            block_timestamp="2026-03-02 00:00:00.000000001",
        ),
        sell(1, 1, slot=3, sol_usd_price=9, block_timestamp=""),
    )
    assert values(models.market_prices, "source_mint", "sol_usd_price") == [(SOL, 7)]


def test_token_price_uses_peak_liquidity_price_and_latest_timestamp(spark):
    models = build_models(spark, buy(1, 5), buy(1, 9, second=60, total_liquidity_a=1))
    assert values(models.token_prices, "price_sol", "last_updated") == [(5, at(60))]


@pytest.mark.parametrize(
    ("trades", "expected"),
    [
        (
            [buy(2, 6)],
            {"realized_pnl_sol": -6, "realized_pnl_usd": -600, "avg_sell_price": None},
        ),
        (
            [sell(2, 6)],
            {"realized_pnl_sol": 6, "position_status": "OPEN", "return_percentage": 0},
        ),
        ([buy(2, 6), sell(2, 7)], {"realized_pnl_sol": 1, "position_status": "CLOSED"}),
        ([buy("2.000000001", 6), sell(2, 7)], {"position_status": "OPEN"}),
        ([buy(1, 1), buy(100, 300)], {"avg_buy_price": 2}),
        (
            [buy(1, 3), sell(1, 1, second=1)],
            {"return_percentage": Decimal("-66.6666666")},
        ),
        (
            [buy(2_000_000_000, 1), buy(1, "0.000000001", second=1)],
            {"avg_buy_price": 0, "return_percentage": 0},
        ),
        (
            [buy(1, "0.000000001"), sell("0.000000001", 99_999_999_999, second=1)],
            {"return_percentage": None},
        ),
        ([buy(1, 1)] * 2, {"trade_count": 2, "total_volume_usd": 200}),
        ([swap(USDC, 5, SOL, 1)], {"total_volume_usd": 5, "position_status": "CLOSED"}),
    ],
)
def test_profit_and_loss(spark, trades, expected):
    row = only(build_models(spark, *trades).trader_pnl)
    assert {name: row[name] for name in expected} == expected


def test_empty_mint_has_token_price_but_no_position(spark):
    models = build_models(spark, buy(1, 1, token=""))
    assert (models.token_prices.count(), models.trader_pnl.count()) == (1, 0)


def test_position_without_price_has_null_usd_pnl(spark):
    priced = build_models(spark, buy(1, 1, token="other"))
    unpriced = build_models(spark, buy(1, 4))
    row = only(marts.trader_pnl(unpriced.trader_state, priced.token_state))
    assert (row.realized_pnl_sol, row.realized_pnl_usd, row.return_percentage) == (
        -4,
        None,
        0,
    )


@pytest.mark.parametrize(
    "state",
    [*STATES, TOKEN_DAYS, MINUTE_CANDLES, TRADER_SESSIONS],
    ids=lambda state: state.name,
)
def test_merged_partial_states_match_full_build(spark, awkward_dir, state):
    staged_df = Dataset(spark, awkward_dir).staged
    first_df, second_df, third_df = (
        state.build(staged_df.where(F.col("slot") == slot)) for slot in range(3)
    )
    merged_df = state.merge(
        union_all([third_df, state.merge(union_all([second_df, first_df]))])
    )
    assert merged_df.dtypes == state.build(staged_df).dtypes
    assert_same_rows(merged_df.collect(), state.build(staged_df).collect())


def test_merge_keeps_overflowed_total_null_and_skips_null_volume(spark):
    large_trade = buy(
        1, 60_000_000_000, sol_usd_price=1_000_000_000, trader="overflows"
    )
    null_volume_trade = buy(
        1, 60_000_000_000, sol_usd_price=9_000_000_000, trader="skipped"
    )
    earlier = build_models(
        spark,
        large_trade,
        large_trade,
        null_volume_trade,
        {**null_volume_trade, "trader": "unknown"},
    )
    later = build_models(
        spark, buy(1, 1, trader="overflows"), buy(1, 1, trader="skipped")
    )
    merged_df = TRADER_STATE.merge(earlier.trader_state.unionByName(later.trader_state))
    assert values(marts.trader_positions(merged_df), "trader", "total_volume_usd") == [
        ("overflows", None),
        ("skipped", 100),
        ("unknown", None),
    ]

"""Analytics tests: brute-force checks for reports with no SQL reference, plus boundary cases."""

import math
from decimal import Decimal

import pytest

from swaptally.analytics import (
    activity,
    candles,
    cost_basis,
    networks,
    prices,
    sandwiches,
    sketches,
    surveillance,
)
from swaptally.jobs import render_sql
from tests import brute_force
from tests.builders import (
    SOL,
    USDC,
    at,
    buy,
    create_df,
    only,
    sell,
    build_staged_trades,
    swap,
    values,
)
from tests.comparison import assert_same_rows, fetch_sql_records

HOUR, DAY = 3600, 86400


@pytest.mark.parametrize(
    ("job", "replay"),
    [
        (cost_basis.fifo_realized_pnl_job, brute_force.first_in_first_out),
        (cost_basis.average_cost_pnl_job, brute_force.average_cost),
    ],
)
def test_cost_basis_matches_per_position_replay(spark, data_dir, job, replay):
    rows = job(spark, data_dir).collect()
    histories = brute_force.load_position_histories(data_dir)
    expected = [
        (*position, *replay(history)) for position, history in histories.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row.realized_pnl_usd == row.proceeds_usd - row.cost_usd for row in rows)


def test_oversold_amount_is_not_matched_to_later_buys(spark, as_on_a_cluster):
    trade_specs = [
        (buy, 10, 10),
        (sell, 15, 30),
        (buy, 10, 30),
        (buy, 10, 50),
        (sell, 5, 25),
    ]
    staged_df = build_staged_trades(
        spark,
        *(
            side(*amounts, anchor=USDC, second=n)
            for n, (side, *amounts) in enumerate(trade_specs)
        ),
    )
    assert only(cost_basis.fifo_realized_pnl(staged_df))[2:] == pytest.approx(
        (15, 5, 15, 45, 25, 65, 20)
    )
    assert only(cost_basis.average_cost_pnl(staged_df))[2:] == pytest.approx(
        (15, 4, 45, 30, 15)
    )


def test_rotation_rank_matches_linear_system_solution(spark, data_dir):
    ranked_df = networks.token_rotation_rank_job(spark, data_dir)
    assert_same_rows(ranked_df.collect(), brute_force.compute_rotation_rank(data_dir))


def test_routed_prices_match_breadth_first_search(spark, data_dir):
    routed_df = prices.routed_token_prices_job(spark, data_dir)
    assert_same_rows(routed_df.collect(), brute_force.compute_routed_prices(data_dir))


def test_distinct_trader_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = fetch_sql_records(
        data_dir,
        f"""SELECT other_mint, period, date_trunc(period, block_timestamp)::DATE AS start,
            count(*) AS trades, count(DISTINCT trader) AS traders
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM ({render_sql("staged_trades")}))
        WHERE block_timestamp IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(sketches.approx_token_traders_job(spark, data_dir).collect())
    for estimate, record in zip(estimates, exact_counts, strict=True):
        assert estimate[:4] == tuple(record.values())[:4]
        assert estimate.traders == pytest.approx(record["traders"], rel=0.05)


def test_daily_sketches_merge_into_high_cardinality_monthly_estimate(spark):
    staged_df = spark.range(300_000).selectExpr(
        "'tok' AS other_mint",
        "string(id % 100000) AS trader",
        "TIMESTAMP_NTZ '2026-03-02' + make_dt_interval(int(id % 7)) AS block_timestamp",
    )
    estimates_df = sketches.approx_token_traders(
        sketches.daily_trader_sketches(staged_df)
    )
    assert only(estimates_df.where("period = 'month'")).traders == pytest.approx(
        100_000, rel=0.05
    )


def test_quantile_estimates_are_within_rank_error_bound(spark, large_dir):
    groups = fetch_sql_records(
        large_dir,
        f"""SELECT dex, trade_direction, list(volume_usd::DOUBLE ORDER BY volume_usd) AS sizes
        FROM ({render_sql("staged_trades")}) WHERE trade_direction IS NOT NULL AND volume_usd > 0
        GROUP BY ALL ORDER BY dex, trade_direction""",
    )
    estimates = sorted(
        sketches.approx_trade_size_quantiles_job(spark, large_dir).collect()
    )
    for estimate, group in zip(estimates, groups, strict=True):
        sizes, n = group["sizes"], len(group["sizes"])
        assert estimate[:3] == (group["dex"], group["trade_direction"], n)
        for name, quantile in sketches.QUANTILES.items():
            low = sizes[max(math.floor((quantile - 0.002) * n), 1) - 1]
            high = sizes[min(math.ceil((quantile + 0.002) * n) + 1, n) - 1]
            assert low * (1 - 1e-9) <= estimate[name] <= high * (1 + 1e-9)


def test_candles_forward_fill_up_to_one_day_and_only_between_trades(spark):
    candles_df = candles.hourly_candles(
        build_staged_trades(spark, buy(1, 5), buy(1, 7, second=30 * HOUR))
    )
    assert values(candles_df, "hour_start", "open_price", "trades") == [
        (at(0), 5, 1),
        *((at(hour * HOUR), 5, 0) for hour in range(1, 25)),
        (at(30 * HOUR), 7, 1),
    ]


def test_trailing_window_excludes_lower_bound(spark):
    trades = [
        buy(1, 10**n, anchor=USDC, second=s)
        for n, s in enumerate([100, 101, DAY - 200, DAY + 100])
    ]
    latest_row = max(
        activity.token_trailing_volume(build_staged_trades(spark, *trades)).collect()
    )
    assert latest_row[2:6] == (1000, 1100, 1110, 3)


@pytest.mark.parametrize(("delay", "drops"), [(0, 0), (1, 1), (DAY, 1), (DAY + 1, 0)])
def test_liquidity_peak_lookback_is_exactly_one_day(spark, delay, drops):
    low_liquidity = {"total_liquidity_a": 200, "total_liquidity_b": 400}
    staged_df = build_staged_trades(
        spark, buy(1, 1, second=500), sell(1, 1, second=500 + delay, **low_liquidity)
    )
    assert surveillance.liquidity_drops(staged_df).count() == drops


def test_sandwich_counts_distinct_victims_and_excludes_attacker(spark):
    trade_specs = [
        (buy, "attacker", 10),
        (buy, "victim", 1),
        (buy, "attacker", 50),
        (buy, "victim", 2),
        (sell, "attacker", 13),
        (buy, "too late", 4),
    ]
    trades = [
        side(1, usd, anchor=USDC, trader=trader, transaction_index=index)
        for index, (side, trader, usd) in enumerate(trade_specs)
    ]
    sandwiches_df = sandwiches.sandwich_trades(
        build_staged_trades(spark, *trades, trades[1])
    )
    assert only(sandwiches_df)[2:] == ("attacker", 0, 4, 1, 3, 3)


@pytest.mark.parametrize(("sold", "share"), [(99, 1.0), ("98.999999999", 0.0)])
def test_wash_trade_tolerance_is_one_percent_inclusive(spark, sold, share):
    daily_df = surveillance.wash_trading(
        build_staged_trades(spark, buy(100, 1), sell(sold, 1, second=59))
    )
    assert only(daily_df).wash_share == share


def test_arbitrage_cycle_reports_gain(spark):
    legs = [swap(SOL, 1, "a", 5), swap("a", 5, "b", 9), swap("b", 9, SOL, "1.1")]
    trades = [{**leg, "instruction_index": index} for index, leg in enumerate(legs)]
    route = only(networks.swap_routes(create_df(spark, trades[::-1] * 2)))
    assert (route.mints, route.kind, route.gain) == (
        [SOL, "a", "b", SOL],
        "cycle",
        Decimal("0.1"),
    )

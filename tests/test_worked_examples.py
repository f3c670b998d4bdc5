"""End-to-end job tests for ties and boundary cases, with small inputs and hand-computed results.

Unless overridden on a trade, 1 SOL is worth 100 USD, the reserves are 1,000 and 2,000, and the
spot prices are 0.5 and 2. Second 0 is the start of a Monday.
"""

from decimal import Decimal

import pytest

from swaptally.jobs import all_jobs
from tests.builders import SOL, USDC, USDT, at, buy, make_insert_row, sell, swap
from tests.comparison import assert_same_rows

MINUTE, HOUR, DAY = 60, 3600, 86400


@pytest.fixture
def check(spark, dataset_of):
    """Run a job on the given tables and compare all or selected columns with the expected rows."""

    def assert_job_output(job_name, trades, expected, columns="*", **tables):
        result = all_jobs()[job_name](spark, dataset_of(*trades, **tables))
        assert_same_rows(result.select(columns.split()).collect(), expected)

    return assert_job_output


def day(offset):
    return at(offset * DAY).date()


def make_usdc_trade(trade_builder, tokens, usd, token="tok", **overrides):
    return trade_builder(tokens, usd, token, USDC, **overrides)


def make_requests(endpoint, *keys):
    return [
        {"request_id": n, "endpoint": endpoint, **key} for n, key in enumerate(keys)
    ]


def test_pair_prices(check):
    trades = [
        buy(1, 1, market="drained", total_liquidity_a=9000),
        buy(1, 1, market="drained", total_liquidity_a=1, second=1),
        buy(1, 1, market="y"),
        sell(1, 1, market="x"),
        buy(1, 1, "", market="z"),
    ]
    expected = [
        (SOL, "tok", 3, "x", "tok", 3000, Decimal("0.5"), 50, 1500, 150_000.0),
        ("", SOL, 1, "z", "", 3000, 2, 200, 6000, 600_000.0),
    ]
    check("pair_prices", trades, expected)


def test_market_directory(check):
    trades = [
        buy(1, 1, source_vault="s2", destination_vault="", dex='"b"'),
        sell(1, 0, source_vault="t", destination_vault="s1", dex="a"),
        *[buy(1, 1, "zed", source_vault="s9", dex='""')] * 2,
        swap(SOL, 1, SOL, 1, dex=""),
        sell(1, 1, market="twin", source_vault=""),
        buy(1, 1, "", market="blank", dex=""),
        swap("y", 1, "x", 1, market="far"),
        buy(1, 1, market=""),
    ]
    expected = [
        ("pool", SOL, "tok", "s1", "t", "a", True, 5, 2, 2),
        ("twin", SOL, "tok", "vault-out", None, "dex", True, 1, 0, 2),
        ("blank", None, None, None, None, None, False, 1, 0, None),
        ("far", "x", "y", "vault-out", "vault-in", "dex", False, 1, 0, 1),
    ]
    check("market_directory", trades, expected)


def test_refresh_token_prices(check):
    inserts = [
        make_insert_row(1, buy(1, 4, total_liquidity_a=1001, second=-5)),
        make_insert_row(2, buy(1, 9, total_liquidity_a=1, second=7)),
        make_insert_row(1, buy(1, 6, "new")),
    ]
    expected = [
        ("tok", 4, 3001, at(7), 2),
        ("calm", 3, 3000, at(0), None),
        ("new", 6, 3000, at(0), 1),
    ]
    columns = "token_mint price_sol max_liquidity last_updated last_batch_id"
    history = [buy(1, 2), buy(1, 3, "calm")]
    check("refresh_token_prices", history, expected, columns, inserts=inserts)


def test_refresh_trader_stats(check):
    inserts = [
        make_insert_row(1, make_usdc_trade(sell, 1, 5)),
        make_insert_row(2, swap(SOL, 1, USDT, 100)),
        make_insert_row(2, buy(1, 1, trader=None, sol_usd_price=None)),
    ]
    expected = [("alice", 1, 1, 8, 305), ("", 1, 0, 1, 0)]
    check("refresh_trader_stats", [buy(1, 2)], expected, inserts=inserts)


def test_pnl_without_backfill(check):
    trades = [buy(10, 5, total_liquidity_a=5000), buy(1, 1, trader="bob")]
    columns = "trader net_tokens avg_buy_price current_price realized_pnl_usd return_percentage"
    expected = [("alice", -4, None, Decimal("0.5"), 300, 0)]
    late_inserts = [make_insert_row(1, sell(4, 3, second=-DAY))]
    check("pnl_without_backfill", trades, expected, columns, inserts=late_inserts)


def test_weekly_state_merge(check):
    last_second = 7 * DAY - 1
    trades = [
        buy(1, 1, market="z"),
        buy(1, 1),
        buy(1, 5, market="a", second=last_second),
        sell(1, 2, second=7 * DAY),
        buy(1, 9, block_timestamp=""),
    ]
    expected = [
        (
            "tok",
            day(0),
            2,
            3,
            700,
            Decimal("2.333333333"),
            at(0),
            at(last_second),
            3000,
            "a",
        ),
        ("tok", day(7), 1, 1, 200, None, at(7 * DAY), at(7 * DAY), 3000, "pool"),
    ]
    check("weekly_state_merge", trades, expected)


def test_token_price_lookup(check):
    mints = ["tok", "TOK", None, USDC, "tok"]
    requests = make_requests("token_price", *({"mint": mint} for mint in mints))
    price_fields = ("tok", "pool", Decimal("0.333333333"), Decimal("33.3333333"))
    expected = [(0, *price_fields), (3, USDC, "pool", 0, 0), (4, *price_fields)]
    trades = [buy(3, 1), swap(SOL, 1, USDC, 100)]
    columns = "request_id mint market priceSol priceUsd"
    check("token_price_lookup", trades, expected, columns, requests=requests)


def test_trader_stats_lookup(check):
    trades = [
        buy(1, 2),
        buy(1, 2),
        make_usdc_trade(sell, 1, 7),
        swap(SOL, 1, USDC, 99),
        buy(0, 5),
    ]
    requests = make_requests(
        "trader_stats", *({"trader": name} for name in ("alice", "alice ", None))
    )
    expected = [(0, 2, 1, 12, 507), (1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    check("trader_stats_lookup", trades, expected, requests=requests)


def test_trader_pnl_lookup(check):
    max_liquidity_trade = buy(2, 5, total_liquidity_a=1001, sol_usd_price=10)
    trades = [max_liquidity_trade, sell(1, 3), buy(1, 1, "x", trader="")]
    keys = [("alice", "tok"), ("alice", "x"), ("", "x"), (None, "x")]
    requests = make_requests(
        "trader_pnl", *({"trader": trader, "mint": mint} for trader, mint in keys)
    )
    check("trader_pnl_lookup", trades, [(0, -2, -20), (2, -1, -100)], requests=requests)


def test_stream_token_prices(check):
    trades = [
        buy(1, 9, signature="a", total_liquidity_a=1, second=50),
        buy(1, 2, signature="b", market="tied earlier"),
        buy(1, 3, signature="c", market="later", slot=2),
        buy(1, 4, signature="d", block_timestamp=""),
    ]
    columns = "best_market price_usd max_liquidity last_updated"
    check("stream_token_prices", trades, [("later", 300, 3000, at(50))], columns)


def test_stream_token_volume_windows(check):
    trades = [
        buy(1, 1, signature="a"),
        sell(1, 3, second=HOUR - 1),
        buy(1, 2, second=HOUR),
    ]
    expected = [
        *(("tok", at(quarter * 900), 1, 0, 100, 0, 100) for quarter in (-3, -2, -1)),
        ("tok", at(0), 1, 1, 100, 300, 300),
        *(("tok", at(quarter * 900), 1, 1, 200, 300, 300) for quarter in (1, 2, 3)),
        ("tok", at(HOUR), 1, 0, 200, 0, 200),
    ]
    check("stream_token_volume_windows", trades, expected)


def test_insert_violations(check):
    inserts = [
        make_insert_row(1, swap("x", 1, "", 1, dex=None)),
        make_insert_row(1, swap("x", 1, None, 1, dex=None)),
        *[make_insert_row(1, buy(1, 1, signature=None))] * 2,
        make_insert_row(2, buy(1, 1)),
    ]
    expected = [
        (1, "not_null", "dex", "", 2),
        (1, "not_null", "destination_mint", "", 1),
        (1, "not_null", "signature", "", 2),
        (1, "unique", "swap", "sig:0", 2),
        (1, "accepted_values", "pair", "x:", 1),
    ]
    check("insert_violations", [], expected, inserts=inserts)


def test_staging_loss_report(check):
    trades = [
        swap("x", 0, "y", 1, block_timestamp=""),
        swap("x", 1, "y", 1, dex='"""dex"""'),
        swap(SOL, 1, USDC, 1, block_timestamp="2026-03-02"),
        buy(1, 1),
        sell(1, 1, dex="DEX"),
    ]
    expected = [("dex", 4, 1, 1, 1, 1, 0, 1), ("DEX", 1, 0, 0, 0, 0, 1, 0)]
    check("staging_loss_report", trades, expected)


def test_repeated_swaps(check):
    trades = [
        buy(1, 1, signature=sig) for sig in ("copy", "copy", "late", "other", "", "")
    ]
    inserts = [
        make_insert_row(1, buy(1, 1, signature="late", second=5)),
        make_insert_row(1, buy(1, 2, signature="other", second=5)),
        make_insert_row(1, buy(1, 1, signature="copy", instruction_index=1)),
    ]
    expected = [
        ("copy", 0, 2, 0, 1, False),
        ("late", 0, 2, 1, 2, True),
        ("other", 0, 2, 1, 2, False),
    ]
    check("repeated_swaps", trades, expected, inserts=inserts)


def test_late_arrival_report(check):
    inserts = [
        make_insert_row(1, buy(1, 1, second=99), second=3700.9),
        make_insert_row(1, buy(1, 1, second=100), second=3700),
        make_insert_row(1, buy(1, 1, block_timestamp=None), second=500),
        make_insert_row(1, buy(1, 1, market="new", second=7), second=5),
        make_insert_row(2, buy(1, 1, second=499), second=600),
    ]
    expected = [(1, 4, 1, 3601, 0, 1), (2, 1, 0, 101, 101, 1)]
    check("late_arrival_report", [buy(1, 1, second=100)], expected, inserts=inserts)


def test_spot_price_audit(check):
    trades = [
        buy(4, 1, spot_price_b_in_a="2.02"),
        buy(1, 4),
        buy(2, 1, spot_price_b_in_a="2.020000001"),
        buy(5, 1, spot_price_b_in_a=0),
        buy(1, "4.000000001", market="off"),
    ]
    check(
        "spot_price_audit",
        trades,
        [("pool", 4, 1, 1, 1, False), ("off", 1, 0, 0, 1, True)],
    )


def test_sol_rate_check(check):
    trades = [
        swap(SOL, 3, USDC, 300, sol_usd_price=102),
        swap(USDT, 100, SOL, 1, sol_usd_price=98, second=HOUR - 1),
        swap(SOL, 1, USDC, 100, sol_usd_price="101.1", second=HOUR),
        swap(SOL, 1, USDC, 90, sol_usd_price=0, second=2 * HOUR),
        swap(USDC, 1, USDT, 1),
    ]
    expected = [
        (at(0), 2, 100.0, 101.0, 0, False),
        (at(HOUR), 1, 100.0, 101.1, 0, True),
        (at(2 * HOUR), 1, 90.0, None, 1, True),
    ]
    check("sol_rate_check", trades, expected)


def test_token_daily_stats(check):
    trades = [
        buy(10, 1),
        make_usdc_trade(sell, 30, 60, trader="", market="other", second=DAY - 1),
        make_usdc_trade(buy, 1, 6, second=DAY),
        make_usdc_trade(buy, 1, 9, second=3 * DAY),
        buy(1, 1, sol_usd_price=0, second=2 * DAY),
    ]
    expected = [
        ("tok", day(0), 1, 1, 2, 2, 160, 40, 4.0, None),
        ("tok", day(1), 1, 0, 1, 1, 6, 6, 6.0, 1.5),
        ("tok", day(3), 1, 0, 1, 1, 9, 9, 9.0, None),
    ]
    check("token_daily_stats", trades, expected)


def test_token_trailing_volume_after_decimal_overflow(check):
    large_trades = [
        buy(1, 6 * 10**10, sol_usd_price=10**9, second=second)
        for second in (0, 10 * MINUTE)
    ]
    expected = [
        (at(0), 6 * 10**19, 6 * 10**19, 6 * 10**19),
        (at(10 * MINUTE), 6 * 10**19, None, None),
        (at(36 * HOUR), *[Decimal("5.25")] * 3),
    ]
    trades = [*large_trades, make_usdc_trade(buy, 1, "5.25", second=36 * HOUR)]
    columns = "block_timestamp volume_5m volume_1h volume_24h"
    check("token_trailing_volume", trades, expected, columns)


def test_sandwich_trades_after_decimal_overflow(check):
    large_trade = buy(1, 6 * 10**10, sol_usd_price=10**9, trader="whale")
    block = [
        large_trade,
        large_trade,
        buy(1, 1),
        make_usdc_trade(buy, 1, "3.5", trader="victim"),
        sell(1, 2),
    ]
    trades = [trade | {"transaction_index": index} for index, trade in enumerate(block)]
    check(
        "sandwich_trades", trades, [("pool", 1, "alice", 2, 4, 1, Decimal("3.5"), 100)]
    )


def test_dex_volume_rollup(check):
    trades = [
        buy(1, 1),
        make_usdc_trade(sell, 1, 300, market="other"),
        buy(1, 4, dex="", trader="bob"),
    ]
    expected = [
        ("anchor", day(0), "dex", "WSOL", 1, 1, 1, 100, 0.25),
        ("anchor", day(0), "dex", "USDC", 1, 1, 1, 300, 0.75),
        ("anchor", day(0), "", "WSOL", 1, 1, 1, 400, 1.0),
        ("dex", day(0), "dex", None, 2, 1, 2, 400, 0.5),
        ("dex", day(0), "", None, 1, 1, 1, 400, 0.5),
        ("day", day(0), None, None, 3, 2, 2, 800, 1.0),
        ("all", None, None, None, 3, 2, 2, 800, None),
    ]
    check("dex_volume_rollup", [*trades, buy(1, 1, block_timestamp="")], expected)


def test_trending_tokens(check):
    first_hour = [buy(1, 1, f"t{i:02}") for i in range(11)]
    second_hour = [buy(1, 1, "t00", second=HOUR), buy(1, 3, "t10", second=HOUR)]
    expected = [
        *((at(0), i + 1, f"t{i:02}", 100, 0, 100, 1) for i in range(10)),
        (at(HOUR), 1, "t10", 300, 100, 200, 1),
        (at(3 * HOUR), 1, "t10", 100, 0, 100, 1),
    ]
    trade_after_gap = buy(1, 1, "t10", second=3 * HOUR)
    check("trending_tokens", [*first_hour, *second_hour, trade_after_gap], expected)


def test_trader_cohort_retention(check):
    trades = [
        sell(1, 3, second=14 * DAY),
        buy(1, 1, second=7 * DAY - 1),
        swap(SOL, 1, USDC, 1, trader="bob"),
        buy(1, 5, trader="cy", second=7 * DAY),
        buy(1, 1, trader=""),
    ]
    expected = [
        (day(0), 0, 2, 2, 1.0, 200),
        (day(0), 2, 2, 1, 0.5, 300),
        (day(7), 0, 1, 1, 1.0, 500),
    ]
    check("trader_cohort_retention", trades, expected)


def test_position_round_trips(check):
    trades = [sell(5, 3), buy(5, 1), sell(7, 2, second=10), buy(9, 1, second=20)]
    expected = [(1, at(0), at(0), 2, 5, 200), (2, at(10), None, 2, 7, 100)]
    columns = "trip_no opened_at closed_at trades peak_tokens net_usd"
    check("position_round_trips", trades, expected, columns)


def test_unrealized_pnl(check):
    trades = [
        buy(10, 5),
        sell(4, 8, trader="short", total_liquidity_a=1001, sol_usd_price=10),
        buy(1, 1, trader="closed"),
        sell(1, 2, trader="closed"),
    ]
    expected = [
        ("alice", "tok", 10, 2, -5, 20, 15, 150.0),
        ("short", "tok", -4, 2, 8, -8, 0, 0.0),
    ]
    check("unrealized_pnl", trades, expected)


def test_daily_portfolio_values(check):
    trades = [
        make_usdc_trade(buy, 10, 20),
        make_usdc_trade(sell, 1, 5, trader="bob", second=DAY),
        make_usdc_trade(buy, 2, 6, "other", second=3 * DAY),
        make_usdc_trade(sell, 10, 70, second=4 * DAY),
    ]
    expected = [
        ("alice", day(0), 1, 20.0, -20),
        ("bob", day(1), 0, 0.0, 5),
        ("alice", day(3), 2, 56.0, -26),
        ("alice", day(4), 1, 6.0, 44),
    ]
    check("daily_portfolio_values", trades, expected)


def test_trader_leaderboard(check):
    trades = [
        *(buy(1, 2, token) for token in "abc"),
        *(sell(1, proceeds, token) for token, proceeds in zip("abc", (2, 3, 3))),
        sell(1, 2, "a", trader="adam"),
        swap(SOL, 1, USDC, 100, trader="cy"),
        sell(1, 9, trader=""),
    ]
    expected = [
        (1, "adam", 200, 200, 1, 0, None, "a"),
        (2, "alice", 200, 1400, 3, 3, 2 / 3, "b"),
        (3, "cy", 0, 100, 1, 0, None, USDC),
    ]
    check("trader_leaderboard", trades, expected)


def test_token_top_holders(check):
    trades = [buy(1, 1, trader=f"h{i}") for i in range(10)]
    trades += [
        buy(10, 1, trader="whale"),
        sell(5, 1, trader="short"),
        buy(99, 1, trader=""),
    ]
    expected = [("tok", 1, "whale", 10, 11, 0.5, 0.5)]
    expected += [("tok", i + 2, f"h{i}", 1, 11, 0.05, 0.55 + i / 20) for i in range(9)]
    check("token_top_holders", trades, expected)


def test_trade_values(check):
    trades = [
        buy(1, 2, sol_usd_price=0),
        make_usdc_trade(sell, 1, 2, sol_usd_price=3),
        make_usdc_trade(buy, 1, 5, sol_usd_price=0),
        *[swap(SOL, 1, USDC, 99)] * 2,
    ]
    expected = [(2, 0), (Decimal("0.666666666"), 2), (None, 5), (1, 100), (1, 100)]
    check("trade_values", trades, expected, "value_sol value_usd")


def test_token_live_valuation(check):
    flipped_reserves = {"total_liquidity_a": 500_000, "total_liquidity_b": 100_000}
    trades = [
        buy(2, 1, market="drained", total_liquidity_a=1999),
        buy(2, 1, market="drained", total_liquidity_a=1, second=1),
        buy(2, 1, market="z"),
        make_usdc_trade(
            sell,
            5,
            1,
            market="y",
            second=2,
            total_token_supply_a=70,
            **flipped_reserves,
        ),
        buy(2, 1, market="empty", total_liquidity_a=0),
    ]
    check(
        "token_live_valuation",
        trades,
        [("tok", "y", 3, 100_000.0, 0.2, 70, 14.0, at(2))],
    )


def test_price_at_request_time(check):
    trades = [buy(1, 2, second=10.9, market="a"), buy(1, 3, second=10.9, market="b")]
    trades += [buy(1, 4, second=10.1, market="c"), buy(1, 9, block_timestamp="")]
    lookups = [("tok", 9.9), ("tok", 10), ("tok", 30 * DAY + 10.5), (None, 10)]
    requests = make_requests(
        "token_price", *({"mint": m, "requested_at": at(s)} for m, s in lookups)
    )
    null_fields = [None] * 5
    price_fields = ("b", SOL, 3, at(10))
    expected = [
        (0, *null_fields),
        (1, *price_fields, 0),
        (2, *price_fields, 30 * DAY),
        (3, *null_fields),
    ]
    check("price_at_request_time", trades, expected, requests=requests)


def test_cross_market_spreads(check):
    trades = [
        make_usdc_trade(buy, 10_000, "10000.000000001", market="a"),
        make_usdc_trade(buy, 1, 1, market="b", second=59),
        make_usdc_trade(buy, "0.3", "0.1", market="b", second=60),
        buy(300, 1, market="a", second=60),
        make_usdc_trade(buy, 1, 1, market="a", second=120),
    ]
    expected = [
        (at(0), "b", "a", Decimal("10001.000000001")),
        (at(60), "a", "a", Decimal("100.1")),
    ]
    columns = "minute_start cheapest_market dearest_market volume_usd"
    check("cross_market_spreads", trades, expected, columns)


def test_approx_hot_keys(check):
    traders = [*["frequent"] * 5, *["rare"] * 3, *(f"once {i}" for i in range(992))]
    expected = [
        ("market", "pool", 1000),
        ("token", "", 1000),
        ("trader", "frequent", 5),
    ]
    trades = [buy(1, 1, "", trader=trader) for trader in traders]
    check("approx_hot_keys", trades, [(*row, 1000) for row in expected])


def test_early_buyers(check):
    trades = [
        sell(1, 1, trader="maker", second=5),
        buy(3, 1, second=6),
        buy(1, 2, trader="bob", second=65),
        buy(9, 1, trader="bob", second=66),
        sell(3, 4, second=DAY),
        buy(1, 1, "other"),
    ]
    expected = [
        ("tok", "alice", at(5), 1, 3, 0.75, 300, 2),
        ("tok", "bob", at(5), 60, 1, 0.25, -300, 1),
        ("other", "alice", at(0), 0, 1, 1.0, -100, 2),
    ]
    check("early_buyers", trades, expected)

from decimal import Decimal

import pytest

from swaptally.functions.anchors import MAX_ANCHORS, Anchors
from tests.builders import SOL, USDC, USDT, buy, only, sell, build_staged_trades, swap

MAX_AMOUNT = "99999999999.999999999"


def test_drops_swaps_without_positive_amounts_or_anchor(spark):
    invalid_swaps = [
        buy(0, 1),
        buy(1, -1),
        swap("a", 1, "b", 1),
        swap(SOL.upper(), 1, "b", 1),
    ]
    assert build_staged_trades(
        spark, *invalid_swaps, buy(None, 1), swap(None, 1, "b", 1)
    ).isEmpty()


@pytest.mark.parametrize(
    ("trade", "expected"),
    [
        (buy(4, 2), (SOL, "tok", "buy", 2, 4, Decimal("0.5"), 200)),
        (sell(4, 2), (SOL, "tok", "sell", 2, 4, Decimal("0.5"), 200)),
        (sell(4, 2, anchor=USDC), (USDC, "tok", "sell", 2, 4, Decimal("0.5"), 2)),
        (swap(USDT, 300, SOL, 3), (USDT, SOL, None, 300, 3, 0, 300)),
        (swap(SOL, 3, USDC, 299), (SOL, USDC, None, 3, 299, 0, 300)),
        (swap(SOL, 3, SOL, 2), (SOL, SOL, None, 3, 3, 0, 300)),
        (swap(SOL, 2, None, 4), (SOL, None, "buy", 2, 4, Decimal("0.5"), 200)),
    ],
)
def test_derives_sides_direction_price_and_volume(spark, trade, expected):
    staged = build_staged_trades(spark, trade).select(
        "anchor_mint",
        "other_mint",
        "trade_direction",
        "anchor_amount",
        "token_amount",
        "price_in_anchor",
        "volume_usd",
    )
    assert tuple(only(staged)) == expected


@pytest.mark.parametrize(
    ("tokens", "proceeds", "price"),
    [
        ("9519773.466356", "0.028381249", "0.000000002"),
        (2_000_000_000, 1, "0"),
        ("0.000000001", MAX_AMOUNT, "9" * 20),
    ],
)
def test_truncates_prices_to_nine_decimal_places(spark, tokens, proceeds, price):
    assert only(
        build_staged_trades(spark, sell(tokens, proceeds))
    ).price_in_anchor == Decimal(price)


def test_volume_overflow_returns_null(spark):
    trade = buy(1, MAX_AMOUNT, sol_usd_price=MAX_AMOUNT)
    assert only(build_staged_trades(spark, trade)).volume_usd is None


def test_removes_only_quotes_from_dex_names(spark):
    assert (
        only(build_staged_trades(spark, buy(1, 1, dex='"""É "v2", b""" '))).dex
        == "É v2, b "
    )


def test_rejects_oversized_anchors_table(spark):
    anchors_df = spark.range(MAX_ANCHORS + 1).selectExpr(
        "string(id) AS mint", "'USD' AS symbol"
    )
    with pytest.raises(ValueError, match="at most"):
        Anchors.from_table(anchors_df)

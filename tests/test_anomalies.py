"""Tests for trade anomaly detection. All decoding faults are synthetic."""

from random import Random

import pytest

from swaptally.dataset import Dataset
from swaptally.learning.anomalies import (
    screened_token_prices_job,
    trade_anomaly_scores_job,
)
from tests.builders import SOL, USDC, buy, only, swap, values


def pool(anchor_reserve=10_000, token_reserve=1_000_000):
    return {
        "total_liquidity_a": anchor_reserve,
        "total_liquidity_b": token_reserve,
        "spot_price_a_in_b": f"{anchor_reserve / token_reserve:.9f}",
        "spot_price_b_in_a": f"{token_reserve / anchor_reserve:.9f}",
    }


def collect_anomalies(spark, data_dir):
    scored_df = trade_anomaly_scores_job(spark, data_dir)
    return values(scored_df.where("is_anomaly"), "signature", "reason")


def test_injected_faults_are_flagged_and_excluded_from_prices(spark, dataset_of):
    rng = Random(5)
    deepest_pool = pool(10_001, 1_000_100)
    normal_trades = [
        buy(100 * size, size, **pool()) for size in rng.choices(range(1, 51), k=60)
    ]
    faulty_trades = {
        "slippage": buy(10, 1, **pool()),
        "size": buy("0.0000001", "0.000000001", **pool()),
        "reserves": buy(90, 1, **pool(10_000_000, 1_000_000_000)),
        "price": buy(10_000, 1, **pool(1000, 10_000_000)),
        "empty reserve": buy(100, 1, **pool() | {"total_liquidity_a": 0}),
        "sol_rate": buy(100, 1, sol_usd_price=100_000, **deepest_pool),
        "spot_a": buy(100, 1, **deepest_pool | {"spot_price_a_in_b": 0}),
        "spot_b": buy(100, 1, **deepest_pool | {"spot_price_b_in_a": 7_000_000}),
    }
    thin_market_trade = buy(2, 1, token="thin", market="thin")
    data_dir = dataset_of(
        *normal_trades,
        thin_market_trade,
        *({**trade, "signature": reason} for reason, trade in faulty_trades.items()),
    )
    assert collect_anomalies(spark, data_dir) == [
        (reason, reason) for reason in sorted(faulty_trades)
    ]
    screened_df = screened_token_prices_job(spark, data_dir)
    assert values(screened_df, "token_mint", "price_usd") == [("thin", 50), ("tok", 1)]


@pytest.mark.parametrize("seconds_apart", [0, 86400])
def test_corrupt_reserve_is_detected_in_any_of_four_trades(
    spark, dataset_of, seconds_apart
):
    def make_trade(token, index, is_faulty):
        common_fields = {
            "token": token,
            "market": token,
            "second": index * seconds_apart,
        }
        if is_faulty:
            return buy(1, 1, **pool(10**9, 10**9), **common_fields)
        return buy(100, 1, **pool(), **common_fields)

    trades = [
        make_trade(f"t{fault_index}", n, n == fault_index)
        for fault_index in range(4)
        for n in range(4)
    ]
    assert (
        values(screened_token_prices_job(spark, dataset_of(*trades)), "price_usd")
        == [(1,)] * 4
    )


def test_trades_after_sustained_drop_are_not_flagged(spark, dataset_of):
    before = [buy(100, 1, second=20 * n, **pool()) for n in range(61)]
    after = [
        buy(1000, "0.1", second=20 * n, **pool(10, 100_000)) for n in range(61, 72)
    ]
    assert collect_anomalies(spark, dataset_of(*before, *after)) == []


def test_mart_retains_anchors_and_tokens_without_valid_swaps(spark, dataset_of):
    anchor_pair_swap = swap(SOL, 1, USDC, 100, market="anchors", **pool())
    screened_df = screened_token_prices_job(
        spark, dataset_of(anchor_pair_swap, buy(1, 1, **pool()))
    )
    assert values(screened_df, "token_mint", "price_usd") == [("tok", None), (USDC, 0)]


def test_all_sample_trades_are_scored_with_low_anomaly_rate(spark, sample_dir):
    scored_df = trade_anomaly_scores_job(spark, sample_dir)
    scored_count, anomaly_rate = only(
        scored_df.selectExpr("count(anomaly_score)", "avg(int(is_anomaly))")
    )
    assert (
        scored_count == Dataset(spark, sample_dir).staged.count()
        and 0 < anomaly_rate < 0.05
    )

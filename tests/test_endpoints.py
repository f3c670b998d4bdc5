import json
from decimal import Decimal
from pathlib import Path

import pytest

from swaptally.jobs import render_sql
from swaptally.models.endpoints import ENDPOINTS, Endpoints
from swaptally.plans import serve
from swaptally.sources.releases import Releases
from swaptally.sources.tables import Table
from tests.builders import SOL, USDC, at, buy, build_models, only, sell
from tests.comparison import get_physical_plan, fetch_sql_records


def make_quote_columns(nanos, a_in_b, b_in_a, reserve_a, reserve_b):
    return {
        "block_timestamp": f"2025-08-05 12:15:09.{nanos}",
        "sol_usd_price": "170.910005343",
        "spot_price_a_in_b": a_in_b,
        "spot_price_b_in_a": b_in_a,
        "total_liquidity_a": reserve_a,
        "total_liquidity_b": reserve_b,
    }


@pytest.fixture(scope="module")
def served(spark):
    """Build endpoints from four real on-chain swaps in the same second, with aliased addresses."""
    quotes = [
        make_quote_columns(
            "380424721",
            "499862.21932608",
            "0.000002001",
            "101118890.143856",
            "202.293524564",
        ),
        make_quote_columns(
            "333603450",
            "504805.678848001",
            "0.000001981",
            "101617176.616412",
            "201.299590861",
        ),
        make_quote_columns(
            "311808598",
            "1395.704979707",
            "0.000716484",
            "15956796.129297",
            "11432.785840347",
        ),
        make_quote_columns(
            "377119807",
            "0.000038987",
            "25649.425629334",
            "1316.13579749",
            "33772513.820828",
        ),
    ]
    models = build_models(
        spark,
        buy(
            "498286.472556", "0.993933703", "TA", trader="W1", market="MA", **quotes[0]
        ),
        buy("9966.235644", "0.019780259", "TA", trader="W2", market="MA", **quotes[1]),
        sell("947.468478", "0.676849379", "TB", trader="W3", market="MB", **quotes[2]),
        sell(
            "494800.624451", "19.57685349", "TC", trader="W4", market="MC", **quotes[3]
        ),
    )
    return Endpoints(models)


def make_expected_price_row(
    mint, market, price_sol, price_usd, market_cap_sol, market_cap_usd
):
    decimal_values = map(Decimal, (price_sol, price_usd, market_cap_sol))
    return (mint, market, *decimal_values, pytest.approx(market_cap_usd, rel=1e-12))


def test_market_price(served):
    assert tuple(only(served.market_price("MA"))) == make_expected_price_row(
        "TA",
        "MA",
        "0.000002001",
        "0.000341990920691343",
        "202.339303967198508564",
        34581.8115221328,
    )


def test_token_price(served):
    assert tuple(only(served.token_price("TB"))) == make_expected_price_row(
        "TB",
        "MB",
        "0.000714376",
        "0.122094005976910968",
        "11407.319499480157400472",
        1949625.0366054617,
    )


@pytest.mark.parametrize("pair", [(SOL, "TB"), ("TB", SOL)])
def test_pair_price(served, pair):
    assert tuple(only(served.pair_price(*pair))) == make_expected_price_row(
        "TB",
        "MB",
        "1395.704979707",
        "238539.945538975076574501",
        "22286936613.958501519752817329",
        3809060455770.7495,
    )


def test_trader_stats(served):
    assert only(served.trader_stats("W4")).asDict() == {
        "buys": 0,
        "sells": 1,
        "volumeSol": Decimal("19.57685349"),
        "volumeUsd": Decimal("3345.88013457502819707"),
    }


def test_trader_pnl(served):
    assert only(served.trader_pnl("W4", "TC")).asDict() == {
        "realizedPnlSol": Decimal("19.57685349"),
        "realizedPnlUsd": Decimal("3345.88013457502819707"),
    }


def test_unknown_keys(served):
    assert served.market_price("ma").isEmpty()
    assert served.token_price("TB ").isEmpty()
    assert served.pair_price(USDC, "TB").isEmpty()
    assert served.trader_pnl("W4", "TB").isEmpty()
    assert tuple(only(served.trader_stats("nobody"))) == (0, 0, 0, 0)


def test_cached_lookups_match_uncached_lookups(served):
    keys = [("MA",), ("TB",), ("TB", SOL), ("W4",), ("W4", "TC")]

    def build_lookups():
        return [
            endpoint(served, *key) for endpoint, key in zip(ENDPOINTS.values(), keys)
        ]

    expected = list(map(only, build_lookups()))
    with served.in_memory():
        assert all(
            "InMemoryTableScan" in get_physical_plan(df) for df in build_lookups()
        )
        assert list(map(only, build_lookups())) == expected
    assert not any(
        "InMemoryTableScan" in get_physical_plan(df) for df in build_lookups()
    )


def test_pair_price_requires_anchor_mint(served):
    with pytest.raises(ValueError, match="anchor"):
        served.pair_price("TA", "TB")


def test_pair_price_uses_market_with_highest_current_liquidity(spark):
    models = build_models(
        spark,
        buy(1, 1, market="drained", total_liquidity_a=9000),
        buy(1, 1, market="drained", total_liquidity_a=1, second=1),
        buy(1, 1, market="tied-b"),
        sell(1, 1, market="tied-a"),
    )
    assert only(Endpoints(models).pair_price("tok", SOL)).market == "tied-a"


def test_json_responses_match_sql_lookup_results(spark, data_dir):
    expected_by_request_id = {
        record.pop("request_id"): record
        for endpoint in ENDPOINTS
        for record in fetch_sql_records(data_dir, render_sql(f"{endpoint}_lookup"))
    }
    anchors = {record["mint"] for record in fetch_sql_records(data_dir, "FROM anchors")}
    requests = fetch_sql_records(data_dir, "FROM api_requests ORDER BY request_id")
    responses = (
        serve.api_json_responses_job(spark, data_dir).orderBy("request_id").collect()
    )

    for request, (request_id, status, body) in zip(requests, responses, strict=True):
        assert request_id == request["request_id"]
        if request_id in expected_by_request_id:
            assert status == "ok"
            assert_response_body_matches(
                json.loads(body), expected_by_request_id[request_id]
            )
        else:
            pair = {request["mint"], request["mint_b"]}
            passes_anchor_check = request["endpoint"] != "pair_price" or pair & anchors
            is_valid = request["endpoint"] in ENDPOINTS and passes_anchor_check
            assert (status, body) == ("not_found" if is_valid else "rejected", None)


def assert_response_body_matches(body, expected_record):
    assert list(body) == list(expected_record)
    for field, value in expected_record.items():
        if isinstance(value, Decimal | float):
            assert "e" not in body[field].lower()
            expected = (
                value
                if isinstance(value, Decimal)
                else pytest.approx(value, rel=1e-12, abs=0)
            )
            assert type(value)(body[field]) == expected
        else:
            assert body[field] == value


def test_unanchored_pair_requests_are_quarantined(spark, dataset_of, output_dir):
    base_request = {"requested_at": at(0), "endpoint": "pair_price", "mint": "tok"}
    requests = [
        {**base_request, "request_id": 1, "mint_b": SOL},
        {**base_request, "request_id": 2},
    ]
    result_df = serve.pair_price_lookup_job(
        spark, dataset_of(buy(1, 1), requests=requests), output_dir
    )
    quarantined_df = Table(spark, f"{output_dir}/unanchored_pair_requests").read()
    assert (only(result_df).request_id, only(quarantined_df).request_id) == (1, 2)


def test_json_export_overwrites_previous_export_and_includes_nulls(
    spark, dataset_of, output_dir
):
    serve.price_marts_json_export_job(spark, dataset_of(buy(1, 1)), output_dir)
    no_timestamp_dir = dataset_of(buy(1, 1, market="", block_timestamp=""))
    assert (
        serve.price_marts_json_export_job(spark, no_timestamp_dir, output_dir).count()
        == 2
    )

    export_dir = Releases(spark, f"{output_dir}/{serve.PRICE_EXPORT}").locations()[
        "market_prices"
    ]
    (line,) = [
        line
        for file in Path(export_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    exported = json.loads(line)
    assert (len(exported), exported["market"], exported["last_updated"]) == (
        12,
        "",
        None,
    )

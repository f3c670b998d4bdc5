"""Test physical plan properties that affect performance at scale."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from swaptally.analytics import activity, networks, portfolios
from swaptally.dataset import Dataset
from swaptally.models.endpoints import ENDPOINTS, Endpoints
from swaptally.models.states import STATES
from swaptally.operators.joins import tiled_join
from swaptally.operators.similarity import find_similar_sets
from swaptally.plans.build import build_models
from swaptally.quality.consistency import orphan_keys_job
from swaptally.sources.scratch import Snapshot
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def stored(data):
    return build_models(data.trades, data.anchors)


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def get_scan_details(df, label):
    return re.findall(rf"^{label}: (.*)", get_physical_plan(df), re.MULTILINE)


def test_staging_has_no_shuffle_and_pushes_down_filters(data):
    (filters,) = get_scan_details(data.staged, "PushedFilters")
    assert count_shuffles(data.staged) == 0
    assert "GreaterThan(amount_in" in filters and "In(source_mint" in filters


@pytest.mark.parametrize("state", STATES, ids=lambda state: state.name)
def test_state_build_shuffles_once_and_prunes_wide_columns(data, state):
    state_df = state.build(data.staged)
    (read_schema,) = get_scan_details(state_df, "ReadSchema")
    assert count_shuffles(state_df) == 1 and "partial_max" in get_physical_plan(
        state_df
    )
    assert "signature" not in read_schema and "vault" not in read_schema


@pytest.mark.parametrize(
    ("endpoint", "keys"),
    [("market_price", 1), ("token_price", 1), ("trader_stats", 1), ("trader_pnl", 2)],
)
def test_lookup_key_is_pushed_down_to_every_scan(stored, endpoint, keys):
    filters = get_scan_details(
        ENDPOINTS[endpoint](Endpoints(stored), *["wanted"] * keys), "PushedFilters"
    )
    assert filters and all(
        re.search(r"EqualTo\(\w+,wanted\)", pushed) for pushed in filters
    )


def test_pair_key_is_pushed_down_to_pair_mart_scan(data, stored):
    anchor = data.anchors.mints[0]
    (filters,) = get_scan_details(
        Endpoints(stored).pair_price("~last", anchor), "PushedFilters"
    )
    assert f"EqualTo(mint_a,{anchor})" in filters and "EqualTo(mint_b,~last)" in filters


@pytest.mark.parametrize("endpoint", list(ENDPOINTS))
def test_endpoints_on_materialized_models_do_not_scan_trades(stored, endpoint):
    files = Endpoints(stored).mart(endpoint).inputFiles()
    assert files and not any("trades.parquet" in file for file in files)


def test_orphan_check_scans_trades_once_after_pre_aggregation(spark, sample_dir):
    scan_locations = get_scan_details(orphan_keys_job(spark, sample_dir), "Location")
    assert sum("/trades.parquet" in location for location in scan_locations) == 1


def test_rollup_expands_only_pre_aggregated_rows(data):
    tree = get_physical_plan(
        activity.dex_volume_rollup(data.staged, data.anchors)
    ).split("\n\n")[0]
    operators = " ".join(re.findall("Expand|Exchange|Scan", tree))
    assert operators.count("Scan") == operators.count("Exchange Scan") == 2


def test_price_marts_on_materialized_state_need_no_shuffle(stored):
    assert (
        count_shuffles(stored.market_prices) == count_shuffles(stored.token_prices) == 0
    )


def test_rankings_apply_limit_before_shuffle(data, stored):
    assert "TakeOrderedAndProject" in get_physical_plan(
        portfolios.trader_leaderboard(stored.trader_pnl)
    )
    holders_df = portfolios.token_top_holders(stored.trader_state)
    for ranking_df in (holders_df, activity.trending_tokens(data.staged)):
        assert "row_number(), 10, Partial" in get_physical_plan(ranking_df)


def measure_partition_skew(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts), sum(counts)


def test_identical_set_pairs_are_distributed_across_partitions(spark):
    members_df = spark.range(3000 * 5).selectExpr("id DIV 5 AS owner", "id % 5 AS item")
    max_share, pair_count = measure_partition_skew(
        find_similar_sets(members_df, Fraction(1, 2), 5)
    )
    assert max_share < 0.4 and pair_count == 3000 * 2999 // 2


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("id DIV 2999 AS key", f"id AS {n}") for n in "ab"
    )
    max_share, pair_count = measure_partition_skew(tiled_join(left_df, right_df, "key"))
    assert max_share < 0.4 and pair_count == 2999**2 + 1


def test_rotation_rank_does_not_broadcast_graph_or_scores(data, monkeypatch):
    original_init, plans = Snapshot.__init__, []

    def capture_plan_and_init(snapshot, df, *args):
        plans.append(get_physical_plan(df))
        original_init(snapshot, df, *args)

    monkeypatch.setattr(Snapshot, "__init__", capture_plan_and_init)
    plans.append(get_physical_plan(networks.token_rotation_rank(data.staged)))
    assert sum("Join" in plan for plan in plans) >= 3
    assert not any("Broadcast" in plan for plan in plans)

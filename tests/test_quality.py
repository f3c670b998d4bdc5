"""Test that each data quality check detects an injected fault."""

from datetime import timedelta

from swaptally.quality import consistency
from swaptally.quality.model_tests import Expectations, count_failures, run_model_tests
from tests.builders import (
    at,
    buy,
    create_df,
    build_models,
    sell,
    build_staged_trades,
    values,
)


def test_clean_models_pass_all_tests(spark):
    results_df = run_model_tests(
        build_models(spark, buy(1, 1), sell(1, 2), buy(1, 1, trader=""))
    )
    assert values(results_df, "passed") == [(True,)] * 24


def test_counts_null_rows_duplicate_values_and_distinct_unaccepted_values(spark):
    rows = [("a", "OPEN"), ("a", "LOST"), ("a", "LOST"), (None, None), (None, "OPEN")]
    expectations = Expectations(
        not_null=("key",), unique=("key",), accepted_values={"status": ["OPEN"]}
    )
    results_df = count_failures(
        create_df(spark, rows, "key string, status string"), expectations
    )
    assert values(results_df, "check_name", "failures") == [
        ("accepted_values", 1),
        ("not_null", 2),
        ("unique", 1),
    ]


def test_reconciliation_reports_each_mismatch_type(spark):
    matching_trade = buy(1, 1, trader="agrees")
    published_models = build_models(
        spark,
        matching_trade,
        buy(1, 1, trader="extra"),
        buy(1, 1, trader="pnl"),
        buy(1, 2, trader="count"),
    )
    staged_df = build_staged_trades(
        spark,
        matching_trade,
        buy(1, 1, trader="missing"),
        buy(1, "1.000000001", trader="pnl"),
        *[buy(1, 1, trader="count")] * 2,
    )
    findings_df = consistency.reconcile_pnl(published_models.trader_pnl, staged_df)
    assert values(findings_df, "trader", "finding") == [
        (kind, kind) for kind in ("count", "extra", "missing", "pnl")
    ]


def test_table_is_stale_only_when_max_age_is_exceeded(spark):
    staged_df = build_staged_trades(
        spark, buy(1, 1, second=10), buy(1, 1, block_timestamp="")
    )
    freshness_df = consistency.check_freshness(
        staged_df, "block_timestamp", [at(0), at(70), at(71)], timedelta(minutes=1)
    )
    assert values(freshness_df, "age_seconds", "is_stale", "stale_rows") == [
        (-10, False, 1),
        (60, False, 1),
        (61, True, 2),
    ]


def test_precision_audit_reads_scale_from_model_schema(spark):
    staged_df = build_staged_trades(spark, buy(1, 1))
    downcast_df = staged_df.withColumn(
        "amount_in", staged_df["amount_in"].cast("decimal(17,6)")
    )
    audit_df = consistency.amount_precision_audit(downcast_df)
    assert values(audit_df.where("decimal_places != 9"), "column_name") == [
        ("amount_in",)
    ]

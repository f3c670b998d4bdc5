"""Precision, freshness, referential integrity and reconciliation checks for the models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY, net_quantity, or_zero, sum_where
from swaptally.functions.trades import HAS_TOKEN, is_buy, is_sell, filter_trades
from swaptally.models.catalog import MODELS, Models
from swaptally.models.staging import stage_trades
from swaptally.models.states import MARKET_STATE, TOKEN_STATE, liquidity_sort_key
from swaptally.operators.checks import find_orphan_keys
from swaptally.operators.joins import union_all
from swaptally.operators.mergeable import State
from swaptally.plans.build import load_or_build_models
from swaptally.sources.scratch import materialize, output_folder
from swaptally.sources.tables import publish

AMOUNT_COLUMNS = ("amount_in", "amount_out", "anchor_amount", "token_amount")

MONITORED_MODELS = ("staged_trades", "market_prices", "token_prices", "trader_pnl")
DEFAULT_MAX_AGE = timedelta(days=1)
DEFAULT_CHECK_TIMES = (datetime(2026, 4, 11, 6), datetime(2026, 4, 12, 6))


def amount_precision_audit(staged: DataFrame) -> DataFrame:
    """Report each amount column's scale, range, exact total and use of the ninth decimal place."""

    def audit_column(name: str) -> Column:
        amount = F.col(name)
        return F.struct(
            *alias_columns(
                column_name=F.lit(name),
                decimal_places=F.lit(
                    getattr(staged.schema[name].dataType, "scale", None)
                ),
                smallest=F.min(amount),
                largest=F.max(amount),
                control_total=F.try_sum(amount.cast(QUANTITY)),
                ninth_place_rows=F.count_if(amount != F.round(amount, 8)),
            )
        )

    return staged.select(F.inline(F.array(*map(audit_column, AMOUNT_COLUMNS))))


def check_referential_integrity(staged: DataFrame, parent_models: Models) -> DataFrame:
    """Per relation, find keys derived from `staged` that are missing from the parent price marts.

    `staged` must have a `batch_id`. A parent that is not persisted is derived from the history
    (null `batch_id`), so one scan yields both sides' keys. A second scan counts orphaned positions.
    """
    aggregations = alias_columns(
        trades=F.count("*"),
        deepest=F.max(liquidity_sort_key("market")),
        in_history=F.bool_or(F.isnull("batch_id")),
    )
    token_trades = staged.withColumnRenamed("other_mint", "token_mint")
    pools = materialize(
        token_trades.groupBy("market", "token_mint").agg(*aggregations), "pools"
    )

    def check_relation(
        relation: str, child: DataFrame, state: State, row_count: Column
    ) -> DataFrame:
        parent = (
            parent_models[state.name]
            if parent_models.is_stored(state)
            else pools.where("in_history")
        )
        (key,) = state.keys
        return find_orphan_keys(child, key, parent, key, row_count).select(
            F.lit(relation).alias("relation"), "*"
        )

    positions = (
        filter_trades(staged, HAS_TOKEN).select("trader", "token_mint").distinct()
    )
    best_markets = pools.groupBy("token_mint").agg(
        F.max("deepest")["market"].alias("market")
    )
    return union_all(
        [
            check_relation("trade_market", pools, MARKET_STATE, F.sum("trades")),
            check_relation("trade_token", pools, TOKEN_STATE, F.sum("trades")),
            check_relation("position_token", positions, TOKEN_STATE, F.count("*")),
            check_relation("token_market", best_markets, MARKET_STATE, F.count("*")),
        ]
    )


def reconcile_pnl(published: DataFrame, staged: DataFrame) -> DataFrame:
    """Return positions whose published `trader_pnl` differs from values recomputed from trades."""
    stored = published.selectExpr(
        "trader",
        "token_mint",
        "trade_count AS stored_trades",
        "realized_pnl_sol AS stored_pnl",
    )
    proceeds = sum_where(is_sell(), "anchor_amount")
    cost = sum_where(is_buy(), "anchor_amount")
    actual = (
        filter_trades(staged, HAS_TOKEN)
        .groupBy("trader", "token_mint")
        .agg(
            *alias_columns(
                actual_trades=F.count("*"), actual_pnl=net_quantity(proceeds, cost)
            )
        )
    )
    mismatch_type = (
        F.when(F.isnull("stored_trades"), "missing")
        .when(F.isnull("actual_trades"), "extra")
        .when(F.expr("stored_pnl IS DISTINCT FROM actual_pnl"), "pnl")
        .when(F.expr("stored_trades != actual_trades"), "count")
    )
    comparison = stored.join(actual, ["trader", "token_mint"], "full").select(
        "trader",
        "token_mint",
        mismatch_type.alias("finding"),
        "stored_trades",
        "actual_trades",
        "stored_pnl",
        "actual_pnl",
        net_quantity(or_zero("actual_pnl"), or_zero("stored_pnl")).alias("difference"),
    )
    return comparison.where("finding IS NOT NULL")


def check_freshness(
    df: DataFrame, time_column: str, check_times: Sequence[datetime], max_age: timedelta
) -> DataFrame:
    """Report the age of the latest row and the number of stale rows at each check time."""
    latest_timestamp = F.max(time_column)

    def measure_freshness(as_of: datetime) -> Column:
        def is_stale(timestamp: Column) -> Column:
            return timestamp.isNull() | (
                timestamp < clock.timestamp_literal(as_of - max_age)
            )

        return F.struct(
            *alias_columns(
                as_of=clock.timestamp_literal(as_of),
                newest=latest_timestamp,
                age_seconds=clock.seconds_between(
                    latest_timestamp, clock.timestamp_literal(as_of)
                ),
                is_stale=is_stale(latest_timestamp),
                stale_rows=F.count_if(is_stale(F.col(time_column))),
            )
        )

    return df.select(F.inline(F.array(*map(measure_freshness, check_times))))


def amount_precision_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the staged amounts are decimals with scale 9, and report control totals."""
    return amount_precision_audit(Dataset(spark, data_dir).staged)


def orphan_keys_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List keys introduced by the inserts that are not yet in the price marts."""
    data = Dataset(spark, data_dir)
    staged = stage_trades(data.trades_with_inserts, data.anchors, "batch_id")
    return check_referential_integrity(staged, load_or_build_models(data, output_dir))


def pnl_reconciliation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the PnL mart and reconcile it against all trades, including the inserts."""
    data = Dataset(spark, data_dir)
    mart = load_or_build_models(data, output_dir).trader_pnl
    published = publish(mart, f"{output_folder(spark, output_dir)}/trader_pnl")
    return reconcile_pnl(published, data.staged_with_inserts)


def freshness_check_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_times: Sequence[datetime] = DEFAULT_CHECK_TIMES,
    max_age: timedelta = DEFAULT_MAX_AGE,
) -> DataFrame:
    """Flag models that are stale at the given check times, and count their stale rows."""
    models = load_or_build_models(Dataset(spark, data_dir), output_dir)
    return union_all(
        check_freshness(
            models[name], MODELS[name].time_column, check_times, max_age
        ).select(F.lit(name).alias("model"), "*")
        for name in MONITORED_MODELS
    )

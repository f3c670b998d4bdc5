"""Predict from a token's first hour of trades whether it will still trade on its second day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import as_double, ratio
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TOKEN,
    HAS_TIMESTAMP,
    is_buy,
    filter_trades,
    anchor_side_value,
    token_side_value,
)
from swaptally.learning.classifier import fit_and_score
from swaptally.operators.joins import lookup_join
from swaptally.sources.scratch import materialize, output_folder

DEFAULT_TEST_FROM = datetime(2026, 3, 30)


def token_survival_scores(
    staged: DataFrame, model_dir: str, test_from: datetime
) -> DataFrame:
    """Predict each token's probability of trading between 24 and 48 hours after launch.

    Tokens launched at or after `test_from` are held out for out-of-time evaluation.
    Tokens whose second day has not ended yet are scored but have a null label.
    """
    trades = filter_trades(staged, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN).withColumn(
        "second", clock.to_seconds("block_timestamp")
    )
    token_lifetimes = materialize(
        trades.groupBy("token_mint").agg(
            *alias_columns(launch=F.min("second"), last=F.max("second"))
        ),
        "launches",
    )
    observed_until = F.lit(token_lifetimes.select(F.max("last")).first()[0])

    features = _first_hour_features()
    in_second_day = F.col("age").between(clock.DAY, 2 * clock.DAY - 1)
    has_label = F.col("launch") + 2 * clock.DAY <= observed_until
    split = (
        F.when(F.isnull("survived"), "pending")
        .when(F.col("launched_at") < clock.timestamp_literal(test_from), "train")
        .otherwise("test")
    )
    examples = (
        lookup_join(trades, token_lifetimes, ["token_mint"])
        .withColumn("age", F.expr("second - launch"))
        .groupBy("token_mint", "launch")
        .agg(
            *alias_columns(
                survived=F.when(has_label, F.bool_or(in_second_day)), **features
            )
        )
        .withColumn("launched_at", clock.from_seconds("launch"))
        .withColumn("split", split)
    )
    scored = fit_and_score(
        examples, list(features), "survived", "survival_score", model_dir
    )
    return scored.select(
        "token_mint", "launched_at", "survived", "split", "survival_score"
    )


def token_survival_scores_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train the survival classifier and score every token."""
    model_dir = f"{output_folder(spark, output_dir)}/survival_classifier"
    return token_survival_scores(Dataset(spark, data_dir).staged, model_dir, test_from)


def _first_hour_features() -> dict[str, Column]:
    """Build feature aggregates over a token's trades with an `age` under one hour."""
    in_first_hour = F.col("age") < clock.HOUR

    def first_hour_only(value: Column) -> Column:
        return F.when(in_first_hour, value)

    def log_max(value: Column) -> Column:
        return F.log1p(F.greatest(F.max(first_hour_only(value)), F.lit(0.0)))

    volume = as_double(F.greatest("volume_usd", F.lit(0)))
    supply = token_side_value("total_token_supply")
    num_trades = F.count_if(in_first_hour)
    return {
        "log_trades": F.log(num_trades),
        "log_traders": F.log1p(
            F.approx_count_distinct(first_hour_only(F.col("trader")), 0.15)
        ),
        "buy_share": F.count_if(first_hour_only(is_buy())) / num_trades,
        "log_volume": F.log1p(F.sum(first_hour_only(volume))),
        "log_depth": log_max(
            volume * ratio(anchor_side_value("total_liquidity"), "anchor_amount")
        ),
        "log_supply": log_max(as_double(supply)),
        "log_market_cap": log_max(volume * ratio(supply, "token_amount")),
    }

"""Audits that compare the feed's reported prices with actual execution prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import as_double, at_least, multiply, ratio, sum_where
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TIMESTAMP,
    is_near_execution_price,
    filter_trades,
)

RECIPROCAL_TOLERANCE = Decimal("0.01")
RATE_TOLERANCE = 0.01


def spot_price_audit(staged: DataFrame) -> DataFrame:
    """Count trades with invalid spot prices per market.

    Spot prices are invalid if they are missing, not reciprocal, or far from the execution price.
    A market is suspect if more than half of its trades fail at least one of these checks.
    """
    is_missing = F.expr("spot_price_a_in_b <= 0 OR spot_price_b_in_a <= 0")
    spot_cols = ("spot_price_a_in_b", "spot_price_b_in_a")
    # The product is null on overflow, in which case it cannot be close to 1.
    is_reciprocal = F.coalesce(
        F.col("spot_product").between(
            1 - RECIPROCAL_TOLERANCE, 1 + RECIPROCAL_TOLERANCE
        ),
        F.lit(False),
    )
    violations = {
        "missing_spot": is_missing,
        "not_reciprocal": ~is_missing & ~is_reciprocal,
        "off_price": ~is_near_execution_price(spot_cols[0])
        & ~is_near_execution_price(spot_cols[1]),
    }
    flagged = (
        filter_trades(staged, HAS_DIRECTION)
        .withColumn(
            "spot_product", multiply(F.greatest(*spot_cols), F.least(*spot_cols))
        )
        .select("market", *alias_columns(**violations))
    )
    return flagged.groupBy("market").agg(
        F.count("*").alias("trades"),
        *(F.count_if(name).alias(name) for name in violations),
        (2 * F.count_if(F.greatest(*violations)) > F.count("*")).alias("suspect"),
    )


def sol_rate_check(staged: DataFrame, anchors: Anchors) -> DataFrame:
    """Compare the reported SOL rate with the rate implied by SOL/stablecoin swaps, per hour."""
    sells_sol = anchors.is_sol("source_mint")
    buys_sol = anchors.is_sol("destination_mint")
    amount_in = F.col("amount_in")
    amount_out = F.col("amount_out")
    swaps = (
        filter_trades(staged, HAS_TIMESTAMP, "trade_direction IS NULL")
        .where(sells_sol != buys_sol)
        .select(
            *alias_columns(
                hour_start=clock.period_start("block_timestamp", clock.HOUR),
                sol=F.when(sells_sol, amount_in).otherwise(amount_out),
                usd=F.when(sells_sol, amount_out).otherwise(amount_in),
                rate="sol_usd_price",
            )
        )
    )
    has_rate = F.col("rate") > 0
    reported_usd = sum_where(has_rate, as_double("sol") * as_double("rate"))
    hourly_rates = swaps.groupBy("hour_start").agg(
        *alias_columns(
            swaps=F.count("*"),
            implied_rate=ratio(F.sum("usd"), F.sum("sol")),
            reported_rate=ratio(reported_usd, sum_where(has_rate, "sol")),
            missing_rates=F.count_if(~has_rate),
        )
    )
    implied = F.col("implied_rate")
    reported = F.col("reported_rate")
    within_tolerance = at_least(reported, implied * (1 - RATE_TOLERANCE)) & at_least(
        implied * (1 + RATE_TOLERANCE), reported
    )
    return hourly_rates.withColumn("deviates", reported.isNull() | ~within_tolerance)


def spot_price_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets whose reported spot prices are unreliable."""
    return spot_price_audit(Dataset(spark, data_dir).staged)


def sol_rate_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reported SOL rate for each hour. All USD values depend on this rate."""
    dataset = Dataset(spark, data_dir)
    return sol_rate_check(dataset.staged, dataset.anchors)

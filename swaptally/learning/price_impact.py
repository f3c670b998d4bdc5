"""Per-exchange linear regression of the premium that buys pay over the pool price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import at_least, ratio
from swaptally.functions.trades import (
    HAS_LIQUIDITY,
    is_buy,
    filter_trades,
    anchor_side_value,
    token_side_value,
)

MIN_OBSERVATIONS = 30
# Buys that exceed half the pool, or deviate from the pool price by more than this fraction, are
# treated as decoding errors.
MAX_PREMIUM = 0.5


def price_impact_model(staged: DataFrame) -> DataFrame:
    """Fit a least-squares regression of buy premium on size relative to the pool, per exchange.

    The intercept is the base fee and the slope is the price impact.
    """
    anchor_reserve = anchor_side_value("total_liquidity")
    anchor_share = ratio("anchor_amount", anchor_reserve)
    token_share = ratio("token_amount", token_side_value("total_liquidity"))
    buys = (
        filter_trades(staged, HAS_LIQUIDITY)
        .where(is_buy() & (F.col("anchor_amount") * 2 <= anchor_reserve))
        .select(
            "dex", *alias_columns(size=anchor_share, markup=anchor_share / token_share)
        )
    )
    markup = F.col("markup")
    is_valid = at_least(markup, F.lit(1 - MAX_PREMIUM)) & at_least(
        F.lit(1 + MAX_PREMIUM), markup
    )
    # Spark's regression aggregates skip pairs that contain a null.
    observations = buys.select(
        "dex",
        *alias_columns(
            size=F.when(is_valid, F.col("size")), markup=F.when(is_valid, markup)
        ),
    )
    regressions = observations.groupBy("dex").agg(
        *alias_columns(
            observations=F.count("markup"),
            base_fee=F.regr_intercept(markup - 1, "size"),
            impact=F.regr_slope(markup - 1, "size"),
            r_squared=F.regr_r2(markup - 1, "size"),
            determined=_has_variance("size") & _has_variance("markup"),
        )
    )
    return regressions.where(f"determined AND observations >= {MIN_OBSERVATIONS}").drop(
        "determined"
    )


def price_impact_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's base fee and price impact from its buys."""
    return price_impact_model(Dataset(spark, data_dir).staged)


def _has_variance(column: str) -> Column:
    return ~at_least(F.min(column), F.max(column))

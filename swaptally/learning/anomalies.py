"""Anomaly detection that flags likely decoding errors or manipulation before they affect prices.

All measures are log-scaled. A pool's baseline is the rolling median over its active minutes,
which ignores spikes but tracks sustained changes. The SOL rate is compared with the rolling median
across all pools. Quantiles are used because the outliers being detected would inflate a mean and
variance. Estimates for pools with few trades shrink toward a global prior, so every swap is
scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import as_double, or_zero
from swaptally.functions.trades import (
    HAS_LIQUIDITY,
    anchor_side_value,
    token_side_value,
)
from swaptally.models import marts
from swaptally.models.states import TOKEN_STATE
from swaptally.operators.joins import lookup_join
from swaptally.sources.scratch import output_folder
from swaptally.sources.tables import publish

POOL_KEYS = ("market", "other_mint", "anchor_mint")

# Prior spread of each measure: the default for a pool with no history and the minimum for any pool.
POOL_SPREADS = {
    "price": 0.3,
    "slippage": 0.05,
    "size": 1.5,
    "reserves": 0.2,
    "spot_a": 0.4,
    "spot_b": 0.4,
}
RATE_SPREADS = {"sol_rate": 0.03}
MEASURES = (*POOL_SPREADS, *RATE_SPREADS)
ANOMALY_THRESHOLD = 6.0

# These measures compare two values from the same swap and are near 0 in most pools.
_DISCREPANCY_MEASURES = ("slippage", "spot_a", "spot_b")

# A change becomes the new baseline once it lasts more than this many active periods.
_MAX_SPIKE_PERIODS = 2

# Weight of the prior spread, as an equivalent number of observed periods.
_PRIOR_PERIODS = 10

_QUANTILE_ACCURACY = 200
# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_NORMAL_MAD_FACTOR = 0.6745
# Nine decimal places are too imprecise for values below this, or for their reciprocals.
_MIN_RESOLUTION = 1e-8


def fit_pool_baselines(staged: DataFrame) -> DataFrame:
    """Compute each measure's baseline (`low`, `high`, `spread`) per pool and active `minute`."""
    return _rolling_baselines(_with_measures(staged), POOL_KEYS, "minute", POOL_SPREADS)


def fit_rate_baselines(staged: DataFrame) -> DataFrame:
    """Compute the SOL rate baseline per active `hour`. The global window has one row per hour."""
    global_measures = _with_measures(staged).withColumn("scope", F.lit("all"))
    return _rolling_baselines(global_measures, ["scope"], "hour", RATE_SPREADS).drop(
        "scope"
    )


def score_trades(
    staged: DataFrame, pool_baselines: DataFrame, rate_baselines: DataFrame
) -> DataFrame:
    """Add a robust z-score per measure and an anomaly flag to every staged swap.

    `anomaly_score` is the largest absolute z-score, and `reason` names its measure for flagged
    swaps. An empty reserve is always flagged. Null timestamps are treated as the earliest.
    """
    z_scores = {f"{name}_z": _scaled_deviation(name) for name in MEASURES}
    candidates = [
        _anomaly_struct(F.abs(or_zero(f"{name}_z")), name) for name in MEASURES
    ]
    candidates.append(
        _anomaly_struct(
            F.when(F.expr(HAS_LIQUIDITY), 0.0).otherwise(ANOMALY_THRESHOLD),
            "empty reserve",
        )
    )
    is_anomaly = F.col("worst.score") >= ANOMALY_THRESHOLD
    with_baselines = lookup_join(
        _with_measures(staged), pool_baselines, [*POOL_KEYS, "minute"], "left"
    )
    return (
        lookup_join(with_baselines, rate_baselines, ["hour"], "left")
        .withColumns(z_scores)
        .withColumn("worst", F.greatest(*candidates))
        .select(
            *staged.columns,
            *z_scores,
            *alias_columns(
                anomaly_score="worst.score",
                is_anomaly=is_anomaly,
                reason=F.when(is_anomaly, F.col("worst.reason")),
            ),
        )
    )


def trade_anomaly_scores_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each market's rolling baselines, then score every swap against them."""
    return _score_trade_history(spark, data_dir, output_dir).select(
        "signature",
        "instruction_index",
        "market",
        F.col("other_mint").alias("token_mint"),
        "block_timestamp",
        *(f"{name}_z" for name in MEASURES),
        "anomaly_score",
        "is_anomaly",
        "reason",
    )


def screened_token_prices_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the token price mart, excluding anomalous swaps from pricing.

    The mart prices a token at its all-time highest liquidity, so one swap with bad reserves could
    otherwise set the price permanently. Tokens with only flagged swaps are kept without a price.
    """
    quote_columns = ("total_liquidity", "market", "price_in_anchor", "sol_usd_price")
    masked_columns = {
        name: F.when(~F.col("is_anomaly"), F.col(name)) for name in quote_columns
    }
    screened = _score_trade_history(spark, data_dir, output_dir).withColumns(
        masked_columns
    )
    return marts.token_prices(TOKEN_STATE.build(screened))


def _score_trade_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    staged = Dataset(spark, data_dir).staged
    output_path = output_folder(spark, output_dir)
    pool_baselines = publish(fit_pool_baselines(staged), f"{output_path}/market_norms")
    return score_trades(
        staged,
        pool_baselines,
        publish(fit_rate_baselines(staged), f"{output_path}/rate_norms"),
    )


def _with_measures(staged: DataFrame) -> DataFrame:
    """Swaps with their periods and measures; those that need an empty reserve are null."""

    def clamped_log(value: Column) -> Column:
        return F.log(
            F.least(
                F.greatest(value, F.lit(_MIN_RESOLUTION)), F.lit(1 / _MIN_RESOLUTION)
            )
        )

    def spot_price_deviation(column: str) -> Column:
        # Either spot price may be the execution price or its reciprocal.
        return F.abs(clamped_log(as_double(column))) - F.abs(clamped_log(price))

    price = as_double("anchor_amount") / as_double("token_amount")
    log_anchor_reserve = F.log(as_double(anchor_side_value("total_liquidity")))
    log_token_reserve = F.log(as_double(token_side_value("total_liquidity")))
    block_seconds = or_zero(clock.to_seconds("block_timestamp"))
    return staged.withColumns(
        {
            "minute": clock.period_number(block_seconds, clock.MINUTE),
            "hour": clock.period_number(block_seconds, clock.HOUR),
            "price": F.log(price),
            "slippage": F.log(price) - (log_anchor_reserve - log_token_reserve),
            "size": F.log(as_double("anchor_amount")),
            # Swaps move the two reserves in opposite directions and keep their product constant.
            "reserves": (log_anchor_reserve + log_token_reserve) / 2,
            "spot_a": spot_price_deviation("spot_price_a_in_b"),
            "spot_b": spot_price_deviation("spot_price_b_in_a"),
            "sol_rate": clamped_log(as_double("sol_usd_price")),
        }
    )


def _rolling_baselines(
    measures: DataFrame,
    keys: Sequence[str],
    period: str,
    prior_spreads: dict[str, float],
) -> DataFrame:
    """Compute each measure's baseline per key and period from its rolling median.

    The bounds span adjacent periods, so swaps on either side of a level shift are not flagged in
    the period where it occurs. All windows have one row per period, regardless of trade count.
    """
    key_window = Window.partitionBy(*keys)
    median_window = key_window.orderBy(period).rowsBetween(
        -_MAX_SPIKE_PERIODS, _MAX_SPIKE_PERIODS
    )
    adjacent_window = key_window.orderBy(period).rowsBetween(-1, 1)

    def rolling_median(name: str) -> Column:
        values = F.sort_array(F.collect_list(name).over(median_window))
        median = F.get(values, F.shiftright(F.size(values) - 1, 1))
        # Shrink discrepancies toward 0 so a single swap cannot set its own baseline.
        # The weight approaches 1 after a few swaps.
        weight = 1 - F.pow(4, 1 - F.sum("swaps").over(key_window))
        return median * weight if name in _DISCREPANCY_MEASURES else median

    def build_baseline(name: str) -> Column:
        centre = F.col(f"{name}_centre")
        num_periods = F.count(name).over(key_window)
        mad = F.percentile_approx(F.abs(F.col(name) - centre), 0.5, _QUANTILE_ACCURACY)
        excess_spread = F.greatest(
            mad.over(key_window) / _NORMAL_MAD_FACTOR - prior_spreads[name], F.lit(0)
        )
        bounds = alias_columns(
            low=F.min(centre).over(adjacent_window),
            high=F.max(centre).over(adjacent_window),
            spread=prior_spreads[name]
            + excess_spread * num_periods / (num_periods + _PRIOR_PERIODS),
        )
        return F.struct(bounds).alias(f"{name}_norm")

    medians = {
        name: F.percentile_approx(name, 0.5, _QUANTILE_ACCURACY)
        for name in prior_spreads
    }
    return (
        measures.groupBy(*keys, period)
        .agg(*alias_columns(swaps=F.count("*"), **medians))
        .withColumns({f"{name}_centre": rolling_median(name) for name in prior_spreads})
        .select(*keys, period, *map(build_baseline, prior_spreads))
    )


def _scaled_deviation(measure: str) -> Column:
    value = F.col(measure)
    baseline = F.col(f"{measure}_norm")
    return (
        value - F.least(F.greatest(value, baseline["low"]), baseline["high"])
    ) / baseline["spread"]


def _anomaly_struct(score: Column, reason: str) -> Column:
    return F.struct(*alias_columns(score=score, reason=F.lit(reason)))

"""Bot detection based on wallet trading behaviour."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import as_double, ratio
from swaptally.functions.trades import HAS_TRADER, is_buy, filter_trades
from swaptally.learning.classifier import fit_and_score
from swaptally.sources.scratch import output_folder


def wallet_features(staged: DataFrame) -> DataFrame:
    """Compute per-trader features such as token count, size spread, burstiness and daily cycle."""
    block_seconds = clock.to_seconds("block_timestamp")
    trades = filter_trades(staged, HAS_TRADER).withColumns(
        {
            "size": F.log1p(as_double(F.greatest("volume_usd", F.lit(0)))),
            "minute": clock.period_number(block_seconds, clock.MINUTE),
            "clock_angle": block_seconds % clock.DAY * (math.tau / clock.DAY),
        }
    )
    # Small HyperLogLog sketches keep this to one aggregation. Their error is far smaller than the
    # variation between wallets.
    num_tokens, active_minutes = (
        F.approx_count_distinct(name, 0.15) for name in ("token_mint", "minute")
    )
    return trades.groupBy("trader").agg(
        *alias_columns(
            log_trades=F.log(F.count("*")),
            log_tokens=F.log1p(num_tokens),
            log_lifetime=F.log1p(F.max("minute") - F.min("minute")),
            minutes_per_trade=ratio(active_minutes, F.count("minute")),
            daily_rhythm=F.hypot(
                F.avg(F.sin("clock_angle")), F.avg(F.cos("clock_angle"))
            ),
            buy_share=F.count_if(is_buy()) / F.count("*"),
            mean_size=F.avg("size"),
            size_spread=F.stddev_pop("size"),
            instruction_depth=F.expr("avg(log1p(greatest(instruction_index, 0)))"),
        )
    )


def bot_wallet_scores(
    staged: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Predict each wallet's probability of being a bot.

    Labelled wallets whose address ends in a digit form the test set, so the split stays stable as
    labels are added.
    """
    features = wallet_features(staged)
    split = (
        F.when(F.isnull("is_bot"), "unlabelled")
        .when(F.col("trader").rlike(r"[0-9]\z"), "test")
        .otherwise("train")
    )
    examples = features.join(labels, "trader", "left").withColumn("split", split)
    scored = fit_and_score(
        examples, features.drop("trader").columns, "is_bot", "bot_score", model_dir
    )
    return scored.select("trader", "split", "bot_score")


def bot_wallet_scores_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a bot classifier on the labelled wallets and score every wallet."""
    dataset = Dataset(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    return bot_wallet_scores(
        dataset.staged, dataset.wallet_labels, f"{output_path}/bot_classifier"
    )

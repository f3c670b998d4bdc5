"""Source feed audits: missing values, rows dropped in staging, duplicates and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.functions.trades import HAS_TIMESTAMP
from swaptally.models.staging import exchange_name, has_positive_amounts
from swaptally.operators.checks import find_duplicate_values
from swaptally.operators.joins import lookup_join, union_all
from swaptally.operators.ordered import accumulate, before
from swaptally.sources.schemas import SWAP_KEY, TRADE_COLUMNS

LATE_AFTER_SECONDS = clock.HOUR

STAGING_OUTCOMES = ("bad_amount", "no_anchor", "two_anchors", "buys", "sells")


def insert_violations(inserts: DataFrame, anchors: Anchors) -> DataFrame:
    """Report null values, duplicate swaps and unanchored pairs in each raw insert batch."""

    def summarize_violations(
        df: DataFrame, check_name: str, subject: Column, *value_columns: str
    ) -> DataFrame:
        labels = alias_columns(
            check_name=F.lit(check_name),
            subject=subject,
            bad_value=F.concat_ws(":", *value_columns),
        )
        return df.groupBy("batch_id", *labels).agg(
            F.sum("occurrences").alias("failing_rows")
        )

    null_counts = (
        inserts.groupBy("batch_id")
        .agg(*(F.count_if(F.isnull(name)).alias(name) for name in TRADE_COLUMNS))
        .unpivot("batch_id", TRADE_COLUMNS, "column", "occurrences")
        .where("occurrences > 0")
    )
    duplicates = find_duplicate_values(inserts, "batch_id", *SWAP_KEY)
    pair_columns = ("source_mint", "destination_mint")
    unanchored = (
        inserts.dropna(subset=pair_columns)
        .where(
            ~anchors.is_anchor("source_mint") & ~anchors.is_anchor("destination_mint")
        )
        .withColumn("occurrences", F.lit(1))
    )
    return union_all(
        [
            summarize_violations(null_counts, "not_null", F.col("column")),
            summarize_violations(duplicates, "unique", F.lit("swap"), *SWAP_KEY),
            summarize_violations(
                unanchored, "accepted_values", F.lit("pair"), *pair_columns
            ),
        ]
    )


def staging_loss_report(trades: DataFrame, anchors: Anchors) -> DataFrame:
    """Count raw swaps per exchange, assigning each to exactly one of `STAGING_OUTCOMES`.

    Also count the swaps that pass staging without a valid timestamp.
    """
    source_is_anchor = anchors.is_anchor("source_mint")
    destination_is_anchor = anchors.is_anchor("destination_mint")
    outcome = (
        F.when(~has_positive_amounts(), "bad_amount")
        .when(source_is_anchor & destination_is_anchor, "two_anchors")
        .when(source_is_anchor, "buys")
        .when(destination_is_anchor, "sells")
        .otherwise("no_anchor")
    )
    classified = trades.select(
        *alias_columns(
            dex=exchange_name(),
            outcome=outcome,
            time=clock.parse_seconds("block_timestamp"),
        )
    )
    passes_staging = ~F.col("outcome").isin("bad_amount", "no_anchor")
    return classified.groupBy("dex").agg(
        F.count("*").alias("raw_rows"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in STAGING_OUTCOMES
        ),
        F.count_if(passes_staging & F.isnull("time")).alias("untimed"),
    )


def repeated_swaps(trades: DataFrame) -> DataFrame:
    """Find duplicate swaps and report whether their contents match.

    `trades` has the trade columns and a `batch_id` that is null for historical rows. Duplicates
    are compared by a 128-bit digest to avoid shuffling full rows.
    """
    payload_columns = [
        name for name in TRADE_COLUMNS if name not in (*SWAP_KEY, "block_timestamp")
    ]
    digest_columns = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), *payload_columns) for seed in (1, 2)
    }
    versions = (
        trades.where("signature != ''")
        .groupBy(*SWAP_KEY, *alias_columns(**digest_columns), "block_timestamp")
        .agg(*alias_columns(deliveries=F.count("*"), from_inserts=F.count("batch_id")))
    )
    payloads_match = F.least(*(F.min(name) == F.max(name) for name in digest_columns))
    swaps = versions.groupBy(*SWAP_KEY).agg(
        *alias_columns(
            deliveries=F.sum("deliveries"),
            from_inserts=F.sum("from_inserts"),
            versions=F.count("*"),
            only_time_differs=(F.count("*") > 1) & payloads_match,
        )
    )
    return swaps.where("deliveries > 1")


def late_arrival_report(
    staged_history: DataFrame, staged_inserts: DataFrame
) -> DataFrame:
    """Per batch, report arrival delays and count trades behind their market's high watermark."""
    arrivals = staged_inserts.where(HAS_TIMESTAMP).select(
        "batch_id",
        "market",
        "block_timestamp",
        clock.seconds_between("block_timestamp", "inserted_at").alias("delay"),
    )
    watermarks = _prior_high_watermarks(staged_history, arrivals)
    batch_stats = (
        lookup_join(arrivals, watermarks, ["market", "batch_id"])
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                trades=F.count("*"),
                late_trades=F.count_if(F.col("delay") > LATE_AFTER_SECONDS),
                max_delay_seconds=F.max("delay"),
                overtaken_trades=F.count_if(F.expr("block_timestamp < latest_known")),
            )
        )
    )
    return batch_stats.join(_median_delays(arrivals), "batch_id").select(
        "batch_id",
        "trades",
        "late_trades",
        "max_delay_seconds",
        "median_delay_seconds",
        "overtaken_trades",
    )


def insert_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constraint violations in each insert batch before the store's defaults mask them."""
    data = Dataset(spark, data_dir)
    return insert_violations(data.inserts, data.anchors)


def staging_loss_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange, count the raw swaps that staging drops (by reason) and keeps (by type)."""
    data = Dataset(spark, data_dir)
    return staging_loss_report(data.trades, data.anchors)


def repeated_swaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate swaps across the history and the inserts."""
    return repeated_swaps(Dataset(spark, data_dir).trades_with_inserts)


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each insert batch's trades arrive."""
    data = Dataset(spark, data_dir)
    return late_arrival_report(data.staged, data.staged_inserts)


def _prior_high_watermarks(staged_history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per market and batch, return the latest trade time in the history and all prior batches."""
    # Historical rows have a null batch_id, which sorts first.
    all_trades = arrivals.unionByName(
        staged_history.select("market", "block_timestamp"), allowMissingColumns=True
    )
    latest_per_batch = all_trades.groupBy("market", "batch_id").agg(
        F.max("block_timestamp").alias("latest")
    )
    prior_watermark = F.max("latest").over(before(["market"], ["batch_id"]))
    return latest_per_batch.select(
        "market", "batch_id", prior_watermark.alias("latest_known")
    )


def _median_delays(arrivals: DataFrame) -> DataFrame:
    """Compute the exact lower median delay per batch.

    Using a histogram avoids sorting an entire batch in a single task.
    """
    histogram = arrivals.groupBy("batch_id", "delay").agg(F.count("*").alias("reached"))
    batch_sizes = histogram.groupBy("batch_id").agg(F.sum("reached").alias("size"))
    bucketed = histogram.withColumn("hours", F.floor(F.col("delay") / clock.HOUR))
    cumulative = accumulate(
        bucketed, ["batch_id"], "hours", ["delay"], {"reached": F.sum}
    )
    return (
        lookup_join(cumulative, batch_sizes, ["batch_id"])
        .where("2 * reached >= size")
        .groupBy("batch_id")
        .agg(F.min("delay").alias("median_delay_seconds"))
    )

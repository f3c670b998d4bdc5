"""Alerts on jumps and crashes of a token's price between five-minute periods.

A late trade changes its period's price, which can change the alert status of that period and the
next. The job therefore stores per-period totals, partitioned by day, and re-evaluates only the
affected periods after each batch. It reads only the day partitions that the batch touches. Adjacent
periods on other days come from a small state holding each token's first and last period per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swaptally.concurrency import map_concurrently
from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY, at_least, ratio, sum_of_sums
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TOKEN,
    HAS_TIMESTAMP,
    HAS_POSITIVE_VOLUME,
    filter_trades,
)
from swaptally.models.staging import stage_trades
from swaptally.operators.joins import lookup_join
from swaptally.operators.mergeable import State
from swaptally.sources.scratch import Snapshot
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch
from swaptally.streaming.runner import (
    await_all,
    build_feeds,
    replay_folder,
    start_stream,
)

PERIOD_SECONDS = 5 * clock.MINUTE
JUMP_RATIO = 1.5
CRASH_RATIO = 0.5

_PERIOD_KEYS = ("token_mint", "period_start")
_STORED_KEYS = ("day", *_PERIOD_KEYS)
_ALERT_COLUMNS = ("alert", "price_usd", "previous_start", "previous_price_usd")


def _period_contributions(staged: DataFrame) -> DataFrame:
    return filter_trades(
        staged, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN, HAS_POSITIVE_VOLUME
    ).select(
        "token_mint",
        "volume_usd",
        *alias_columns(
            day=clock.date_of("block_timestamp"),
            period_start=clock.period_start("block_timestamp", PERIOD_SECONDS),
            tokens=F.col("token_amount").cast(QUANTITY),
        ),
    )


def _verdict_contributions(verdicts: DataFrame) -> DataFrame:
    # The latest revision takes precedence. A null `alert` retracts earlier revisions.
    return verdicts.select(
        *_STORED_KEYS, F.struct("revision", *_ALERT_COLUMNS).alias("verdict")
    )


def _first_and_last_of_day(periods: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("day", "token_mint")
    start = F.col("period_start")
    is_boundary = (start == F.min(start).over(day_window)) | (
        start == F.max(start).over(day_window)
    )
    return (
        TOKEN_PERIODS.merge(periods)
        .withColumn("edge", is_boundary)
        .where("edge")
        .drop("edge")
    )


TOKEN_PERIODS = State.grouped(
    "token_periods",
    _STORED_KEYS,
    _period_contributions,
    {"volume_usd": sum_of_sums, "tokens": F.sum},
    partition_by=("day",),
)

DAY_BOUNDARY_PERIODS = State(
    "day_edges", _PERIOD_KEYS, _period_contributions, _first_and_last_of_day
)

VERDICTS = State.grouped(
    "price_alerts",
    _STORED_KEYS,
    _verdict_contributions,
    {"verdict": F.max},
    partition_by=("day",),
)


def detect_price_alerts(token_periods: DataFrame) -> DataFrame:
    """Add each period's price, previous price and an `alert` if their ratio is >= 1.5 or <= 0.5."""
    # Skew is bounded: a token has at most twelve periods an hour, regardless of its trade count.
    token_window = Window.partitionBy("token_mint").orderBy("period_start")
    priced = token_periods.withColumn(
        "price_usd", ratio("volume_usd", "tokens")
    ).withColumns(
        {
            "previous_start": F.lag("period_start").over(token_window),
            "previous_price_usd": F.lag("price_usd").over(token_window),
        }
    )
    price = F.col("price_usd")
    previous = F.col("previous_price_usd")
    is_jump = at_least(price, previous * JUMP_RATIO)
    is_crash = at_least(previous * CRASH_RATIO, price)
    return priced.withColumn("alert", F.when(is_jump, "jump").when(is_crash, "crash"))


def active_alerts(verdicts: DataFrame) -> DataFrame:
    """Return the alerts in the `VERDICTS` state that have not been retracted."""
    return (
        verdicts.select(*_PERIOD_KEYS, "verdict.*")
        .where("alert IS NOT NULL")
        .drop("revision")
    )


class AlertTables:
    """State tables for period totals, day boundaries and alert verdicts in one output folder."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.periods = StateTable(spark, output_dir, TOKEN_PERIODS)
        self.edges = StateTable(spark, output_dir, DAY_BOUNDARY_PERIODS)
        self.verdicts = StateTable(spark, output_dir, VERDICTS)

    def start(self, staged: DataFrame) -> None:
        """Initialize any missing tables as empty."""
        self.periods.initialize(staged, backfill=False)
        self.edges.table.create(self.periods.read().schema)
        if not self.verdicts.exists():
            self.verdicts.initialize(
                self._stamped(detect_price_alerts(self.periods.read())), False
            )

    def take(self, contributions: DataFrame, batch: Batch) -> None:
        """Merge a batch into the period totals, then upsert the verdicts that changed."""
        spark = contributions.sparkSession
        period_tables = (self.periods, self.edges)
        with Snapshot(TOKEN_PERIODS.merge(contributions), "changed-periods") as changed:
            map_concurrently(
                spark, lambda table: table.add(changed, batch), period_tables
            )
            self.verdicts.add(VERDICTS.contributions(self.revisions(changed)), batch)

    def revisions(self, changed: DataFrame) -> DataFrame:
        """Return new or updated verdicts for the `changed` periods and their successors."""
        epoch_days = changed.select(F.unix_date("day")).distinct().collect()
        days = [
            F.date_from_unix_date(F.lit(epoch_day))
            for (epoch_day,) in sorted(epoch_days)
        ]
        tokens = changed.select("token_mint").distinct()
        in_changed_day = F.col("day").isin(days)

        def read_filtered(table: StateTable, day_filter: Column) -> DataFrame:
            return table.read(
                lambda df: lookup_join(
                    df.where(day_filter), tokens, tokens.columns, "semi"
                )
            )

        candidates = read_filtered(self.periods, in_changed_day).unionByName(
            read_filtered(self.edges, ~in_changed_day)
        )
        changed_flags = changed.select(*_PERIOD_KEYS, F.lit(True).alias("changed"))
        previous_changed = F.lag("changed").over(
            Window.partitionBy("token_mint").orderBy("period_start")
        )
        evaluated = detect_price_alerts(
            candidates.join(changed_flags, list(_PERIOD_KEYS), "left")
        )
        affected = evaluated.withColumn("follows", previous_changed).where(
            "changed OR follows"
        )

        since_first_changed_day = F.col("day") >= days[0] if days else F.lit(False)
        active = active_alerts(read_filtered(self.verdicts, since_first_changed_day))
        stored = active.select(*_PERIOD_KEYS, F.struct(*_ALERT_COLUMNS).alias("stored"))
        new_alert = F.when(F.isnotnull("alert"), F.struct(*_ALERT_COLUMNS))
        joined = affected.join(stored, list(_PERIOD_KEYS), "left")
        return self._stamped(joined.where(~new_alert.eqNullSafe(F.col("stored"))))

    def _stamped(self, df: DataFrame) -> DataFrame:
        """Add a `revision` higher than any stored one.

        Uses the table version because batch IDs restart with a new checkpoint.
        """
        return df.withColumn(
            "revision", F.lit(self.verdicts.table.version()).cast("bigint")
        )


def maintain_alerts(
    staged: DataFrame, output_dir: str, interval: str | None = None, feed: str = ""
) -> StreamingQuery:
    """Incrementally update the `AlertTables` from a stream of staged trades."""
    tables = AlertTables(staged.sparkSession, output_dir)
    tables.start(staged)
    stream = TOKEN_PERIODS.contributions(staged)
    return start_stream(stream, VERDICTS.name, output_dir, tables.take, interval, feed)


def stream_price_alerts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trades and return the price alerts still active at the end."""
    dataset = Dataset(spark, data_dir)
    folder = replay_folder(spark, output_dir, "trades")
    for feed, trades in build_feeds(dataset, "trades", folder).items():
        await_all(
            [maintain_alerts(stage_trades(trades, dataset.anchors), folder, feed=feed)]
        )
    return active_alerts(StateTable(spark, folder, VERDICTS).read())

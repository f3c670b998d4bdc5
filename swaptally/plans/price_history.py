"""SCD Type 2 history of the token price mart, for reproducing previously served prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import or_zero
from swaptally.models import marts
from swaptally.models.states import TOKEN_STATE
from swaptally.operators.joins import lookup_join
from swaptally.operators.mergeable import State
from swaptally.sources.scratch import Snapshot, output_folder
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Batch
from swaptally.sources.trade_store import (
    list_insert_batches,
    filter_by_batch,
    partition_by_batch,
)

# A change in any of these columns creates a new version. `price_usd` is derived from the others.
_QUOTE_COLUMNS = (
    "best_market",
    "price_sol",
    "max_liquidity",
    "sol_usd_price",
    "price_usd",
)


def _initial_versions(token_state: DataFrame) -> DataFrame:
    null_batch_id = F.lit(None).cast("bigint")
    version_cols = alias_columns(
        version=F.lit(1).cast("bigint"),
        from_batch_id=null_batch_id,
        to_batch_id=null_batch_id,
    )
    return _select_quotes(token_state).select("token_mint", *version_cols, "quote")


# Append-only: a version is closed by adding a row with its `to_batch_id`, never by an update.
PRICE_VERSIONS = State.grouped(
    "price_versions",
    ("token_mint", "version"),
    _initial_versions,
    {"from_batch_id": F.max, "to_batch_id": F.max, "quote": F.max},
)


class PriceHistory:
    """Versioned token prices, with a token state table kept in sync with them."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._tokens = StateTable(
            spark, f"{output_dir}/token_price_history", TOKEN_STATE
        )
        self._versions = StateTable(
            spark, f"{output_dir}/token_price_history", PRICE_VERSIONS
        )

    def start(self, staged: DataFrame) -> None:
        """Backfill each token's first version from the history, unless already initialized."""
        self._tokens.initialize(staged)
        self._versions.initialize(self._tokens.read())

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been applied."""
        return self._versions.holds(batch)

    def take(self, staged: DataFrame, batch: Batch) -> None:
        """Apply the next batch, closing and adding versions for the prices that changed."""
        if self.holds(batch):
            return
        self._tokens.add(TOKEN_STATE.contributions(staged), batch)
        affected_tokens = staged.selectExpr("other_mint AS token_mint").distinct()

        def filter_affected_tokens(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_tokens, ["token_mint"], "left_semi")

        current = self._versions.read(filter_affected_tokens).where(
            "to_batch_id IS NULL"
        )
        new_quotes = _select_quotes(
            self._tokens.read(filter_affected_tokens)
        ).withColumnRenamed("quote", "new_quote")
        changed = new_quotes.join(current, "token_mint", "left").where(
            "NOT new_quote <=> quote"
        )
        batch_id = F.lit(batch.number).cast("bigint")
        with Snapshot(changed, "moved-prices") as changed:
            closed_versions = changed.where("version IS NOT NULL").withColumn(
                "to_batch_id", batch_id
            )
            new_version_cols = {
                "version": or_zero("version") + 1,
                "quote": F.col("new_quote"),
            }
            new_versions = changed.withColumns(
                {**new_version_cols, "from_batch_id": batch_id}
            )
            self._versions.add(closed_versions.unionByName(new_versions), batch)

    def read(self) -> DataFrame:
        """Return one row per token and version, with the batch range in which it was current."""
        return self._versions.read().selectExpr(
            *PRICE_VERSIONS.keys,
            "from_batch_id",
            "to_batch_id",
            "to_batch_id IS NULL AS is_current",
            "quote.*",
        )


def token_price_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the price history, apply pending insert batches and return all versions."""
    dataset = Dataset(spark, data_dir)
    history = PriceHistory(spark, output_folder(spark, output_dir))
    history.start(dataset.staged)
    pending = [
        batch
        for batch in list_insert_batches(dataset.inserts)
        if not history.holds(batch)
    ]
    with partition_by_batch(dataset.staged_inserts, pending) as inserts:
        for batch in pending:
            history.take(filter_by_batch(inserts, batch), batch)
    return history.read()


def _select_quotes(token_state: DataFrame) -> DataFrame:
    return marts.token_prices(token_state).select(
        "token_mint", F.struct(*_QUOTE_COLUMNS).alias("quote")
    )

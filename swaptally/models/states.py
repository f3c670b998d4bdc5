"""All-time aggregate states that feed the marts: per market, token, position and trader.

States use plain columns. A selected trade is stored with its sort keys, and a mean as its sum
and count, so merging two states is exactly equivalent to aggregating all of their trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY, or_zero, sum_of_sums
from swaptally.functions.trades import (
    HAS_TOKEN,
    TRADE_ORDER,
    trade_order_struct,
    is_buy,
    is_sell,
)
from swaptally.operators.mergeable import State, merge_by

# Total volume is null on overflow or if no trade has a volume. Only overflow nulls must propagate.
VOLUME_MERGE_RULES = {"volume_usd": sum_of_sums, "has_volume": F.max}


def volume_contribution() -> list[Column]:
    """Return a trade's contribution to the columns in `VOLUME_MERGE_RULES`."""
    return alias_columns(
        volume_usd=or_zero("volume_usd"), has_volume=F.isnotnull("volume_usd")
    )


def merged_volume() -> Column:
    """Return the total USD volume of a state merged with `VOLUME_MERGE_RULES`."""
    return F.when(F.col("has_volume"), F.col("volume_usd"))


def one_if(condition: Column) -> Column:
    """Return 1 if `condition` is true and 0 otherwise, for conditional counts."""
    return F.when(condition, 1).otherwise(0)


def quantity_if(condition: Column, column: str) -> Column:
    """Return a trade's contribution to a conditional sum of a decimal column with scale 9."""
    return F.when(condition, F.col(column)).otherwise(0).cast(QUANTITY)


def liquidity_sort_key(*value_cols: str) -> Column:
    """Build a struct that sorts by liquidity, then by trade order, then by `value_cols`."""
    return F.struct("total_liquidity", *TRADE_ORDER, *value_cols)


def _insert_batch_id(staged: DataFrame) -> Column:
    """Return the ID of the batch that inserted a trade, or null for historical trades."""
    batch_id = (
        F.col("batch_id")
        if "batch_id" in staged.columns
        else F.lit(None).cast("bigint")
    )
    return batch_id.alias("last_batch_id")


def _market_contributions(staged: DataFrame) -> DataFrame:
    latest = trade_order_struct(
        "source_mint",
        "destination_mint",
        "spot_price_a_in_b",
        "spot_price_b_in_a",
        "sol_usd_price",
        "total_liquidity",
    )
    return staged.select(
        "market",
        *alias_columns(latest=latest, last_updated="block_timestamp"),
        _insert_batch_id(staged),
    )


def _token_contributions(staged: DataFrame) -> DataFrame:
    return staged.where("other_mint IS NOT NULL").select(
        *alias_columns(
            token_mint="other_mint",
            deepest=liquidity_sort_key("market", "price_in_anchor", "sol_usd_price"),
            last_updated="block_timestamp",
        ),
        _insert_batch_id(staged),
    )


def _trader_contributions(staged: DataFrame) -> DataFrame:
    buy, sell = is_buy(), is_sell()
    return staged.where(HAS_TOKEN).select(
        "trader",
        "other_mint",
        *volume_contribution(),
        *alias_columns(
            trade_count=F.lit(1),
            buys=one_if(buy),
            tokens_bought=quantity_if(buy, "token_amount"),
            anchor_spent=quantity_if(buy, "anchor_amount"),
            buy_price_sum=quantity_if(buy, "price_in_anchor"),
            sells=one_if(sell),
            tokens_sold=quantity_if(sell, "token_amount"),
            anchor_received=quantity_if(sell, "anchor_amount"),
            sell_price_sum=quantity_if(sell, "price_in_anchor"),
            first_trade="block_timestamp",
            last_trade="block_timestamp",
        ),
        _insert_batch_id(staged),
    )


def _trader_total_contributions(staged: DataFrame) -> DataFrame:
    return staged.select(
        "trader",
        *volume_contribution(),
        *alias_columns(
            buys=one_if(is_buy()),
            sells=one_if(is_sell()),
            volume_sol=F.col("anchor_amount").cast(QUANTITY),
        ),
    )


# Each market's latest trade.
MARKET_STATE = State.grouped(
    "market_state",
    ("market",),
    _market_contributions,
    {"latest": F.max, "last_updated": F.max, "last_batch_id": F.max},
)

# Each token's all-time highest-liquidity trade and its latest trade timestamp.
TOKEN_STATE = State.grouped(
    "token_state",
    ("token_mint",),
    _token_contributions,
    {"deepest": F.max, "last_updated": F.max, "last_batch_id": F.max},
)

_TRADER_MERGE_RULES = {
    "trade_count": F.sum,
    **VOLUME_MERGE_RULES,
    "buys": F.sum,
    "tokens_bought": F.sum,
    "anchor_spent": F.sum,
    "buy_price_sum": sum_of_sums,
    "sells": F.sum,
    "tokens_sold": F.sum,
    "anchor_received": F.sum,
    "sell_price_sum": sum_of_sums,
    "first_trade": F.min,
    "last_trade": F.max,
    "last_batch_id": F.max,
}

# Running totals per trader and token.
TRADER_STATE = State.grouped(
    "trader_state", ("trader", "other_mint"), _trader_contributions, _TRADER_MERGE_RULES
)

STATES = (MARKET_STATE, TOKEN_STATE, TRADER_STATE)

# Per-trader totals across all tokens, pre-aggregated so statistics lookups avoid scanning trades.
TRADER_TOTALS = State.grouped(
    "trader_stats",
    ("trader",),
    _trader_total_contributions,
    {"buys": F.sum, "sells": F.sum, "volume_sol": F.sum, **VOLUME_MERGE_RULES},
)

# The states a directory must contain to serve all five endpoints.
SERVED_STATES = (*STATES, TRADER_TOTALS)


def trader_state_version(name: str, **column_types: str) -> State:
    """Define a trader state with only the volume and the given columns, cast to the given types."""
    rules = {
        **VOLUME_MERGE_RULES,
        **{column: _TRADER_MERGE_RULES[column] for column in column_types},
    }

    def merge(partial_states_df: DataFrame) -> DataFrame:
        casts = {
            column: F.col(column).cast(column_types[column]) for column in column_types
        }
        return merge_by(partial_states_df, TRADER_STATE.keys, rules).withColumns(casts)

    return State(name, TRADER_STATE.keys, _trader_contributions, merge)

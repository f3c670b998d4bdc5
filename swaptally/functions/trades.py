"""Shared expressions for filtering, ordering and aggregating staged trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import ColumnOrName
from swaptally.functions.decimals import subtract, sum_where

# Many swaps occur in the same second, so break ties down to the instruction index.
TRADE_ORDER = (
    "block_timestamp",
    "ts_nanos",
    "slot",
    "transaction_index",
    "instruction_index",
)

# Predicates for `filter_trades`. The source stores a missing address as an empty string.
HAS_DIRECTION = "trade_direction IS NOT NULL"
HAS_TIMESTAMP = "block_timestamp IS NOT NULL"
HAS_POSITIVE_VOLUME = "volume_usd > 0"
HAS_LIQUIDITY = "total_liquidity_a > 0 AND total_liquidity_b > 0"
HAS_TOKEN = "other_mint != ''"
HAS_TRADER = "trader != ''"
HAS_MARKET = "market != ''"


def filter_trades(staged: DataFrame, *conditions: str) -> DataFrame:
    """Filter staged trades by all SQL conditions and rename `other_mint` to `token_mint`."""
    predicate = " AND ".join(f"({condition})" for condition in conditions)
    return staged.where(predicate).withColumnRenamed("other_mint", "token_mint")


def is_buy() -> Column:
    """Check whether the trader swapped an anchor asset for a token."""
    return F.expr("trade_direction = 'buy'")


def is_sell() -> Column:
    """Check whether the trader swapped a token for an anchor asset."""
    return F.expr("trade_direction = 'sell'")


def token_change() -> Column:
    """Return the signed change in the trader's token balance from a buy or sell."""
    return F.expr("if(trade_direction = 'buy', token_amount, -token_amount)")


def trade_order_struct(*values: ColumnOrName) -> Column:
    """Build a struct that sorts by trade order (null timestamps first), then by `values`.

    Its `max` takes all values from a single trade and breaks ties deterministically.
    """
    return F.struct(*TRADE_ORDER, *values)


def bought_usd() -> Column:
    """Sum the exact USD volume of buys."""
    return sum_where(is_buy(), "volume_usd")


def sold_usd() -> Column:
    """Sum the exact USD volume of sells."""
    return sum_where(is_sell(), "volume_usd")


def net_proceeds_usd() -> Column:
    """Aggregate exact net USD proceeds: sell volume minus buy volume."""
    return subtract(sold_usd(), bought_usd())


def is_near_execution_price(spot_column: str) -> Column:
    """Check whether a spot price is positive and between half and twice the execution price."""
    spot_price = F.col(spot_column)
    execution_price = F.col("price_in_anchor").cast("decimal(29,9)")
    return (
        (spot_price > 0)
        & (spot_price * 2 >= execution_price)
        & (spot_price <= execution_price * 2)
    )


def anchor_side_value(prefix: str) -> Column:
    """Return `<prefix>_a` or `<prefix>_b`, whichever is the anchor side of the pool."""
    return F.when(_anchor_is_side_a(), F.col(f"{prefix}_a")).otherwise(
        F.col(f"{prefix}_b")
    )


def token_side_value(prefix: str) -> Column:
    """Return `<prefix>_a` or `<prefix>_b`, whichever is the token side of the pool."""
    return F.when(_anchor_is_side_a(), F.col(f"{prefix}_b")).otherwise(
        F.col(f"{prefix}_a")
    )


def _anchor_is_side_a() -> Column:
    """Infer whether the anchor is side A, since the feed does not specify it.

    The higher-priced asset has both the smaller traded amount and the smaller reserve.
    """
    return F.expr(
        "(anchor_amount < token_amount) = (total_liquidity_a < total_liquidity_b)"
    )

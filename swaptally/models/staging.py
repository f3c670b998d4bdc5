"""Staging: normalize raw swaps into trades of a token against an anchor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions import clock
from swaptally.functions.anchors import Anchors
from swaptally.functions.decimals import PRODUCT, QUANTITY, divide, multiply
from swaptally.functions.trades import HAS_DIRECTION

STAGED_COLUMNS = (
    "signature",
    "trader",
    "slot",
    "transaction_index",
    "instruction_index",
    "market",
    "dex",
    "source_mint",
    "destination_mint",
    "anchor_mint",
    "other_mint",
    "trade_direction",
    "amount_in",
    "amount_out",
    "anchor_amount",
    "token_amount",
    "price_in_anchor",
    "volume_usd",
    "spot_price_a_in_b",
    "spot_price_b_in_a",
    "sol_usd_price",
    "total_liquidity_a",
    "total_liquidity_b",
    "total_liquidity",
    "total_token_supply_a",
    "total_token_supply_b",
    "block_timestamp",
    "ts_nanos",
)


def has_positive_amounts() -> Column:
    """Check that both the input and output amounts are positive."""
    return F.expr("amount_in > 0 AND amount_out > 0")


def exchange_name() -> Column:
    """Strip the literal quotes that the source feed adds around `dex`."""
    return F.replace("dex", F.lit('"'))


def stage_trades(trades_df: DataFrame, anchors: Anchors, *carried: str) -> DataFrame:
    """Filter to swaps that can be priced, and add direction, execution price and USD volume.

    Anchor-to-anchor swaps are kept, with the source as the anchor, a null direction and a price
    of 0. Swaps are not deduplicated. `carried` lists additional input columns to pass through.
    No shuffle is needed, so this works on both streaming and batch DataFrames.
    """
    src_is_anchor = anchors.is_anchor("source_mint")
    dst_is_anchor = anchors.is_anchor("destination_mint")
    source = F.col("source_mint")
    destination = F.col("destination_mint")
    amount_in = F.col("amount_in")
    amount_out = F.col("amount_out")
    src_is_token = ~src_is_anchor | source.eqNullSafe(destination)

    normalized_df = trades_df.where(
        has_positive_amounts() & (src_is_anchor | dst_is_anchor)
    ).withColumns(
        {
            "dex": exchange_name(),
            "anchor_mint": F.when(src_is_anchor, source).otherwise(destination),
            "other_mint": F.when(src_is_anchor, destination).otherwise(source),
            "trade_direction": F.when(~dst_is_anchor, "buy").when(
                ~src_is_anchor, "sell"
            ),
            "anchor_amount": F.when(src_is_anchor, amount_in).otherwise(amount_out),
            "token_amount": F.when(src_is_token, amount_in).otherwise(amount_out),
            "total_liquidity": F.expr("total_liquidity_a + total_liquidity_b").cast(
                QUANTITY
            ),
            "block_timestamp": clock.parse_seconds("block_timestamp"),
            "ts_nanos": clock.parse_nanos("block_timestamp"),
        }
    )
    price = F.when(
        F.expr(HAS_DIRECTION), divide("anchor_amount", "token_amount")
    ).otherwise(0)
    priced_df = normalized_df.withColumns(
        {
            "price_in_anchor": price,
            "volume_usd": to_usd(F.col("anchor_amount"), anchors),
        }
    )
    return priced_df.selectExpr(*STAGED_COLUMNS, *carried)


def to_usd(amount: Column, anchors: Anchors) -> Column:
    """Convert an anchor amount to its exact USD value, using the trade's own rate for SOL."""
    return F.when(
        anchors.is_sol("anchor_mint"), multiply(amount, "sol_usd_price")
    ).otherwise(amount.cast(PRODUCT))

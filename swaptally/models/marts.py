"""Marts: thin views over the state tables that serve the endpoints.

The metric definitions are deliberately simple. "Market cap" is liquidity times price, columns
named for SOL hold amounts of whichever anchor was traded, and realized PnL is net cash flow.
See `swaptally.analytics` for the stricter counterparts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import ColumnOrName, alias_columns
from swaptally.functions.decimals import (
    PRODUCT,
    QUANTITY,
    as_double,
    as_percent,
    divide,
    multiply,
    net_quantity,
)
from swaptally.models.states import merged_volume
from swaptally.operators.joins import lookup_join

OPEN, CLOSED = "OPEN", "CLOSED"

QUOTE_COLUMNS = ("price_sol", "price_usd", "market_cap_sol", "market_cap_usd")

PNL_COLUMNS = (
    "trader",
    "token_mint",
    "trade_count",
    "total_volume_usd",
    "tokens_bought",
    "tokens_sold",
    "net_tokens",
    "avg_buy_price",
    "avg_sell_price",
    "current_price",
    "realized_pnl_sol",
    "realized_pnl_usd",
    "position_status",
    "first_trade",
    "last_trade",
    "return_percentage",
)


def market_prices(
    market_state: DataFrame, anchors: Anchors, *carried: str
) -> DataFrame:
    """Return each market's latest spot price in SOL and USD, then the `carried` state columns.

    The latest trade's direction determines which spot column is used, so the price may be
    inverted. `analytics.prices.oriented_market_prices` always returns anchor per token.
    """
    latest_cols = alias_columns(
        market="market",
        source_mint="latest.source_mint",
        destination_mint="latest.destination_mint",
        price_a_in_b="latest.spot_price_a_in_b",
        price_b_in_a="latest.spot_price_b_in_a",
        sol_usd_price="latest.sol_usd_price",
        total_liquidity="latest.total_liquidity",
        last_updated="last_updated",
    )
    a_in_b = F.col("price_a_in_b")
    b_in_a = F.col("price_b_in_a")
    src_is_sol = anchors.is_sol("source_mint")
    dst_is_sol = anchors.is_sol("destination_mint")
    stablecoin_price = F.when(anchors.is_anchor("source_mint"), a_in_b).otherwise(
        b_in_a
    )
    return _with_quote(
        market_state.select(*latest_cols, *carried),
        price_sol=F.when(dst_is_sol, a_in_b)
        .when(src_is_sol, b_in_a)
        .otherwise(0)
        .cast(QUANTITY),
        price_usd=F.when(src_is_sol | dst_is_sol, _sol_price_in_usd()).otherwise(
            stablecoin_price.cast(PRODUCT)
        ),
        liquidity="total_liquidity",
        carried=carried,
    )


def token_prices(token_state: DataFrame, *carried: str) -> DataFrame:
    """Return each token's execution price at peak liquidity, then the `carried` state columns.

    `last_updated` tracks the token's latest trade, so it can be much newer than the price.
    """
    peak_liquidity_cols = alias_columns(
        token_mint="token_mint",
        best_market="deepest.market",
        price_in_anchor="deepest.price_in_anchor",
        max_liquidity="deepest.total_liquidity",
        sol_usd_price="deepest.sol_usd_price",
        last_updated="last_updated",
    )
    return _with_quote(
        token_state.select(*peak_liquidity_cols, *carried),
        price_sol=F.col("price_in_anchor"),
        price_usd=_sol_price_in_usd(),
        liquidity="max_liquidity",
        carried=carried,
    )


def pair_prices(market_prices_df: DataFrame, anchors: Anchors) -> DataFrame:
    """Select the currently most liquid market for each unordered pair in `market_prices`."""
    candidate = F.struct(
        F.negative("total_liquidity").alias("shallowness"),
        "market",
        quoted_mint(anchors).alias("mint"),
        "total_liquidity",
        *QUOTE_COLUMNS,
    )
    return (
        market_prices_df.groupBy(*canonical_pair("source_mint", "destination_mint"))
        .agg(*alias_columns(markets=F.count("*"), best=F.min(candidate)))
        .select("mint_a", "mint_b", "markets", "best.*")
        .drop("shallowness")
    )


def trader_positions(trader_state: DataFrame, *carried: str) -> DataFrame:
    """Return totals and unweighted average prices per trader and token."""
    return trader_state.select(
        "trader",
        F.col("other_mint").alias("token_mint"),
        "trade_count",
        merged_volume().alias("total_volume_usd"),
        "tokens_bought",
        "anchor_spent",
        "tokens_sold",
        "anchor_received",
        "first_trade",
        "last_trade",
        divide("buy_price_sum", "buys").alias("avg_buy_price"),
        divide("sell_price_sum", "sells").alias("avg_sell_price"),
        *carried,
    )


def trader_pnl(
    trader_state: DataFrame, token_state: DataFrame, *carried: str
) -> DataFrame:
    """Compute the position, realized PnL and percentage return per trader and token.

    Positions in tokens with no price yet are kept without a valuation. `carried` may include the
    position's `last_batch_id` and the token's `sol_usd_price`.
    """
    positions_df = trader_positions(trader_state, "last_batch_id").withColumns(
        {
            "net_tokens": net_quantity("tokens_bought", "tokens_sold"),
            "realized_pnl_sol": net_quantity("anchor_received", "anchor_spent"),
        }
    )
    prices_df = token_state.selectExpr(
        "token_mint",
        "deepest.price_in_anchor AS current_price",
        "deepest.sol_usd_price",
    )
    pnl_df = lookup_join(positions_df, prices_df, ["token_mint"], "left").withColumns(
        {
            "realized_pnl_usd": multiply("realized_pnl_sol", "sol_usd_price"),
            "position_status": F.when(F.col("net_tokens") == 0, CLOSED).otherwise(OPEN),
            "price_gain": net_quantity("current_price", "avg_buy_price"),
        }
    )
    return pnl_df.withColumn("return_percentage", _return_percentage()).selectExpr(
        *PNL_COLUMNS, *carried
    )


def trader_stats(trader_totals: DataFrame) -> DataFrame:
    """Return buy and sell counts and volumes per trader. Anchor-to-anchor swaps add volume only."""
    return trader_totals.select(
        "trader", "buys", "sells", "volume_sol", merged_volume().alias("volume_usd")
    )


def quoted_mint(anchors: Anchors) -> Column:
    """Return the mint that a `market_prices` row quotes: the side opposite its anchor."""
    return F.when(
        anchors.is_anchor("source_mint"), F.col("destination_mint")
    ).otherwise(F.col("source_mint"))


def canonical_pair(first: ColumnOrName, second: ColumnOrName) -> list[Column]:
    """Return two mints in ascending order as `mint_a` and `mint_b`. Nulls are preserved."""
    sorted_mints = F.sort_array(F.array(first, second))
    return alias_columns(mint_a=sorted_mints[0], mint_b=sorted_mints[1])


def _sol_price_in_usd() -> Column:
    return multiply("price_sol", "sol_usd_price")


def _with_quote(
    df: DataFrame,
    price_sol: Column,
    price_usd: Column,
    liquidity: str,
    carried: tuple[str, ...],
) -> DataFrame:
    """Add `QUOTE_COLUMNS` before `carried`. The USD cap is a double, as it would need scale 27."""
    leading_cols = [name for name in df.columns if name not in carried]
    market_caps = {
        "market_cap_sol": multiply(liquidity, "price_sol"),
        "market_cap_usd": as_double(liquidity) * as_double("price_usd"),
    }
    priced_df = df.withColumn("price_sol", price_sol).withColumn("price_usd", price_usd)
    return priced_df.withColumns(market_caps).selectExpr(
        *leading_cols, *QUOTE_COLUMNS, *carried
    )


def _return_percentage() -> Column:
    has_prices = F.expr("avg_buy_price > 0 AND current_price > 0")
    return F.when(
        has_prices, as_percent(divide("price_gain", "avg_buy_price"))
    ).otherwise(0)

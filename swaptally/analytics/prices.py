"""Price and valuation analytics, stricter than the marts: anchor-quoted, converted, live, as-of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions import clock
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import (
    as_double,
    divide,
    multiply,
    quotient_sort_key,
    ratio,
    sum_of_sums,
)
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_LIQUIDITY,
    HAS_TOKEN,
    HAS_TIMESTAMP,
    HAS_POSITIVE_VOLUME,
    trade_order_struct,
    is_near_execution_price,
    filter_trades,
    anchor_side_value,
    token_side_value,
)
from swaptally.models.staging import has_positive_amounts, to_usd
from swaptally.operators.graphs import propagate_from_seeds
from swaptally.operators.ordered import as_of_join
from swaptally.sources.scratch import materialize


def oriented_market_prices(staged: DataFrame) -> DataFrame:
    """Return each market's latest spot price as anchor per token, whichever side the anchor is on.

    Uses the reported spot price closest to the latest execution price. Falls back to the
    execution price if neither spot price is within a factor of two of it.
    """
    a_in_b = "spot_price_a_in_b"
    b_in_a = "spot_price_b_in_a"
    trade = trade_order_struct(
        "token_mint", "anchor_mint", "price_in_anchor", a_in_b, b_in_a
    )
    latest_trades = (
        filter_trades(staged, HAS_DIRECTION)
        .groupBy("market")
        .agg(F.max(trade).alias("trade"))
    )
    a_in_range = is_near_execution_price(a_in_b)
    b_in_range = is_near_execution_price(b_in_a)
    price_source = (
        F.when(
            a_in_range
            & (~b_in_range | _is_closer_or_equal(a_in_b, b_in_a, "price_in_anchor")),
            "a_in_b",
        )
        .when(b_in_range, "b_in_a")
        .otherwise("execution")
    )
    with_price_source = latest_trades.select("market", "trade.*").withColumn(
        "price_source", price_source
    )
    price = (
        F.when(F.col("price_source") == "a_in_b", F.col(a_in_b))
        .when(F.col("price_source") == "b_in_a", F.col(b_in_a))
        .otherwise(F.col("price_in_anchor"))
    )
    return with_price_source.select(
        "market",
        "token_mint",
        "anchor_mint",
        *alias_columns(execution_price="price_in_anchor", oriented_price=price),
        "price_source",
        *alias_columns(traded_at="block_timestamp"),
    )


def trade_values(staged: DataFrame, anchors: Anchors) -> DataFrame:
    """Return each trade's exact value in SOL and USD, using the trade's own SOL/USD rate."""
    value_sol = F.when(anchors.is_sol("anchor_mint"), F.col("anchor_amount")).otherwise(
        divide("anchor_amount", "sol_usd_price")
    )
    return staged.select(
        "signature",
        "instruction_index",
        "trader",
        "market",
        "anchor_mint",
        "anchor_amount",
        *alias_columns(value_sol=value_sol, value_usd="volume_usd"),
    )


def token_live_valuation(staged: DataFrame, anchors: Anchors) -> DataFrame:
    """Return each token's USD price and supply-based market cap in its currently deepest market."""
    reserve = F.col("anchor_reserve")
    liquidity = F.coalesce(
        as_double(to_usd(reserve, anchors)),
        as_double(reserve) * as_double("sol_usd_price"),
    )
    quote = trade_order_struct(
        *alias_columns(
            liquidity_usd=liquidity,
            price_usd=ratio("volume_usd", "token_amount"),
            supply=token_side_value("total_token_supply"),
        )
    )
    latest_quotes = (
        filter_trades(staged, HAS_DIRECTION, HAS_POSITIVE_VOLUME, HAS_LIQUIDITY)
        .withColumn("anchor_reserve", anchor_side_value("total_liquidity"))
        .groupBy("token_mint", "market")
        .agg(F.max(quote).alias("quote"))
    )
    deepest_market = F.min(
        F.struct(F.negative("quote.liquidity_usd"), "market", "quote")
    )
    return (
        latest_quotes.groupBy("token_mint")
        .agg(*alias_columns(markets=F.count("*"), deepest=deepest_market))
        .selectExpr(
            "token_mint",
            "deepest.market",
            "markets",
            "deepest.quote.liquidity_usd",
            "deepest.quote.price_usd",
            "deepest.quote.supply",
            "deepest.quote.supply * deepest.quote.price_usd AS market_cap_usd",
            "deepest.quote.block_timestamp AS traded_at",
        )
    )


def price_at_request_time(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Join each token price request to the token's latest trade as of the request time, if any."""
    trade = trade_order_struct("market", "anchor_mint", "price_in_anchor")
    latest_per_second = (
        filter_trades(staged, HAS_DIRECTION, HAS_TIMESTAMP)
        .groupBy(
            *alias_columns(
                mint="token_mint", second=clock.to_seconds("block_timestamp")
            )
        )
        .agg(F.max(trade).alias("trade"))
        .selectExpr(
            "mint",
            "second",
            "trade.market",
            "trade.anchor_mint",
            "trade.price_in_anchor",
            "trade.block_timestamp AS traded_at",
        )
    )
    price_requests = requests.where("endpoint = 'token_price'").select(
        "request_id", "mint", clock.to_seconds("requested_at").alias("second")
    )
    return as_of_join(price_requests, latest_per_second, ["mint"], "second").select(
        "request_id",
        "market",
        "anchor_mint",
        "price_in_anchor",
        "traded_at",
        (F.col("second") - clock.to_seconds("traded_at")).alias("age_seconds"),
    )


def cross_market_spreads(staged: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced markets per token and minute, if several traded it."""
    market_prices = (
        filter_trades(
            staged, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN, HAS_POSITIVE_VOLUME
        )
        .withColumn("minute_start", clock.period_start("block_timestamp", clock.MINUTE))
        .groupBy("token_mint", "minute_start", "market")
        .agg(
            *alias_columns(
                volume_usd=F.try_sum("volume_usd"), tokens=F.sum("token_amount")
            )
        )
        .withColumn("price", ratio("volume_usd", "tokens"))
        # Doubles cannot distinguish very close prices or guarantee that equal prices tie.
        .withColumn("digits", quotient_sort_key("volume_usd", "tokens"))
    )
    descending_sort_key = F.transform("digits", lambda digit: -digit)
    spreads = market_prices.groupBy("token_mint", "minute_start").agg(
        *alias_columns(
            markets=F.count("*"),
            cheapest_market=F.min(F.struct("digits", "market"))["market"],
            dearest_market=F.min(F.struct(descending_sort_key, "market"))["market"],
            low_price_usd=F.min("price"),
            high_price_usd=F.max("price"),
            price_ratio=F.max("price") / F.min("price"),
            volume_usd=sum_of_sums("volume_usd"),
        )
    )
    return spreads.where("markets >= 2")


def routed_token_prices(trades: DataFrame, anchors: Anchors) -> DataFrame:
    """Price each mint in USD along its shortest path of traded pairs to an anchor.

    Each hop prefers the pair with the most swaps and uses the rate from that pair's latest slot.
    """
    swaps = trades.where(has_positive_amounts()).where(
        "source_mint != '' AND destination_mint != '' AND source_mint != destination_mint"
    )
    edges = materialize(_exchange_rates(swaps), "pairs")
    mints = edges.selectExpr("source AS node").distinct()
    sol_rate = edges.select(
        F.max("latest_sol_rate")["sol_usd_price"].cast("double")
    ).first()[0]
    seeds = mints.where(anchors.is_anchor("node")).withColumn(
        "value", F.when(anchors.is_sol("node"), F.lit(sol_rate)).otherwise(1.0)
    )
    return mints.join(
        propagate_from_seeds(seeds, edges.drop("latest_sol_rate")), "node", "left"
    ).selectExpr("node AS mint", "hops", "via AS via_mint", "value AS price_usd")


def oriented_market_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest spot price as anchor per token."""
    return oriented_market_prices(Dataset(spark, data_dir).staged)


def trade_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every trade in both SOL and USD, regardless of its anchor."""
    dataset = Dataset(spark, data_dir)
    return trade_values(dataset.staged, dataset.anchors)


def token_live_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each token in USD using the market with the highest current liquidity."""
    dataset = Dataset(spark, data_dir)
    return token_live_valuation(dataset.staged, dataset.anchors)


def price_at_request_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the point-in-time price for each token price request."""
    dataset = Dataset(spark, data_dir)
    return price_at_request_time(dataset.requests, dataset.staged)


def cross_market_spreads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's per-minute price spread across markets."""
    return cross_market_spreads(Dataset(spark, data_dir).staged)


def routed_token_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all tokens, including those that never trade against an anchor."""
    dataset = Dataset(spark, data_dir)
    return routed_token_prices(dataset.trades, dataset.anchors)


def _is_closer_or_equal(first: str, second: str, target: str) -> Column:
    """Check whether `first` is at least as close to `target` as `second` is, by ratio.

    The comparison is exact unless the products overflow.
    """
    high_1 = F.greatest(first, target)
    low_1 = F.least(first, target)
    high_2 = F.greatest(second, target)
    low_2 = F.least(second, target)
    return F.coalesce(
        multiply(high_1, low_2) <= multiply(high_2, low_1),
        ratio(high_1, low_1) <= ratio(high_2, low_2),
    )


def _exchange_rates(swaps: DataFrame) -> DataFrame:
    """Return the swap count and latest price of `target` in `source` per pair and direction."""
    sides = F.sort_array(
        F.array(
            F.struct(*alias_columns(mint="source_mint", amount="amount_in")),
            F.struct(*alias_columns(mint="destination_mint", amount="amount_out")),
        )
    )
    slot_totals = (
        swaps.withColumn("sides", sides)
        .groupBy(
            F.expr("sides[0].mint AS mint_a"), F.expr("sides[1].mint AS mint_b"), "slot"
        )
        .agg(
            F.expr("count(*) AS swaps"),
            F.expr("sum(sides[0].amount) AS amount_a"),
            F.expr("sum(sides[1].amount) AS amount_b"),
            F.expr("max(sol_usd_price) AS sol_usd_price"),
        )
    )
    pairs = slot_totals.groupBy("mint_a", "mint_b").agg(
        F.expr("sum(swaps) AS strength"),
        F.expr("max_by(amount_a, slot) AS amount_a"),
        F.expr("max_by(amount_b, slot) AS amount_b"),
        F.expr(
            "max(if(sol_usd_price > 0, struct(slot, sol_usd_price), NULL)) AS latest_sol_rate"
        ),
    )
    directed_edges = F.array(
        F.struct(
            *alias_columns(
                source="mint_a", target="mint_b", factor=ratio("amount_a", "amount_b")
            )
        ),
        F.struct(
            *alias_columns(
                source="mint_b", target="mint_a", factor=ratio("amount_b", "amount_a")
            )
        ),
    )
    return pairs.select(F.inline(directed_edges), "strength", "latest_sol_rate")

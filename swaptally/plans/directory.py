"""The market (pool) directory, inferred from swaps because the feed does not provide one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import or_zero
from swaptally.functions.trades import HAS_MARKET
from swaptally.models.staging import exchange_name
from swaptally.operators.joins import lookup_join
from swaptally.sources.scratch import materialize, output_folder
from swaptally.sources.tables import publish

_PAIR_COLUMNS = ["mint_a", "mint_b"]
_MODE_COLUMNS = ["vault_a", "vault_b", "dex"]


def market_directory(trades: DataFrame, anchors: Anchors) -> DataFrame:
    """Return each market's most frequent pair, vaults and exchange; ties go to the smallest value.

    `conflicting_swaps` counts swaps with a different pair; `pair_markets` counts markets per pair.
    """
    attribute_counts = materialize(_count_market_attributes(trades), "market-claims")
    pair_counts = attribute_counts.groupBy("market", *_PAIR_COLUMNS).agg(
        F.sum("swaps").alias("swaps")
    )
    has_pair = F.isnotnull("mint_a")
    top_pair = F.min(
        F.when(has_pair, F.struct(-F.col("swaps"), *_PAIR_COLUMNS, "swaps"))
    )
    markets = pair_counts.groupBy("market").agg(
        *alias_columns(
            mint_a=top_pair["mint_a"],
            mint_b=top_pair["mint_b"],
            swaps=F.sum("swaps"),
            conflicting_swaps=or_zero(
                F.sum(F.when(has_pair, F.col("swaps"))) - top_pair["swaps"]
            ),
        )
    )
    markets_per_pair = markets.groupBy(_PAIR_COLUMNS).agg(
        F.count("*").alias("pair_markets")
    )
    is_anchored = (
        anchors.is_anchor("mint_a") | anchors.is_anchor("mint_b")
    ).eqNullSafe(True)
    enriched = markets.join(
        _most_frequent_attributes(attribute_counts, markets), "market", "left"
    )
    count_cols = ["swaps", "conflicting_swaps", "pair_markets"]
    return lookup_join(enriched, markets_per_pair, _PAIR_COLUMNS, "left").select(
        "market",
        *_PAIR_COLUMNS,
        *_MODE_COLUMNS,
        is_anchored.alias("anchored"),
        *count_cols,
    )


def market_directory_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each market's token pair, vaults and exchange, sorted by market."""
    dataset = Dataset(spark, data_dir)
    directory = market_directory(dataset.trades, dataset.anchors).orderBy("market")
    return publish(directory, f"{output_folder(spark, output_dir)}/market_directory")


def _count_market_attributes(trades: DataFrame) -> DataFrame:
    """Count swaps by market, token pair, vaults and exchange. This is the only scan of `trades`."""
    sides = F.array(
        F.struct(alias_columns(mint="source_mint", vault="source_vault")),
        F.struct(alias_columns(mint="destination_mint", vault="destination_vault")),
    )
    has_pair = "source_mint != '' AND destination_mint != '' AND source_mint != destination_mint"
    sorted_sides = F.when(F.expr(has_pair), F.sort_array(sides))
    attributes = alias_columns(
        mint_a=sorted_sides[0]["mint"],
        mint_b=sorted_sides[1]["mint"],
        vault_a=sorted_sides[0]["vault"],
        vault_b=sorted_sides[1]["vault"],
        dex=exchange_name(),
    )
    return (
        trades.where(HAS_MARKET)
        .groupBy("market", *attributes)
        .agg(F.count("*").alias("swaps"))
    )


def _most_frequent_attributes(
    attribute_counts: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return each market's most frequent exchange and, among swaps matching its pair, vaults."""
    market_pairs = markets.select("market", *_PAIR_COLUMNS, F.lit(True).alias("agrees"))
    value_counts = (
        lookup_join(attribute_counts, market_pairs, ["market", *_PAIR_COLUMNS], "left")
        .unpivot(["market", "agrees", "swaps"], _MODE_COLUMNS, "field", "value")
        .where("value != '' AND (agrees OR field = 'dex')")
        .groupBy("market", "field", "value")
        .agg(F.sum("swaps").alias("swaps"))
    )
    sort_key = F.struct(-F.col("swaps"), "value")
    modes = {
        name: F.min(F.when(F.col("field") == name, sort_key))["value"]
        for name in _MODE_COLUMNS
    }
    return value_counts.groupBy("market").agg(*alias_columns(**modes))

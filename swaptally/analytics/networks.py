"""Network analytics: swap routes, wallet clusters, trader similarity and token rotations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import QUANTITY, or_zero, sum_of_sums
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TOKEN,
    HAS_TRADER,
    HAS_TIMESTAMP,
    TRADE_ORDER,
    is_buy,
    filter_trades,
)
from swaptally.models.staging import has_positive_amounts
from swaptally.operators.graphs import connected_components, page_rank
from swaptally.operators.joins import lookup_join
from swaptally.operators.ordered import SLICE, slice_hot_keys, filter_hot_key_rows
from swaptally.operators.similarity import find_similar_sets
from swaptally.sources.scratch import materialize

MIN_SIMILARITY = Fraction(1, 2)
MIN_TOKENS_COMPARED = 5


def swap_routes(trades_df: DataFrame) -> DataFrame:
    """Classify a trader's swaps in one transaction as a route, arbitrage cycle or unlinked legs."""
    leg = F.struct("source_mint", "destination_mint", "amount_in", "amount_out")
    # Legs are deduplicated first, so each list has at most one per instruction of a transaction.
    path = F.sort_array(F.collect_list(F.struct("instruction_index", "leg")))["leg"]
    swaps_df = trades_df.where(has_positive_amounts()).where("signature != ''")
    routes_df = (
        _filter_multi_value_groups(
            swaps_df, ["signature", "trader"], "instruction_index"
        )
        .groupBy("signature", "trader", "instruction_index")
        .agg(F.min(leg).alias("leg"))
        .groupBy("signature", "trader")
        .agg(path.alias("path"))
        .withColumn("legs", F.array_size("path"))
        .where("legs >= 2")
    )
    first_leg = F.element_at("path", 1)
    last_leg = F.element_at("path", -1)
    is_linked = F.expr(
        "slice(path.source_mint, 2, legs) = slice(path.destination_mint, 1, legs - 1)"
    )
    is_cycle = is_linked & (first_leg["source_mint"] == last_leg["destination_mint"])
    return routes_df.select(
        "signature",
        "trader",
        "legs",
        *alias_columns(
            mints=F.array_prepend("path.destination_mint", first_leg["source_mint"]),
            kind=F.when(is_cycle, "cycle")
            .when(is_linked, "route")
            .otherwise("unlinked"),
            amount_in=first_leg["amount_in"],
            amount_out=last_leg["amount_out"],
            gain=F.when(is_cycle, last_leg["amount_out"] - first_leg["amount_in"]).cast(
                QUANTITY
            ),
        ),
    )


def wallet_clusters(trades_df: DataFrame, trader_pnl_df: DataFrame) -> DataFrame:
    """Cluster wallets transitively by shared transactions and sum realized USD PnL per cluster."""
    signatures_df = filter_trades(trades_df, HAS_TRADER, "signature != ''").selectExpr(
        "signature", "trader AS source"
    )
    signers_df = materialize(
        _filter_multi_value_groups(signatures_df, ["signature"], "source").distinct(),
        "co-signers",
    )
    # Link each wallet to the transaction's minimum wallet address to avoid generating all pairs.
    min_signers_df = signers_df.groupBy("signature").agg(
        F.min("source").alias("target")
    )
    components_df = connected_components(
        lookup_join(signers_df, min_signers_df, ["signature"])
    )
    wallet_pnl_df = (
        trades_df.select("trader")
        .unionByName(
            trader_pnl_df.select("trader", "realized_pnl_usd"), allowMissingColumns=True
        )
        .where(HAS_TRADER)
        .groupBy("trader")
        .agg(F.try_sum(or_zero("realized_pnl_usd")).alias("pnl_usd"))
    )
    members_df = materialize(
        wallet_pnl_df.join(
            components_df.withColumnRenamed("node", "trader"), "trader", "left"
        ).select("trader", "pnl_usd", F.coalesce("root", "trader").alias("cluster_id")),
        "cluster-members",
    )
    clusters_df = members_df.groupBy("cluster_id").agg(
        *alias_columns(
            cluster_size=F.count("*"), cluster_pnl_usd=sum_of_sums("pnl_usd")
        )
    )
    return lookup_join(members_df, clusters_df, ["cluster_id"]).select(
        "trader", *clusters_df.columns
    )


def similar_traders(staged_df: DataFrame) -> DataFrame:
    """Find all wallet pairs with five or more tokens each that share at least half their tokens."""
    trader_tokens_df = filter_trades(
        staged_df, HAS_DIRECTION, HAS_TRADER, HAS_TOKEN
    ).selectExpr("trader AS owner", "token_mint AS item")
    return find_similar_sets(
        trader_tokens_df, MIN_SIMILARITY, MIN_TOKENS_COMPARED
    ).selectExpr(
        "owner_a AS trader_a",
        "owner_b AS trader_b",
        "shared AS shared_tokens",
        "similarity",
    )


def token_rotation_rank(staged_df: DataFrame) -> DataFrame:
    """Compute token PageRank over rotations: a sell directly followed by a buy of another token."""
    order_cols = [*TRADE_ORDER, "is_buy", "token_mint"]
    trades_df = filter_trades(
        staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TRADER, HAS_TOKEN
    ).withColumn("is_buy", is_buy())
    sliced_df = slice_hot_keys(
        trades_df.select("trader", *order_cols), ["trader"], order_cols
    )
    transitions_df = materialize(
        _count_token_transitions(sliced_df, order_cols), "rotations"
    )
    rotations_df = transitions_df.where("source IS NOT NULL")
    endpoints_df = transitions_df.selectExpr(
        "stack(2, target, nvl2(source, weight, 0L), 0L, source, 0L, weight) AS (node, in, out)"
    )
    degrees_df = (
        endpoints_df.where("node IS NOT NULL")
        .groupBy("node")
        .agg(*alias_columns(rotations_in=F.sum("in"), rotations_out=F.sum("out")))
    )
    scores_df = page_rank(degrees_df.select("node"), rotations_df)
    return degrees_df.join(scores_df.hint("merge"), "node").withColumnRenamed(
        "node", "token_mint"
    )


def swap_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct routes from multi-swap transactions and find arbitrage cycles and their gains."""
    return swap_routes(Dataset(spark, data_dir).trades)


def wallet_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets that trade in the same transactions and so likely share an owner."""
    dataset = Dataset(spark, data_dir)
    return wallet_clusters(dataset.trades, dataset.models.trader_pnl)


def similar_traders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that trade nearly the same tokens, a sign of copy trading or a common owner."""
    return similar_traders(Dataset(spark, data_dir).staged)


def token_rotation_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tokens by how traders rotate into them after selling others."""
    return token_rotation_rank(Dataset(spark, data_dir).staged)


def _filter_multi_value_groups(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Keep rows whose group has more than one distinct value of `column`.

    Such groups are rare. They are detected with 64-bit hashes to avoid sorting long signatures.
    """
    hashed_df = df.withColumn("_group", F.xxhash64(*keys))
    value_hash = F.xxhash64(column)
    groups_df = hashed_df.groupBy("_group").agg(
        (F.min(value_hash) != F.max(value_hash)).alias("varied")
    )
    multi_value_df = materialize(
        groups_df.where("varied").select("_group"), "varied-groups"
    )
    return lookup_join(hashed_df, multi_value_df, ["_group"], "left_semi").drop(
        "_group"
    )


def _count_token_transitions(
    sliced_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Count trades by token (`target`) and the token rotated out of (`source`, null if none)."""
    sold_token = F.expr("if(is_buy, NULL, token_mint)")
    slice_window = Window.partitionBy("trader", SLICE).orderBy(*order_cols)
    within_slice_df = sliced_df.select(
        "is_buy",
        "token_mint",
        F.lag(sold_token).over(slice_window).alias("sold_before"),
    )

    # Handle slice boundaries by pairing each slice's first trade with the previous slice's last.
    trade = F.struct(*order_cols, sold_token.alias("sold"))
    trader_window = Window.partitionBy("trader").orderBy(SLICE)
    cross_slice_df = (
        filter_hot_key_rows(sliced_df)
        .groupBy("trader", SLICE)
        .agg(*alias_columns(first=F.min(trade), last=F.max(trade)))
        .select(
            "first.is_buy",
            "first.token_mint",
            F.lag("last.sold").over(trader_window).alias("sold_before"),
        )
    )
    source = F.expr("if(is_buy, nullif(sold_before, token_mint), NULL)")
    grouped_transitions = within_slice_df.unionByName(cross_slice_df).groupBy(
        alias_columns(source=source, target="token_mint")
    )
    return grouped_transitions.agg(F.count("*").alias("weight"))

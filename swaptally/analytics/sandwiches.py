"""Sandwich attack detection: a trader's buy and sell in one block, around other traders' buys.

Attackers are never joined to victims. The buys between two transactions are computed as a
difference of running totals, and `count_nested` deduplicates victims who bought more than once.
Each window partition has one row per transaction in a block, so a few thousand rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import (
    PARTS,
    from_parts,
    reduce_precision,
    or_zero,
    subtract,
    summable_parts,
)
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_MARKET,
    HAS_TRADER,
    bought_usd,
    is_buy,
    is_sell,
    filter_trades,
    sold_usd,
)
from swaptally.operators.intervals import count_nested
from swaptally.operators.joins import lookup_join
from swaptally.operators.mergeable import merge_by
from swaptally.operators.ordered import before, so_far
from swaptally.sources.scratch import materialize

_BLOCK_KEYS = ("market", "slot")
_PARTICIPANT_KEYS = (*_BLOCK_KEYS, "trader")
_INDEX_COLUMN = "transaction_index"
_TOTAL_COLUMNS = ("buys", *(f"bought_usd_{part}" for part in PARTS))


def sandwich_trades(staged: DataFrame) -> DataFrame:
    """Return the traders whose first buy and last sell in a block enclose other traders' buys."""
    orders = materialize(_orders_in_candidate_blocks(staged), "block-orders")
    candidates = materialize(_find_sandwich_candidates(orders), "brackets")
    previous_buy = F.lag(_INDEX_COLUMN).over(
        Window.partitionBy(*_PARTICIPANT_KEYS).orderBy(_INDEX_COLUMN)
    )
    repeat_buys = orders.where("buys > 0").select(
        *_BLOCK_KEYS, *alias_columns(start=previous_buy, end=_INDEX_COLUMN)
    )
    repeat_counts = count_nested(
        candidates, repeat_buys.where("start IS NOT NULL"), _BLOCK_KEYS
    )
    return lookup_join(
        candidates, repeat_counts, [*_BLOCK_KEYS, "start", "end"]
    ).selectExpr(
        *_PARTICIPANT_KEYS,
        "start AS front_index",
        "end AS back_index",
        "buys_inside - nested - least(own_buys_inside, 1) AS victims",
        "victim_volume_usd",
        "profit_usd",
    )


def sandwich_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traders who buy just before and sell just after other traders' buys."""
    return sandwich_trades(Dataset(spark, data_dir).staged)


def _orders_in_candidate_blocks(staged: DataFrame) -> DataFrame:
    """Aggregate by trader and transaction, in blocks with multiple buys and a sell after a buy."""
    trades = filter_trades(staged, HAS_DIRECTION, HAS_MARKET, HAS_TRADER)
    sell_follows_buy = F.min(_index_if(is_buy())) < F.max(_index_if(is_sell()))
    is_candidate = (F.count_if(is_buy()) > 1) & sell_follows_buy
    candidate_blocks = (
        trades.groupBy(*_BLOCK_KEYS)
        .agg(is_candidate.alias("contested"))
        .where("contested")
    )
    swaps = (
        lookup_join(
            trades, materialize(candidate_blocks, "blocks"), _BLOCK_KEYS, "left_semi"
        )
        .groupBy(
            *_PARTICIPANT_KEYS, _INDEX_COLUMN, "instruction_index", "trade_direction"
        )
        .agg(F.max("volume_usd").alias("volume_usd"))
    )
    return swaps.groupBy(*_PARTICIPANT_KEYS, _INDEX_COLUMN).agg(
        *alias_columns(
            buys=F.bool_or(is_buy()).cast("int"),
            sells=F.bool_or(is_sell()).cast("int"),
            bought_usd=bought_usd(),
            sold_usd=sold_usd(),
        )
    )


def _find_sandwich_candidates(orders: DataFrame) -> DataFrame:
    """Return the first buy, last sell and intervening buy totals for each block and trader."""

    def victim_volume_part(part: str) -> Column:
        total_volume, own_volume = (
            _total_between_legs(scope, f"bought_usd_{part}", part)
            for scope in ("all", "own")
        )
        return total_volume - own_volume

    orders = orders.withColumns(summable_parts("bought_usd"))
    trader_window = Window.partitionBy(*_PARTICIPANT_KEYS)
    legs = (
        _with_running_buys(orders, _PARTICIPANT_KEYS, "own")
        .withColumn("start", F.min(_index_if(F.col("buys") > 0)).over(trader_window))
        .withColumn("end", F.max(_index_if(F.col("sells") > 0)).over(trader_window))
        .where(f"start < end AND {_INDEX_COLUMN} IN (start, end)")
    )
    transactions = merge_by(
        orders, [*_BLOCK_KEYS, _INDEX_COLUMN], dict.fromkeys(_TOTAL_COLUMNS, F.sum)
    )
    block_running_totals = _with_running_buys(transactions, _BLOCK_KEYS, "all").drop(
        *_TOTAL_COLUMNS
    )
    return (
        lookup_join(legs, block_running_totals, [*_BLOCK_KEYS, _INDEX_COLUMN])
        .groupBy(*_PARTICIPANT_KEYS, "start", "end")
        .agg(
            *alias_columns(
                buys_inside=_total_between_legs("all", "buys").cast("bigint"),
                own_buys_inside=_total_between_legs("own", "buys").cast("bigint"),
                victim_volume_usd=from_parts(victim_volume_part),
                profit_usd=subtract(
                    _value_at_leg("end", "sold_usd"),
                    _value_at_leg("start", "bought_usd"),
                ),
            )
        )
        .where("buys_inside > own_buys_inside")
    )


def _with_running_buys(df: DataFrame, keys: Sequence[str], scope: str) -> DataFrame:
    """Add running buy counts and USD volumes, excluding and including the current transaction."""
    frames = {
        "before": before(keys, [_INDEX_COLUMN]),
        "through": so_far(keys, [_INDEX_COLUMN]),
    }
    return df.withColumns(
        {
            f"{scope}_{metric}_{suffix}": or_zero(F.sum(metric).over(frame))
            for metric in _TOTAL_COLUMNS
            for suffix, frame in frames.items()
        }
    )


def _total_between_legs(scope: str, metric: str, part: str = "whole") -> Column:
    """Return an aggregate for the increase in a running total between the sandwich's two legs."""
    end = _value_at_leg("end", f"{scope}_{metric}_before")
    start = _value_at_leg("start", f"{scope}_{metric}_through")
    return reduce_precision(end, part) - reduce_precision(start, part)


def _value_at_leg(leg: str, column: str) -> Column:
    """Return an aggregate for a column's value at the sandwich's `start` or `end` leg."""
    return F.expr(f"max(if({_INDEX_COLUMN} = {leg}, {column}, NULL))")


def _index_if(condition: Column) -> Column:
    return F.when(condition, F.col(_INDEX_COLUMN))

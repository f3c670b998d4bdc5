"""Cost-basis PnL and round trips, both of which depend on a position's full trade history.

These are usually implemented as a loop over each position's trades, which would put a bot's
billions of trades into one task. Here they are derived from running sums and minima instead, so a
hot key can be split into slices that are processed in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import (
    QUANTITY,
    as_double,
    or_zero,
    ratio,
    subtract,
    sum_of_sums,
    sum_where,
)
from swaptally.functions.trades import (
    HAS_DIRECTION,
    HAS_TOKEN,
    HAS_TIMESTAMP,
    TRADE_ORDER,
    bought_usd,
    is_buy,
    is_sell,
    filter_trades,
    sold_usd,
    token_change,
)
from swaptally.operators.ordered import (
    SLICE,
    accumulate,
    before,
    slice_hot_keys,
    filter_hot_key_rows,
    so_far,
)

POSITION_KEYS = ("trader", "token_mint")

_SLICE_KEYS = (*POSITION_KEYS, SLICE)
# "buy" sorts before "sell", so buys are processed first when trades are simultaneous.
_SORT_COLUMNS = (*TRADE_ORDER, "trade_direction", "token_amount", "volume_usd")
# Wide enough for any sum of amounts, leaving four digits of precision to keep additions exact.
_BALANCE_TYPE = "decimal(34,9)"


def build_ledger(trades_df: DataFrame) -> DataFrame:
    """Number buys and sells by `slice` and `step`, and add running totals per position.

    - `balance`: tokens bought minus tokens sold after this trade; can be negative.
    - `bought`: tokens bought up to and including this trade.
    - `held_before`: tokens held before this trade. Overselling floors holdings at zero, so this
      is the prior balance minus its running minimum, which starts at 0.
    - `matched`: the quantity of a sell covered by holdings; 0 for a buy.
    - `matched_in_all`: the sum of `matched` over the position's full history.
    """
    sliced_df = slice_hot_keys(
        trades_df.select(*POSITION_KEYS, *_SORT_COLUMNS), POSITION_KEYS, _SORT_COLUMNS
    )
    slice_window = so_far(_SLICE_KEYS, _SORT_COLUMNS)
    slice_ledger_df = sliced_df.withColumn("change", token_change()).withColumns(
        {
            "step": F.row_number().over(slice_window),
            "balance": F.sum("change").over(slice_window),
            "bought": F.sum(_bought_quantity()).over(slice_window),
        }
    )
    min_prior_balance = F.col("opening_balance") + F.min("balance").over(
        before(_SLICE_KEYS, ["step"])
    )
    unsliced_total = _total_matched_quantity(
        _SLICE_KEYS, _bought_quantity() - F.col("change"), F.col("balance")
    )
    matched_quantity = F.when(
        is_sell(), F.least("token_amount", "held_before")
    ).otherwise(0)
    return (
        slice_ledger_df.join(
            _slice_opening_balances(filter_hot_key_rows(slice_ledger_df)),
            list(_SLICE_KEYS),
            "left",
        )
        .withColumn("opening_balance", or_zero("opening_balance"))
        .withColumns(
            {
                "balance": F.expr("opening_balance + balance"),
                "bought": or_zero("opening_bought") + F.col("bought"),
                "lowest_before": F.least(F.lit(0), "opening_lowest", min_prior_balance),
                "matched_in_all": F.coalesce("matched_in_all", unsliced_total),
            }
        )
        .withColumn("held_before", F.expr("balance - change - lowest_before"))
        .withColumn("matched", matched_quantity)
        .drop("opening_balance", "opening_bought", "opening_lowest", "lowest_before")
    )


def fifo_realized_pnl(staged_df: DataFrame) -> DataFrame:
    """Compute realized USD PnL per position, matching sells against the oldest lots (FIFO).

    The matched tokens are always the first ones bought, regardless of when they were sold.
    """
    open_quantity = F.expr("least(token_amount, greatest(0, bought - matched_in_all))")
    lots_df = build_ledger(_priced_trades(staged_df)).withColumn(
        "still_held", open_quantity
    )
    amount = F.col("token_amount")
    totals_df = lots_df.groupBy(*POSITION_KEYS).agg(
        *alias_columns(
            matched_tokens=F.sum("matched"),
            unmatched_tokens=sum_where(is_sell(), amount - F.col("matched")),
            open_tokens=sum_where(is_buy(), "still_held"),
            proceeds_usd=F.sum(_prorated_usd_volume(F.col("matched"))),
            cost_usd=sum_where(
                is_buy(), _prorated_usd_volume(amount - F.col("still_held"))
            ),
            open_cost_usd=sum_where(
                is_buy(), _prorated_usd_volume(F.col("still_held"))
            ),
        )
    )
    return totals_df.withColumn("realized_pnl_usd", F.expr("proceeds_usd - cost_usd"))


def average_cost_pnl(staged_df: DataFrame) -> DataFrame:
    """Compute realized USD PnL and break-even price per position using moving average cost.

    Each sell retains a fraction of the cost basis. The remaining share of a buy's cost is the
    product of those fractions over all later sells, computed as a running sum of logarithms.
    """
    ledger_df = build_ledger(_priced_trades(staged_df)).withColumns(
        {
            "open_tokens": _bought_quantity() - F.col("matched"),
            "proceeds_usd": _prorated_usd_volume(F.col("matched")),
            "basis_usd": F.when(is_buy(), as_double("volume_usd")).otherwise(0.0),
            "cost_usd": F.lit(0.0),
            "log_kept": _log_retained_fraction(),
        }
    )
    positions_df = _aggregate_cost_basis(
        _aggregate_cost_basis(ledger_df, _SLICE_KEYS, "step"), POSITION_KEYS, SLICE
    )
    return positions_df.select(
        *POSITION_KEYS,
        "open_tokens",
        ratio("basis_usd", "open_tokens").alias("break_even_usd"),
        "proceeds_usd",
        "cost_usd",
        F.expr("proceeds_usd - cost_usd AS realized_pnl_usd"),
    )


def position_round_trips(staged_df: DataFrame) -> DataFrame:
    """Split each position's history into round trips that end when its balance is exactly 0."""
    is_closing = F.col("balance") == 0
    segments_df = (
        build_ledger(filter_trades(staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN))
        .withColumn("piece", F.count_if(is_closing).over(before(_SLICE_KEYS, ["step"])))
        .groupBy(*_SLICE_KEYS, "piece")
        .agg(
            *alias_columns(
                closings=F.count_if(is_closing),
                opened_at=F.min("block_timestamp"),
                closed_at=F.max(F.when(is_closing, F.col("block_timestamp"))),
                trades=F.count("*"),
                peak_tokens=F.max(F.abs("balance")),
                bought_usd=bought_usd(),
                sold_usd=sold_usd(),
            )
        )
    )
    cumulative_df = accumulate(
        segments_df, POSITION_KEYS, SLICE, ["piece"], {"closings": F.sum}
    )
    trip_no = F.expr("closings + if(closed_at IS NULL, 1, 0) AS trip_no")
    return cumulative_df.groupBy(*POSITION_KEYS, trip_no).agg(
        *alias_columns(
            opened_at=F.min("opened_at"),
            closed_at=F.max("closed_at"),
            trades=F.sum("trades"),
            peak_tokens=F.max("peak_tokens").cast(QUANTITY),
            net_usd=subtract(sum_of_sums("sold_usd"), sum_of_sums("bought_usd")),
        )
    )


def fifo_realized_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized USD PnL per trader and token with a FIFO cost basis."""
    return fifo_realized_pnl(Dataset(spark, data_dir).staged)


def average_cost_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized USD PnL per trader and token with a moving average cost basis."""
    return average_cost_pnl(Dataset(spark, data_dir).staged)


def position_round_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each position into round trips from flat to flat."""
    return position_round_trips(Dataset(spark, data_dir).staged)


def _priced_trades(staged_df: DataFrame) -> DataFrame:
    return filter_trades(
        staged_df, HAS_DIRECTION, HAS_TIMESTAMP, HAS_TOKEN, "volume_usd IS NOT NULL"
    )


def _bought_quantity() -> Column:
    return F.expr("greatest(change, 0)")


def _prorated_usd_volume(quantity: Column) -> Column:
    """Prorate a trade's USD volume to the given token quantity."""
    return as_double("volume_usd") * ratio(quantity, "token_amount")


def _total_matched_quantity(
    keys: tuple[str, ...], sold_quantity: Column, balance: Column
) -> Column:
    """Return total tokens sold minus the oversold quantity (the balance's largest deficit)."""
    window = Window.partitionBy(*keys)
    return F.sum(sold_quantity).over(window).cast(_BALANCE_TYPE) + F.least(
        F.min(balance).over(window), F.lit(0)
    )


def _slice_opening_balances(slice_ledger_df: DataFrame) -> DataFrame:
    """Compute each slice's opening values from prior slices, and the position's matched total."""
    slice_totals_df = slice_ledger_df.groupBy(*_SLICE_KEYS).agg(
        *alias_columns(
            net=F.sum("change"),
            purchases=F.sum(_bought_quantity()),
            lowest=F.min("balance"),
        )
    )
    preceding_window = before(POSITION_KEYS, [SLICE])
    opening_balance = or_zero(F.sum("net").over(preceding_window)).cast(_BALANCE_TYPE)
    min_balance = F.expr("opening_balance + lowest")
    return slice_totals_df.withColumn("opening_balance", opening_balance).select(
        *_SLICE_KEYS,
        "opening_balance",
        *alias_columns(
            opening_bought=F.sum("purchases")
            .over(preceding_window)
            .cast(_BALANCE_TYPE),
            opening_lowest=F.min(min_balance).over(preceding_window),
            matched_in_all=_total_matched_quantity(
                POSITION_KEYS, F.expr("purchases - net"), min_balance
            ),
        ),
    )


def _log_retained_fraction() -> Column:
    """Return the log of the fraction still held after a trade, numerically stable near 0 and 1."""
    matched_quantity = F.col("matched")
    held_quantity = F.col("held_before")
    sold_fraction = ratio(matched_quantity, held_quantity)
    return (
        F.when(matched_quantity == 0, 0.0)
        .when(matched_quantity == held_quantity, -math.inf)
        .when(sold_fraction < 0.5, F.log1p(-sold_fraction))
        .otherwise(F.log(ratio(held_quantity - matched_quantity, held_quantity)))
    )


def _aggregate_cost_basis(
    df: DataFrame, keys: tuple[str, ...], order_col: str
) -> DataFrame:
    """Aggregate ordered trades or slices per key, converting basis sold later to realized cost."""
    later_log_retained = or_zero(
        F.sum("log_kept").over(before(keys, [F.desc(order_col)]))
    )
    return (
        df.withColumn("kept_later", later_log_retained)
        .groupBy(*keys)
        .agg(
            F.expr("sum(open_tokens) AS open_tokens"),
            F.expr("sum(proceeds_usd) AS proceeds_usd"),
            F.expr("sum(basis_usd * exp(kept_later)) AS basis_usd"),
            F.expr("sum(cost_usd - basis_usd * expm1(kept_later)) AS cost_usd"),
            F.expr("sum(log_kept) AS log_kept"),
        )
    )

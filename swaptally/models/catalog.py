"""Catalog of the seven models and their dependencies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaptally.functions.anchors import Anchors
from swaptally.functions.columns import alias_columns
from swaptally.models import marts
from swaptally.models.states import (
    MARKET_STATE,
    TOKEN_STATE,
    TRADER_STATE,
    TRADER_TOTALS,
)
from swaptally.operators.joins import union_all
from swaptally.operators.mergeable import State


class ModelInfo(NamedTuple):
    """A model's layer and the column holding each row's latest trade timestamp."""

    layer: str
    time_column: str


MODELS = {
    "staged_trades": ModelInfo("staging", "block_timestamp"),
    "market_state": ModelInfo("intermediate", "last_updated"),
    "token_state": ModelInfo("intermediate", "last_updated"),
    "trader_state": ModelInfo("intermediate", "last_trade"),
    "market_prices": ModelInfo("marts", "last_updated"),
    "token_prices": ModelInfo("marts", "last_updated"),
    "trader_pnl": ModelInfo("marts", "last_trade"),
}

PAIR_MART = "pair_prices"


class Models:
    """Models derived from staged trades. Tables in `stored` are read instead of recomputed."""

    def __init__(
        self,
        staged: DataFrame,
        anchors: Anchors,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.staged_trades = staged
        self.anchors = anchors
        self._stored = stored or {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            raise KeyError(name)
        return getattr(self, name)

    @cached_property
    def market_state(self) -> DataFrame:
        """Each market's latest trade."""
        return self._state(MARKET_STATE)

    @cached_property
    def token_state(self) -> DataFrame:
        """Each token's highest-liquidity trade."""
        return self._state(TOKEN_STATE)

    @cached_property
    def trader_state(self) -> DataFrame:
        """Each position's running totals."""
        return self._state(TRADER_STATE)

    @cached_property
    def market_prices(self) -> DataFrame:
        """The market price mart."""
        return marts.market_prices(self.market_state, self.anchors)

    @cached_property
    def token_prices(self) -> DataFrame:
        """The token price mart."""
        return marts.token_prices(self.token_state)

    @cached_property
    def trader_pnl(self) -> DataFrame:
        """The profit and loss mart."""
        return marts.trader_pnl(self.trader_state, self.token_state)

    @cached_property
    def pair_prices(self) -> DataFrame:
        """Each pair's most liquid market, an auxiliary view for the pair endpoint."""
        if PAIR_MART in self._stored:
            return self._stored[PAIR_MART]
        return marts.pair_prices(self.market_prices, self.anchors)

    @cached_property
    def trader_stats(self) -> DataFrame:
        """Each trader's trade counts and volumes, an auxiliary view for the statistics endpoint."""
        return marts.trader_stats(self._state(TRADER_TOTALS))

    def is_stored(self, state: State) -> bool:
        """Return whether a state is read from storage and so may not match the staged trades."""
        return state.name in self._stored

    def register_views(self) -> None:
        """Register each model as a temporary view so that `spark.sql` can query it by name."""
        for name in MODELS:
            self[name].createOrReplaceTempView(name)

    def sizes(self) -> DataFrame:
        """Return each model's layer, row count and latest trade timestamp."""
        return union_all(
            self[name].select(
                *alias_columns(
                    model=F.lit(name),
                    layer=F.lit(info.layer),
                    row_count=F.count("*"),
                    newest=F.max(info.time_column),
                )
            )
            for name, info in MODELS.items()
        )

    def _state(self, state: State) -> DataFrame:
        if self.is_stored(state):
            return self._stored[state.name]
        return state.build(self.staged_trades)

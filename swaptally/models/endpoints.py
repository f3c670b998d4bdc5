"""Point lookups for the five endpoints. See `request_log` for batch request processing.

Key filters are pushed down to the scans, so a lookup on a stored table reads only the row groups
that may contain its key. Keys match exactly, and unknown keys return no rows unless noted.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import alias_columns
from swaptally.models.catalog import Models
from swaptally.models.marts import quoted_mint

# Response fields, in output order, mapped to their source mart columns.
PRICE_FIELDS = {
    "mint": "mint",
    "market": "market",
    "priceSol": "price_sol",
    "priceUsd": "price_usd",
    "marketCapSol": "market_cap_sol",
    "marketCapUsd": "market_cap_usd",
}
STATS_FIELDS = {
    "buys": "buys",
    "sells": "sells",
    "volumeSol": "volume_sol",
    "volumeUsd": "volume_usd",
}
PNL_FIELDS = {
    "realizedPnlSol": "realized_pnl_sol",
    "realizedPnlUsd": "realized_pnl_usd",
}


def _build_market_price_mart(models: Models) -> DataFrame:
    prices_df = models.market_prices.withColumn("mint", quoted_mint(models.anchors))
    return prices_df.select(alias_columns(**PRICE_FIELDS))


def _tokens(models: Models) -> DataFrame:
    fields = {**PRICE_FIELDS, "mint": "token_mint", "market": "best_market"}
    return models.token_prices.select(alias_columns(**fields))


def _pairs(models: Models) -> DataFrame:
    return models.pair_prices.select("mint_a", "mint_b", *alias_columns(**PRICE_FIELDS))


def _build_trader_stats_mart(models: Models) -> DataFrame:
    return models.trader_stats.select("trader", *alias_columns(**STATS_FIELDS))


def _build_trader_pnl_mart(models: Models) -> DataFrame:
    return models.trader_pnl.select(
        "trader", *alias_columns(mint="token_mint", **PNL_FIELDS)
    )


class Mart(NamedTuple):
    """An endpoint's serving table definition: lookup keys, response fields and build function."""

    keys: tuple[str, ...]
    fields: Mapping[str, str]
    derive: Callable[[Models], DataFrame]


MARTS = {
    "market_price": Mart(("market",), PRICE_FIELDS, _build_market_price_mart),
    "token_price": Mart(("mint",), PRICE_FIELDS, _tokens),
    "pair_price": Mart(("mint_a", "mint_b"), PRICE_FIELDS, _pairs),
    "trader_stats": Mart(("trader",), STATS_FIELDS, _build_trader_stats_mart),
    "trader_pnl": Mart(("trader", "mint"), PNL_FIELDS, _build_trader_pnl_mart),
}


class PublishedMarts(NamedTuple):
    """The stored marts for all endpoints and the anchors used to build them."""

    marts: Mapping[str, DataFrame]
    anchors: Anchors


class Endpoints:
    """Lookups on models or published marts. Reuse an instance so each mart is planned only once."""

    def __init__(self, source: Models | PublishedMarts):
        self._source = source
        self._marts = dict(source.marts) if isinstance(source, PublishedMarts) else {}

    def mart(self, endpoint: str) -> DataFrame:
        """Return an endpoint's mart, containing every known key and its response fields."""
        if endpoint not in self._marts:
            self._marts[endpoint] = MARTS[endpoint].derive(self._source)
        return self._marts[endpoint]

    @contextmanager
    def in_memory(self) -> Iterator[None]:
        """Cache all marts on the executors for repeated lookups, and unpersist them on exit."""
        tables = [self.mart(endpoint) for endpoint in MARTS]
        try:
            for table in tables:
                table.persist().count()
            yield
        finally:
            for table in tables:
                table.unpersist()

    def market_price(self, market: str) -> DataFrame:
        """Return a market's latest price."""
        return self._find("market_price", market)

    def token_price(self, mint: str) -> DataFrame:
        """Return a token's price in its most liquid market."""
        return self._find("token_price", mint)

    def pair_price(self, mint: str, mint_b: str) -> DataFrame:
        """Return the price in a pair's most liquid market. The mints may be in either order."""
        if not {mint, mint_b} & set(self._source.anchors.mints):
            raise ValueError("One mint of a pair must be an anchor")
        return self._find("pair_price", *sorted([mint, mint_b], key=str)).drop(
            "mint_a", "mint_b"
        )

    def trader_stats(self, trader: str) -> DataFrame:
        """Return a trader's buy and sell counts and volumes, or a row of zeros if not found."""
        fields = [
            f"if(count(*) = 0, 0, max({field})) AS {field}" for field in STATS_FIELDS
        ]
        return self._find("trader_stats", trader).selectExpr(fields)

    def trader_pnl(self, trader: str, mint: str) -> DataFrame:
        """Return a trader's realized profit and loss for one token."""
        return self._find("trader_pnl", trader, mint).drop("trader", "mint")

    def _find(self, endpoint: str, *key: str) -> DataFrame:
        predicates = (
            F.col(column) == value for column, value in zip(MARTS[endpoint].keys, key)
        )
        return self.mart(endpoint).where(reduce(operator.and_, predicates))


ENDPOINTS = {
    "market_price": Endpoints.market_price,
    "token_price": Endpoints.token_price,
    "pair_price": Endpoints.pair_price,
    "trader_stats": Endpoints.trader_stats,
    "trader_pnl": Endpoints.trader_pnl,
}

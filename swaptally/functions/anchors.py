"""Anchors: the quote currencies in which every other token is priced."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaptally.functions.columns import ColumnOrName, as_column

WRAPPED_SOL = "WSOL"

# Anchors are inlined as literals in every query plan, so the list must stay short.
MAX_ANCHORS = 1000


@dataclass(frozen=True)
class Anchors:
    """Anchor symbols by mint. Every anchor except wrapped SOL is a stablecoin worth 1 USD."""

    symbols: Mapping[str, str]

    @classmethod
    def from_table(cls, df: DataFrame) -> Anchors:
        """Load anchors from a DataFrame with `mint` and `symbol` columns."""
        rows = df.select("mint", "symbol").take(MAX_ANCHORS + 1)
        if len(rows) > MAX_ANCHORS:
            raise ValueError(f"The anchors table may hold at most {MAX_ANCHORS} rows")
        return cls(dict(sorted(rows)))

    @property
    def mints(self) -> tuple[str, ...]:
        """The anchors' mint addresses."""
        return tuple(self.symbols)

    def is_anchor(self, mint: ColumnOrName) -> Column:
        """Check whether the mint is an anchor; false for null."""
        return _null_safe_isin(mint, self.mints)

    def is_sol(self, mint: ColumnOrName) -> Column:
        """Check whether the mint is wrapped SOL; false for null."""
        return _null_safe_isin(
            mint,
            [address for address in self.mints if self.symbols[address] == WRAPPED_SOL],
        )

    def symbol(self, mint: ColumnOrName) -> Column:
        """Return the anchor's symbol, or null if the mint is not an anchor."""
        return F.try_element_at(self._as_map(), mint)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the anchors as a DataFrame; the inverse of `from_table`."""
        entries = F.explode(self._as_map()).alias("mint", "symbol")
        return spark.range(1, numPartitions=1).select(entries)

    def _as_map(self) -> Column:
        literals = [F.lit(value) for entry in self.symbols.items() for value in entry]
        return F.create_map(*literals).cast("map<string,string>")


# Mint addresses of the three anchors on Solana mainnet.
MAINNET_ANCHORS = Anchors(
    {
        "So11111111111111111111111111111111111111112": "WSOL",
        "EPjFWdd5AufqSSqeM2qN1xzybapC8G4wEGGkZwyTDt1v": "USDC",
        "Es9vMFrzaCERmJfrF4H2FYD4KCoNkY11McCe8BenwNYB": "USDT",
    }
)


def _null_safe_isin(mint: ColumnOrName, mints: Collection[str]) -> Column:
    mint = as_column(mint)
    return mint.isNotNull() & mint.isin(list(mints))

"""Prices, positions and profit and loss from decentralized-exchange swaps, on Apache Spark."""

__version__ = "0.1.0"

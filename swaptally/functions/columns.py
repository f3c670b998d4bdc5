"""Helpers for building column lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword, for use in `select`, `agg` and `struct`."""
    return [as_column(column).alias(name) for name, column in columns.items()]

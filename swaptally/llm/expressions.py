"""Native column expressions for text processing that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from swaptally.functions.columns import ColumnOrName, alias_columns


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark does not eliminate common subexpressions in lambdas and would recompute it per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct using the keywords as field names."""
    return F.struct(alias_columns(**fields))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.array_remove(F.split(or_empty(text), r"\s+"), "")


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_ngrams(
    words: Column, n: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(hash, position)` to each word n-gram. Bind `words` with `let` first."""

    def map_ngram(position: Column) -> Column:
        return func(
            F.xxhash64(*(words[position + offset] for offset in range(n))), position
        )

    return F.transform(index_range(F.size(words) - (n - 1)), map_ngram)

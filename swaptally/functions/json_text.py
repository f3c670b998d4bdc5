"""Helpers for serializing rows to JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from swaptally.functions.columns import ColumnOrName

# The smallest market cap is 1e-27, and a double has 17 significant digits.
_DOUBLE_PLACES = 45


def json_object(*columns: ColumnOrName) -> Column:
    """Serialize the columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def response_body(schema: StructType) -> Column:
    """Serialize a row to JSON, with decimals and doubles as plain strings and counts as numbers.

    Most clients parse JSON numbers as doubles, which would lose precision on amounts.
    """
    return json_object(*(_response_value(field).alias(field.name) for field in schema))


def _response_value(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DecimalType):
        return _strip_trailing_zeros(value.try_cast("string"))
    if isinstance(field.dataType, DoubleType):
        formatted = F.format_string(f"%.{_DOUBLE_PLACES}f", value)
        return F.when(value.isNotNull(), _strip_trailing_zeros(formatted))
    return value


def _strip_trailing_zeros(number: Column) -> Column:
    return F.regexp_replace(number, r"(?:(\.\d*[1-9])0*|\.0*)$", "$1")

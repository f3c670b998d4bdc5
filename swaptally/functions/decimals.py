"""Fixed-point decimal arithmetic without precision loss.

Spark caps decimal precision at 38 and silently reduces the scale to fit: the product or quotient
of two `decimal(38,9)` values has scale 6, and even their difference only has scale 8. These
functions downcast typical operands so that Spark's native operator is exact, and fall back to a
slower exact path for rare, very large values. A result that overflows its type is null.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from swaptally.functions.columns import ColumnOrName, as_column, alias_columns

AMOUNT = "decimal(20,9)"
QUANTITY = "decimal(38,9)"
PRODUCT = "decimal(38,18)"

PARTS = ("whole", "fraction", "overflows")

_UNSCALED_TYPE = "decimal(38,0)"
_BILLION = Decimal(10**9)
_BILLIONTH = Decimal("0.000000001")
_DOUBLE_TOLERANCE = 2e-15


def multiply(quantity: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the exact `decimal(38,18)` product of two scale-9 decimals.

    Pass the smaller value as `rate` for best performance.
    """
    quantity = as_column(quantity)
    rate = as_column(rate)
    fast_path = quantity.cast(AMOUNT) * rate.cast("decimal(17,9)")
    unscaled = F.try_multiply(
        _shift_decimal_point(quantity, 9, _UNSCALED_TYPE),
        _shift_decimal_point(rate, 9, _UNSCALED_TYPE),
    )
    return F.when(
        _fits_precision(quantity, 11) & _fits_precision(rate, 8), fast_path
    ).otherwise(_shift_decimal_point(unscaled, -18, PRODUCT))


def divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the `decimal(38,9)` quotient truncated toward zero, or null if the divisor is 0."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    remainder = dividend % divisor
    multiple = dividend.try_cast("decimal(37,9)") - remainder.cast("decimal(37,9)")
    integer_part = F.try_divide(multiple, divisor).try_cast("decimal(28,0)")
    # Spark's integer division returns a bigint, so very large quotients need two steps.
    return (
        F.when(
            F.abs(dividend) < F.abs(divisor) * _BILLION,
            _short_division(dividend, divisor),
        )
        .when(divisor != 0, integer_part + _short_division(remainder, divisor))
        .cast(QUANTITY)
    )


def net_quantity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact `decimal(38,9)` difference of prices or summed amounts below 1e28."""
    return as_column(left).cast("decimal(37,9)") - as_column(right).cast(
        "decimal(37,9)"
    )


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact `decimal(38,18)` sum."""
    return _apply_exact_operator(F.try_add, as_column(left), as_column(right))


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact `decimal(38,18)` difference."""
    return _apply_exact_operator(F.try_subtract, as_column(left), as_column(right))


def as_percent(fraction: Column) -> Column:
    """Convert a scale-9 fraction to an exact `decimal(38,9)` percentage."""
    return _shift_decimal_point(fraction, 2, QUANTITY)


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the untruncated quotient as a double, or null if the divisor is 0."""
    return F.try_divide(as_double(dividend), as_double(divisor))


def as_double(value: ColumnOrName) -> Column:
    """Cast to double, for ratios and estimates that do not need exact arithmetic."""
    return as_column(value).cast("double")


def at_least(value: Column, bound: Column) -> Column:
    """Check `value >= bound` for positive doubles, tolerating floating-point rounding error."""
    return value >= bound * (1 - _DOUBLE_TOLERANCE)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` exactly over matching rows, returning 0 if none match and null on overflow."""
    return F.try_sum(or_zero(F.when(condition, as_column(value))))


def sum_of_sums(partial_sum: ColumnOrName) -> Column:
    """Aggregate partial sums, propagating nulls because they indicate overflow."""
    return F.when(F.count(partial_sum) == F.count("*"), F.try_sum(partial_sum))


def running_sum_of_sums(partial_sum: ColumnOrName, window: WindowSpec) -> Column:
    """Compute `sum_of_sums` over a window frame, returning 0 if the frame is empty."""
    row_count = F.count("*").over(window)
    no_overflow = F.count(partial_sum).over(window) == row_count
    return F.when(row_count == 0, 0).when(
        no_overflow, F.try_sum(partial_sum).over(window)
    )


def summable_parts(name: str) -> dict[str, Column]:
    """Split a `decimal(38,18)` column, where null means overflow, into `<name>_<part>` columns.

    The parts have spare precision for summing, so a difference of running totals is exact whenever
    it fits the type, however large the totals are. Use `from_parts` to reconstruct the value.
    """
    value = or_zero(name)
    fraction = (value % 1).cast("decimal(18,18)")
    whole = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))
    parts = whole.cast("decimal(20,0)"), fraction, F.isnull(name).cast("int")
    return {f"{name}_{part}": column for part, column in zip(PARTS, parts)}


def from_parts(get_part_total: Callable[[str], Column]) -> Column:
    """Reconstruct a `decimal(38,18)` from parts looked up by name, returning null on overflow."""
    whole, fraction, overflows = map(get_part_total, PARTS)
    unscaled_whole = F.try_multiply(
        whole.cast(_UNSCALED_TYPE), F.lit(_BILLION * _BILLION)
    )
    unscaled = F.try_add(
        unscaled_whole, _shift_decimal_point(fraction, 18, _UNSCALED_TYPE)
    )
    fast_path = whole.cast("decimal(19,0)") + fraction.cast("decimal(37,18)")
    value = F.when(_fits_precision(whole, 18), fast_path).otherwise(
        _shift_decimal_point(unscaled, -18, PRODUCT)
    )
    return F.when(overflows == 0, value)


def reduce_precision(total: Column, part: str) -> Column:
    """Downcast the sum of one of the `PARTS` so that subtraction stays exact."""
    return total.cast("decimal(34,18)" if part == "fraction" else "decimal(34,0)")


def quotient_sort_key(product: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Build an exact sort key for quotients of positive values. Only equal quotients tie.

    The key is computed by long division in eight-digit chunks. With unscaled divisors below 1e30,
    distinct quotients differ within 60 additional decimal places.
    """
    dividend = _shift_decimal_point(as_column(product), 18, _UNSCALED_TYPE).cast(
        "string"
    )
    divisor = _shift_decimal_point(as_column(quantity), 9, _UNSCALED_TYPE)
    chunks = F.regexp_extract_all(
        F.rpad(F.lpad(dividend, 40, "0"), 104, "0"), F.lit(r"\d{8}"), 0
    )

    def divide_chunk(acc: Column, chunk: Column) -> Column:
        value = acc["rest"] * 10**8 + chunk.cast("int")
        digits = F.array_append(
            acc["digits"], F.call_function("div", value, acc["divisor"])
        )
        return acc.withField("digits", digits).withField("rest", value % acc["divisor"])

    initial_fields = alias_columns(
        digits=F.array().cast("array<long>"),
        rest=F.lit(0).cast(_UNSCALED_TYPE),
        divisor=divisor,
    )
    return F.aggregate(chunks, F.struct(initial_fields), divide_chunk)["digits"]


def _fits_precision(value: Column, integer_digits: int) -> Column:
    limit = Decimal(10**integer_digits)
    return (value < limit) & (value > -limit)


def _short_division(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend * _BILLION, divisor) * _BILLIONTH


def _shift_decimal_point(value: Column, places: int, data_type: str) -> Column:
    """Scale by a power of ten, using a string cast to bypass Spark's precision rules."""
    return F.concat(value.try_cast("string"), F.lit(f"E{places}")).try_cast(data_type)


def _apply_exact_operator(
    operator: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    fast_path = operator(
        left.try_cast("decimal(37,18)"), right.try_cast("decimal(37,18)")
    )
    unscaled = operator(
        _shift_decimal_point(left, 18, _UNSCALED_TYPE),
        _shift_decimal_point(right, 18, _UNSCALED_TYPE),
    )
    return F.coalesce(fast_path, _shift_decimal_point(unscaled, -18, PRODUCT))

"""Test fixed-point arithmetic against Python integers over the full range of each type."""

from decimal import Decimal

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swaptally.functions import decimals
from swaptally.operators.ordered import before
from tests.builders import create_df, only

# Every example is a Spark job, so shrinking a failure would take minutes.
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


def unscaled_integers(max_digits):
    """Generate signed integers of up to `max_digits` digits, including each length's extremes."""
    lengths = st.integers(0, max_digits)
    magnitudes = lengths.flatmap(
        lambda n: st.integers(0, 10**n - 1) | st.just(10**n - 1)
    )
    return st.builds(int.__mul__, magnitudes, st.sampled_from([1, 1, -1]))


def pairs(left_digits, right_digits):
    return st.lists(
        st.tuples(unscaled_integers(left_digits), unscaled_integers(right_digits)),
        min_size=100,
        max_size=100,
    )


def unscaled_to_decimal(value, scale):
    """Convert an unscaled integer to a Decimal, or return None if it exceeds 38 digits."""
    return Decimal(f"{value}E-{scale}") if abs(value) < 10**38 else None


def evaluate(spark, operands, scale, expression):
    rows = [
        (unscaled_to_decimal(left, scale), unscaled_to_decimal(right, scale))
        for left, right in operands
    ]
    df = create_df(spark, rows, f"a decimal(38,{scale}), b decimal(38,{scale})")
    return [row[0] for row in df.select(expression).collect()]


def divide_and_truncate(dividend, divisor):
    quotient = abs(dividend) * 10**9 // abs(divisor)
    return unscaled_to_decimal(
        quotient if (dividend < 0) == (divisor < 0) else -quotient, 9
    )


@HYPOTHESIS_SETTINGS
@given(pairs(38, 29))
@example(
    [
        (10**19, 10**19),
        (10**19 - 1, 10**19 + 1),
        (10**38 - 1, 1),
        (10**20 - 1, 10**17 - 1),
    ]
)
def test_products_are_exact_or_null(spark, operands):
    products = evaluate(spark, operands, 9, decimals.multiply("a", "b"))
    assert products == [
        unscaled_to_decimal(left * right, 18) for left, right in operands
    ]


@HYPOTHESIS_SETTINGS
@given(pairs(28, 29))
@example(
    [(10**19 - 1, 10**19), (10**20 - 1, 1), (-2, 3), (5, 0), (0, 0), (10**28 - 1, 7)]
)
def test_quotients_are_truncated_toward_zero(spark, operands):
    quotients = evaluate(spark, operands, 9, decimals.divide("a", "b"))
    assert quotients == [
        divide_and_truncate(left, right) if right else None for left, right in operands
    ]


@HYPOTHESIS_SETTINGS
@given(pairs(38, 38))
@example([(10**38 - 1, 1), (10**38 - 2, 1), (1 - 10**38, 1), (10**37, -1)])
def test_add_and_subtract_preserve_scale_18(spark, operands):
    sum_and_difference = F.array(decimals.add("a", "b"), decimals.subtract("a", "b"))
    expected = [
        [unscaled_to_decimal(a + b, 18), unscaled_to_decimal(a - b, 18)]
        for a, b in operands
    ]
    assert evaluate(spark, operands, 18, sum_and_difference) == expected


@HYPOTHESIS_SETTINGS
@given(pairs(37, 37))
def test_net_quantity_preserves_scale_9(spark, operands):
    differences = evaluate(spark, operands, 9, decimals.net_quantity("a", "b"))
    assert differences == [unscaled_to_decimal(a - b, 9) for a, b in operands]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_operand_results_do_not_depend_on_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    operands = [(10**25, 3), (3, 10**19), (7, 0)]
    results = evaluate(
        spark,
        operands,
        9,
        F.struct(decimals.multiply("a", "b"), decimals.divide("a", "b")),
    )
    assert [tuple(result) for result in results] == [
        (unscaled_to_decimal(a * b, 18), divide_and_truncate(a, b) if b else None)
        for a, b in operands
    ]


def test_sum_of_sums_propagates_overflow_null(spark):
    partial_sums_df = create_df(spark, [(Decimal(1),), (None,)], "part decimal(38,18)")
    assert only(partial_sums_df.select(decimals.sum_of_sums("part")))[0] is None


def test_running_sum_is_exact_in_range_and_null_after_overflowed_partial_sum(spark):
    large = Decimal(9 * 10**19)
    amounts = [large, large, -large, None, Decimal(1), Decimal(1)]
    partial_sums_df = create_df(spark, enumerate(amounts), "n int, part decimal(38,18)")
    sums = partial_sums_df.select(
        decimals.running_sum_of_sums("part", before([], ["n"]))
    ).collect()
    assert [total for (total,) in sums] == [0, large, None, large, None, None]


def test_at_least_tolerates_floating_point_rounding(spark):
    within_tolerance = decimals.at_least(F.lit(0.15), F.lit(0.1) * 1.5)
    below_threshold = decimals.at_least(F.lit(0.149999999999), F.lit(0.1) * 1.5)
    assert tuple(only(spark.range(1).select(within_tolerance, below_threshold))) == (
        True,
        False,
    )


@HYPOTHESIS_SETTINGS
@given(pairs(38, 38))
def test_summable_parts_round_trip(spark, operands):
    parts = decimals.summable_parts("a")
    restored = evaluate(
        spark, operands, 18, decimals.from_parts(lambda part: parts[f"a_{part}"])
    )
    assert restored == [unscaled_to_decimal(value, 18) for value, _ in operands]


@HYPOTHESIS_SETTINGS
@given(pairs(38, 30))
def test_quotient_sort_key_matches_exact_quotient_digits(spark, operands):
    abs_operands = [(abs(left), abs(right) or 1) for left, right in operands]
    rows = [
        (unscaled_to_decimal(left, 18), unscaled_to_decimal(right, 9))
        for left, right in abs_operands
    ]
    df = create_df(spark, rows, "a decimal(38,18), b decimal(38,9)")
    sort_keys = df.select(decimals.quotient_sort_key("a", "b")).collect()
    quotients = [int("".join(f"{group:08d}" for group in key)) for (key,) in sort_keys]
    assert quotients == [left * 10**64 // right for left, right in abs_operands]

"""Test half-up and half-even rounding against hand-computed values and plain Python."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from dewline.functions.numbers import denoised, finite, round_half_even, round_half_up
from dewline.schemas import DOUBLE, columns
from tests.fleets import create_df


def evaluate(spark, column_fn, values):
    df = create_df(spark, [(value,) for value in values], columns(x=DOUBLE))
    return df.select(column_fn(col("x"))).toArrow()[0].to_pylist()


def test_half_up_rounds_ties_towards_positive_infinity(spark):
    values = [1.005, -0.125, 50.025, 41.135, 0.125, 1e20, None]
    assert evaluate(spark, round_half_up, values) == [
        1.0,
        -0.12,
        50.03,
        41.14,
        0.13,
        1e20,
        None,
    ]


def test_half_even_rounds_exact_binary_value(spark):
    values = [1.005, 0.125, 0.375, 50.025, 41.135, 2.675, 1e300, None]
    assert evaluate(spark, round_half_even, values) == [
        1.0,
        0.12,
        0.38,
        50.02,
        41.13,
        2.67,
        1e300,
        None,
    ]


def test_rounding_matches_python_at_midpoints_of_adjacent_values(spark):
    midpoints = [
        (hundredths / 100 + (hundredths + 1) / 100) / 2
        for hundredths in range(-13_000, 26_000)
    ]
    assert evaluate(spark, round_half_even, midpoints) == [
        round(value, 2) for value in midpoints
    ]
    assert evaluate(spark, round_half_up, midpoints) == [
        math.floor(100 * value + 0.5) / 100 for value in midpoints
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**9), 10**9).map(lambda n: n / 200),
        min_size=50,
    )
)
def test_half_even_matches_python_round(spark, values):
    assert evaluate(spark, round_half_even, values) == [
        round(value, 2) for value in values
    ]


@pytest.mark.parametrize(
    ("rounding", "summed", "expected"),
    [
        (round_half_up, 2, [20.12, 20.13, 20.12]),
        (round_half_up, 3, [20.13, 20.13, 20.12]),
        (round_half_even, 2, [20.12, 20.13, 20.12]),
        (round_half_even, 3, [20.12, 20.12, 20.12]),
    ],
)
def test_tie_rounding_is_independent_of_summation_order(
    spark, rounding, summed, expected
):
    means = [20.125 - 1e-12, 20.125 + 1e-12, 20.125 - 1e-6]
    assert evaluate(spark, lambda mean: rounding(mean, lit(summed)), means) == expected


def test_non_finite_values_become_null(spark):
    assert evaluate(spark, finite, [math.nan, math.inf, -math.inf, None, -127.0]) == [
        None,
        None,
        None,
        None,
        -127.0,
    ]


def test_floating_point_noise_becomes_zero(spark):
    assert evaluate(spark, denoised, [-1e-12, 1e-9, None]) == [0.0, 1e-9, None]

"""Tests for decimal arithmetic on doubles, using Python's ``Fraction`` as the reference."""

import math
import random
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.compare import assert_rows_equal
from tests.rows import make_df
from vitalmart.functions import exact

decimal_floats = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(-3000, 3000) | st.integers(-(10**12), 10**12),
    st.integers(0, 12),
)


def two_places(number: Fraction) -> float:
    return math.copysign(math.floor(abs(number) * 100 + Fraction(1, 2)), number) / 100


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | decimal_floats, min_size=1, max_size=4),
        min_size=40,
        max_size=60,
    )
)
@example(
    [
        [1.005],
        [-2.675],
        [0.01, 0.02],
        [-0.01, 0.0],
        [0.1, 0.2],
        [2.6749999999999994],
        [None],
    ]
)
def test_sums_and_means(spark, groups):
    expected = []
    for key, group in enumerate(groups):
        non_null = [Fraction(repr(value)) for value in group if value is not None]
        mean = two_places(sum(non_null) / len(non_null)) if non_null else None
        expected.append((key, sum(non_null), mean))
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    grouped = make_df(spark, "Key int, Figure double", rows).groupBy("Key")
    total = exact.exact_sum("Figure")
    assert_rows_equal(
        grouped.agg(total["Exact"], exact.rounded_mean("Figure")), expected
    )


def test_totals_can_be_merged_and_retracted(spark):
    df = make_df(spark, "Figure double", zip([0.1, 0.2, 2.715, None, 1e300]))
    totals_df = df.select(
        exact.as_total("Figure").alias("Total"), expr("int(Figure > 0) AS N")
    )
    retractions_df = totals_df.filter("Total.Excess > 0").select(
        exact.negate_total("Total"), -col("N")
    )
    agg_exprs = exact.sum_totals("Total")["Exact"], exact.pooled_mean("Total", "N")
    assert_rows_equal(totals_df.agg(*agg_exprs), [(Fraction("3.015"), 2.5e299)])
    assert_rows_equal(
        totals_df.union(retractions_df).agg(*agg_exprs), [(Fraction("3.015"), 1.01)]
    )


def test_difference_and_percent_change_of_rounded_values(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randrange(-900, 900), rng.randrange(-20, 20) * 8) for _ in range(2000)
    ]
    expected = [
        (
            (later - earlier) / 100,
            two_places(Fraction(100 * (later - earlier), earlier)) if earlier else None,
        )
        for later, earlier in pairs
    ]
    df = make_df(
        spark, "Later double, Earlier double", [(a / 100, b / 100) for a, b in pairs]
    )
    change_exprs = exact.rounded_difference("Later", "Earlier"), exact.percent_change(
        "Later", "Earlier"
    )
    assert_rows_equal(df.select(*change_exprs), expected)


def test_means_of_large_values_are_exact(spark):
    groups = [
        [10_000_000_000_000.01, -1e13],
        [10_000_000_000_000.01, 0.0],
        [-30_000_000_000_000.05, 0.01, 0.001],
        [1e22, -1e22, 0.015],
        [1e15, 3e15],
    ]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    means = [
        sum(Fraction(repr(value)) for value in group) / len(group) for group in groups
    ]
    grouped = make_df(spark, "Key int, Figure double", rows).groupBy("Key")
    assert_rows_equal(
        grouped.agg(exact.rounded_mean("Figure")), enumerate(map(two_places, means))
    )

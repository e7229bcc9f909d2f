"""Aggregates and row-wise statistics that Spark lacks or defines differently."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    covar_pop,
    exp,
    get,
    lit,
    skewness,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from clickloom.functions.keys import all_not_null

SKEW_NOISE_FLOOR = 1e-9
MIN_P_VALUE = 1e-100


def sample_variance(value: Column) -> Column:
    """Return the sample variance, exactly 0 for a constant group even after partial aggregation."""
    return var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def sample_skewness(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the bias-corrected skewness.

    The result is null for fewer than three values, and 0 for a constant or symmetric group.
    """
    aggs = [count(value), skewness(value), F.min(value), F.max(value)]
    n, biased_skew, min_value, max_value = (
        [agg.over(window) for agg in aggs] if window else aggs
    )
    skew = biased_skew * try_divide(sqrt(n * (n - 1.0)), n - 2)
    is_zero_skew = (min_value == max_value) | (F.abs(skew) < SKEW_NOISE_FLOOR)
    return when(n >= 3, when(is_zero_skew, 0.0).otherwise(skew))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, clamp(corr, lit(-1.0), lit(1.0)))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp a value to bounds it may exceed through rounding error. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean across columns, or null if any of them is null."""
    values = array(*columns).cast("array<double>")
    mean = try_divide(sum(map(col, columns), lit(0.0)), lit(len(columns)))
    return clamp(mean, array_min(values), array_max(values))


def row_median(columns: Sequence[str]) -> Column:
    """Return the exact median across columns, or null if any of them is null."""
    values = sort_array(array(*columns).cast("array<double>"))
    lower = get(values, (len(columns) - 1) // 2)
    upper = get(values, len(columns) // 2)
    return when(all_not_null(columns), (lower + upper) / 2)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def kolmogorov_tail(x: Column) -> Column:
    """Return the survival function (upper tail) of the limiting Kolmogorov distribution.

    Uses one series expansion for x < 1 and another for x >= 1. Five terms reach double precision.
    """
    terms = range(1, 6)
    inverse = try_divide(lit(1.0), x)
    small_x_sum = sum(
        exp(-(((2 * k - 1) * math.pi) ** 2) / 8 * inverse * inverse) for k in terms
    )
    large_x_sum = sum(2 * (-1) ** (k - 1) * exp(-2 * k * k * x * x) for k in terms)
    return (
        when(x == 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) * inverse * small_x_sum)
        .when(large_x_sum < MIN_P_VALUE, 0.0)
        .otherwise(large_x_sum)
    )

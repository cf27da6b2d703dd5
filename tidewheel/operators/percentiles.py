"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module counts
and ranks the values in slices, then computes each percentile as a regular aggregate over the ranks.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tidewheel.operators.ordered import KeyedOrdering, key_total, running_sum


def rank_values(
    histogram: DataFrame, ordering: KeyedOrdering, weight_col: str
) -> DataFrame:
    """Add the cumulative and total weights that the percentile aggregates require.

    `ordering` must sort each group by value.
    """
    return ordering.scan(
        histogram, _through=running_sum(weight_col), _total=key_total(weight_col)
    )


def count_and_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a histogram of each key's non-null values and apply `rank_values` to it."""
    df = df.filter(col(value_col).isNotNull())
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_weight"))
    return rank_values(histogram, KeyedOrdering.fit(df, keys, [value_col]), "_weight")


def interpolated_percentile(value_col: str, quantile: float) -> Column:
    """Return an aggregate that linearly interpolates at 0-based position `quantile * (n - 1)`."""
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    scaled_position = f"(_total - 1) * {numerator}"
    lower = _value_at(value_col, f"{scaled_position} div {denominator}").cast("double")
    upper = _value_at(
        value_col, f"({scaled_position} + {denominator - 1}) div {denominator}"
    ).cast("double")
    return lower + (upper - lower) * expr(
        f"max({scaled_position} % {denominator}) / {denominator}"
    )


def nearest_rank_percentile(value_col: str, quantile: float) -> Column:
    """Return an aggregate for the value at 1-based position `ceil(quantile * n)`."""
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    return _value_at(value_col, f"(_total * {numerator} - 1) div {denominator}")


def _value_at(value_col: str, position: str) -> Column:
    return F.min(when(expr(f"_through > {position}"), col(value_col)))

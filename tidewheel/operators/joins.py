"""Unions, null-safe equi-joins and interval joins."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence, unix_micros

from tidewheel.functions.time import MICROSECOND, micros


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys are equal, as in `groupBy`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        expr(f"`{key}` <=> `{alias}`") for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*right_aliases.values())


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to `lookup` so that adaptive query execution can always split skew in `df`.

    AQE skips skew join optimization if an aggregation before or after the join shares its
    partitioning. Null-safe keys hash differently from grouping keys, which prevents that. As in a
    regular join, null keys never match.
    """
    return join_null_safe(df, lookup.dropna(subset=list(keys)), keys, how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Join on `keys` where the right time is in `[left time - before, left time + after]`.

    Supports batch and streaming input; if both streams have watermarks, Spark evicts rows that can
    no longer match. The join key includes a time bucket, so a hot key is spread across tasks and
    its rows are compared only with those nearby in time. `right` is replicated to two buckets, so
    it should be the smaller side.
    """
    bucket_width = micros(max(before + after, MICROSECOND))
    right_micros = unix_micros(right_time_col)
    first_bucket, last_bucket = (
        floor((right_micros + micros(offset)) / bucket_width)
        for offset in (-after, before)
    )
    right_aliases = {key: f"_right_{key}" for key in (*keys, "_bucket")}
    left = left.dropna(subset=list(keys)).withColumn(
        "_bucket", floor(unix_micros(left_time_col) / bucket_width)
    )
    right = (
        right.dropna(subset=list(keys))
        .withColumn("_bucket", explode(sequence(first_bucket, last_bucket)))
        .withColumnsRenamed(right_aliases)
    )
    conditions = [
        *(col(key) == col(alias) for key, alias in right_aliases.items()),
        col(right_time_col) >= col(left_time_col) - lit(before),
        col(right_time_col) <= col(left_time_col) + lit(after),
    ]
    return left.join(right, conditions).drop("_bucket", *right_aliases.values())

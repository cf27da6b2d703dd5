"""Top-N per key, deduplication and changelog snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidewheel.functions.columns import ColumnLike, as_column
from tidewheel.operators.ranges import explode_range


def top_n(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based rank in `rank_col`.

    Spark applies a row number limit both before and after the shuffle, so each map task emits at
    most `n` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_by_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key by `order_by`. Null is treated as a regular key value."""
    return top_n(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_by_key(
    df: DataFrame, keys: Sequence[ColumnLike], version_cols: Sequence[ColumnLike]
) -> DataFrame:
    """Return the row with the highest `version_cols` for each key."""
    return first_by_key(df, keys, [as_column(column).desc() for column in version_cols])


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number duplicate rows from 1 in `output_col`, making every row distinct."""
    counts = df.groupBy(*df.columns).agg(count("*").alias(output_col))
    return explode_range(counts, output_col, lit(1), col(output_col))


def changelog_snapshot(
    changelog: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[ColumnLike],
    deleted_col: str,
) -> DataFrame:
    """Return the latest changelog row per key, excluding keys whose latest row is a delete."""
    return (
        latest_by_key(changelog, keys, version_cols)
        .filter(~col(deleted_col))
        .drop(deleted_col)
    )

"""Compare two versions of a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, size, struct, when

from tidewheel.functions.columns import first_match


def reconcile(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key that differs between two tables, each of which must have unique keys.

    `difference` is MISSING (only in `old_df`), EXTRA (only in `new_df`) or CHANGED, in which case
    `changed_columns` lists the `compare_cols` that differ. The `old` and `new` columns hold the two
    rows as structs. Both keys and values are compared with null-safe equality.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*keys).alias("_key"), struct(*df.columns).alias(alias))

    old_row, new_row = col("old"), col("new")
    diff_exprs = [
        expr(f"IF(old.`{name}` <=> new.`{name}`, NULL, '{name}')")
        for name in compare_cols
    ]
    changed_cols = array_compact(array(*diff_exprs).cast("array<string>"))
    difference = first_match(
        {
            "MISSING": new_row.isNull(),
            "EXTRA": old_row.isNull(),
            "CHANGED": size(changed_cols) > 0,
        }
    )
    return (
        to_keyed_struct(old_df, "old")
        .join(to_keyed_struct(new_df, "new"), "_key", "full")
        .select(
            "_key.*",
            difference.alias("difference"),
            when(old_row.isNotNull() & new_row.isNotNull(), changed_cols).alias(
                "changed_columns"
            ),
            "old",
            "new",
        )
        .filter(col("difference").isNotNull())
    )

"""Helpers for column references and conditional expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or `default`. Null conditions do not match."""
    case_expr = None
    for label, condition in rules.items():
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    fallback = lit(default).cast("string")
    return fallback if case_expr is None else case_expr.otherwise(fallback)


def lookup_by_label(label: ColumnLike, values: Mapping[str, Column]) -> Column:
    """Return the value mapped to the row's label, or null if the label is not in `values`."""
    label = as_column(label)
    return coalesce(*(when(label == name, value) for name, value in values.items()))

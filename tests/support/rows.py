"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 4, 30, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after noon UTC on the last day of the datasets."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator counting the `column` values Spark evaluates."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    @arrow_udf(df.schema[column].dataType)
    def count_reads(values: pa.Array) -> pa.Array:
        read_count.add(len(values))
        return values

    return df.withColumn(column, count_reads(column)), read_count


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in records(data)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, using float values only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (1, 0) if v is None or isinstance(v, float) else (0, v) for v in row
        ]
        return exact_key, [
            round(v, 6) if isinstance(v, float) else math.inf for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal in any order, within floating-point tolerance."""
    actual_rows = collect_tuples(actual)
    expected_rows = (
        sort_rows(expected) if isinstance(expected, list) else collect_tuples(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate `expression` for each of `values`, which are exposed as column `x`."""
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return df.select("n", expression.alias("y")).toArrow().sort_by("n")["y"].to_pylist()

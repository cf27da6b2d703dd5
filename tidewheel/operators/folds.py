"""User-defined aggregates with mergeable partial states."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, arrow_udtf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# A task flushes its partial states once it holds this many, which bounds its memory usage.
_MAX_OPEN_STATES = 500_000


@dataclass(frozen=True)
class Fold:
    """An aggregate defined by an initial state and functions to add a row and merge two states.

    Both functions must be order-independent and return new states without mutating their arguments.
    `state_type` is the Spark type of the state; structs are passed to the functions as tuples.
    """

    name: str
    state_type: str
    start: object
    add: Callable[..., object]
    merge: Callable[[object, object], object]


def register_fold(spark: SparkSession, fold: Fold, key_type: str = "string") -> None:
    """Register the fold as SQL functions.

    The UDTF `<name>_parts` pre-aggregates rows of a key and values map-side, and the aggregate
    `<name>_merge` merges the few resulting partial states per key. This is safe for skewed keys:

        SELECT key, <name>_merge(state)
        FROM <name>_parts(TABLE(SELECT key, values... FROM rows)) GROUP BY key

    The aggregate `<name>(values...)` is more concise, but processes each group in a single task.
    """
    key_field = pa.field("key", to_arrow_type(DataType.fromDDL(key_type)))
    arrow_type = to_arrow_type(DataType.fromDDL(fold.state_type))

    def add_rows(*columns: pa.Array) -> pa.Scalar:
        state = fold.start
        for row in _rows(columns):
            state = fold.add(state, *row)
        return pa.scalar(state, arrow_type)

    def merge_states(states: pa.Array) -> pa.Scalar:
        return pa.scalar(reduce(fold.merge, _values(states), fold.start), arrow_type)

    class PartialFoldUDTF:
        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            states = {}
            for key, *values in _rows(rows.columns):
                states[key] = fold.add(states.get(key, fold.start), *values)
            arrow_schema = pa.schema([key_field, pa.field("state", arrow_type)])
            yield pa.table([list(states), list(states.values())], schema=arrow_schema)

    partial_schema = StructType.fromDDL(f"key {key_type}").add(
        "state", DataType.fromDDL(fold.state_type)
    )
    spark.udtf.register(
        f"{fold.name}_parts", arrow_udtf(PartialFoldUDTF, returnType=partial_schema)
    )
    for name, function in ((fold.name, add_rows), (f"{fold.name}_merge", merge_states)):
        spark.udf.register(name, arrow_udf(function, fold.state_type))


def fold_by_key(
    rows: DataFrame, keys: Sequence[str], inputs: Sequence[str], fold: Fold
) -> DataFrame:
    """Aggregate the `inputs` columns by key and return the keys with the final `state`.

    Rows are pre-aggregated map-side, so only one state per key and task is shuffled.
    """
    return merge_by_key(
        _fold_partitions(rows, keys, inputs, fold, fold.add), keys, fold
    )


def merge_by_key(states: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Merge partial states, e.g. from a new batch and a stored table, into one `state` per key."""
    sorted_states = states.repartition(*keys).sortWithinPartitions(*keys)
    return _fold_partitions(sorted_states, keys, ["state"], fold, fold.merge)


def _fold_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    fold: Fold,
    update_state: Callable[..., object],
) -> DataFrame:
    schema = StructType([rows.schema[key] for key in keys])
    schema = schema.add("state", DataType.fromDDL(fold.state_type))
    arrow_schema = to_arrow_schema(schema)
    key_count = len(keys)

    def to_record_batch(states: dict) -> pa.RecordBatch:
        return pa.record_batch(
            [*map(list, zip(*states)), list(states.values())], arrow_schema
        )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for row in chain.from_iterable(_rows(batch.columns) for batch in batches):
            key = row[:key_count]
            # Flush only on a new key, so that sorted input yields exactly one state per key.
            if len(states) >= _MAX_OPEN_STATES and key not in states:
                yield to_record_batch(states)
                states = {}
            states[key] = update_state(states.get(key, fold.start), *row[key_count:])
        if states:
            yield to_record_batch(states)

    return rows.select(*keys, *inputs).mapInArrow(fold_partition, schema)


def _rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_values, columns))


def _values(column: pa.Array) -> Iterable:
    return (
        _rows(column.flatten())
        if pa.types.is_struct(column.type)
        else column.to_pylist()
    )

"""Serialization of rows to and from binary key/value topic records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tidewheel.sinks import DELETED
from tidewheel.sources.files import READ_OPTIONS, WRITE_OPTIONS

RECORD_SCHEMA = "key binary, value binary"


def encode_records(
    df: DataFrame, keys: Sequence[str], raw_key: bool = False, *extra_cols: Column
) -> DataFrame:
    """Encode each row as a JSON or raw key and a JSON value. Deleted rows get a null value."""
    if raw_key and len(keys) != 1:
        raise ValueError("a raw key is exactly one column")
    options = WRITE_OPTIONS["json"]
    key = col(keys[0]).cast("string") if raw_key else to_json(struct(*keys), options)
    value = to_json(struct(*(name for name in df.columns if name != DELETED)), options)
    if DELETED in df.columns:
        value = when(~col(DELETED), value)
    record_cols = key.cast("binary").alias("key"), value.cast("binary").alias("value")
    return df.select(*record_cols, *extra_cols)


def decode_records(
    records: DataFrame, schema: StructType, keys: Sequence[str], raw_key: bool = False
) -> DataFrame:
    """Decode the output of `encode_records`, preserving columns other than `key` and `value`."""
    options = READ_OPTIONS["json"]
    key = col("key").cast("string")
    key_json = to_json(struct(key.cast(schema[keys[0]].dataType).alias(keys[0])))
    payload = coalesce(col("value").cast("string"), key_json if raw_key else key)
    extra_cols = [name for name in records.columns if name not in ("key", "value")]
    return records.select(
        inline(array(from_json(payload, schema, options))),
        col("value").isNull().alias(DELETED),
        *extra_cols,
    )

"""Avro codec for flat records in the Schema Registry wire format.

A frame consists of a zero magic byte, a big-endian schema ID and one record.

Spark's Avro functions need an extra package and accept trailing bytes and invalid UTF-8, both of
which must be quarantined. This module uses column expressions for encoding, header parsing and
decoding single-string records such as keys. Other records are decoded field by field, vectorized
over each Arrow batch.
"""

import json
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    reflect,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substr,
    substring,
    try_validate_utf8,
    unhex,
    when,
)

from tidewheel.functions.columns import ColumnLike, as_column

_HEADER_BYTES = 5
# Maps Avro primitive types to Spark SQL types.
_SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}


@dataclass(frozen=True)
class AvroField:
    """An Avro field of a primitive type. Nullable fields use the union `[null, type]`."""

    name: str
    type: str = "string"
    nullable: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.type, str) or self.type not in _SPARK_TYPES:
            raise ValueError(
                f"{self.name} is not of a primitive Avro type, or null and then one"
            )


AvroSchemas = Mapping[int, Sequence[AvroField]]


def parse_schema(schema_json: str) -> list[AvroField]:
    """Parse an Avro record schema from JSON and return its fields."""
    fields = []
    for field in json.loads(schema_json)["fields"]:
        match field["type"]:
            case ["null", avro_type]:
                fields.append(AvroField(field["name"], avro_type, nullable=True))
            case avro_type:
                fields.append(AvroField(field["name"], avro_type))
    return fields


def encode_frame(schema_id: int, fields: Sequence[AvroField]) -> Column:
    """Encode the columns named by `fields` as a frame, or null if a non-nullable field is null."""
    parts = [lit(_encode_header(schema_id))]
    for field in fields:
        value = col(field.name).cast(_SPARK_TYPES[field.type])
        union_index = lit(b"\x02" if field.nullable else b"")
        encoded = when(
            value.isNotNull(), concat(union_index, _encode(value, field.type))
        )
        parts.append(encoded.otherwise(lit(b"\x00")) if field.nullable else encoded)
    return concat(*parts)


def decode_frame(
    frame: ColumnLike, schemas: AvroSchemas, field_names: Sequence[str] | None = None
) -> Column:
    """Decode a frame into a struct, or null if it is malformed or has an unknown schema ID.

    The struct contains the fields of all `schemas`, or only `field_names` if given. Fields missing
    from the frame's writer schema are null.
    """
    frame = as_column(frame)
    header = substring(frame, 1, _HEADER_BYTES)
    payload = substr(frame, lit(_HEADER_BYTES + 1))
    schema_id = coalesce(
        *(when(header == _encode_header(known_id), known_id) for known_id in schemas)
    )
    match list({tuple(fields) for fields in schemas.values()}):
        case [(AvroField(name, "string", False),)]:
            text = _decode_single_string(payload)
            return when(
                schema_id.isNotNull() & text.isNotNull(), F.struct(text.alias(name))
            )

    field_types = {
        field.name: field.type for fields in schemas.values() for field in fields
    }
    field_types = {name: field_types[name] for name in field_names or field_types}

    @arrow_udf(
        ", ".join(
            f"`{name}` {_SPARK_TYPES[avro_type]}"
            for name, avro_type in field_types.items()
        )
    )
    def read_records(schema_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        return _decode_records(schema_ids, payloads, schemas, field_types)

    # Mark the UDF nondeterministic so a downstream filter does not evaluate it a second time.
    return read_records.asNondeterministic()(
        schema_id, when(schema_id.isNotNull(), payload)
    )


def _encode_header(schema_id: int) -> bytes:
    return struct.pack(">bi", 0, schema_id)


def _encode(value: Column, avro_type: str) -> Column:
    if avro_type in ("string", "bytes"):
        content = value.cast("binary")
        return concat(_encode_varint(length(content), 32), content)
    if avro_type in ("int", "long"):
        return _encode_varint(value, 32 if avro_type == "int" else 64)
    if avro_type == "boolean":
        return when(value, lit(b"\x01")).otherwise(lit(b"\x00"))
    return _encode_little_endian(value, avro_type)


def _encode_varint(number: Column, bit_width: int) -> Column:
    """Encode a `bit_width`-bit integer as a zigzag varint: seven bits per byte, low bits first."""
    number = number.cast("bigint")
    zigzag = shiftleft(number, 1).bitwiseXOR(shiftright(number, 63))
    hex_bytes = []
    for shift in range(0, bit_width, 7):
        remaining = shiftrightunsigned(zigzag, shift)
        continuation_bit = when(shiftrightunsigned(remaining, 7) != 0, 128).otherwise(0)
        hex_byte = lpad(F.hex(remaining.bitwiseAND(127) + continuation_bit), 2, "0")
        hex_bytes.append(when(remaining != 0, hex_byte) if shift else hex_byte)
    return unhex(concat_ws("", *hex_bytes))


def _encode_little_endian(number: Column, avro_type: str) -> Column:
    """Encode a float or double as little-endian IEEE 754 bytes.

    Uses JVM reflection because Spark SQL has no function that returns the raw bits.
    """
    int_type, hex_digits, methods = {
        "float": ("int", 8, ("Float.floatToIntBits", "Integer.reverseBytes")),
        "double": ("bigint", 16, ("Double.doubleToLongBits", "Long.reverseBytes")),
    }[avro_type]
    for method in methods:
        number = reflect(*map(lit, f"java.lang.{method}".rsplit(".", 1)), number).cast(
            int_type
        )
    return unhex(substring(lpad(F.hex(number), 16, "0"), -hex_digits, hex_digits))


def _decode_single_string(payload: Column) -> Column:
    """Decode a record consisting of exactly one string, or return null if it is malformed."""
    zigzag = lit(0).cast("bigint")
    in_prefix = lit(True)
    candidates = []
    for prefix_size in range(1, 6):
        byte = conv(F.hex(substring(payload, prefix_size, 1)), 16, 10).try_cast(
            "bigint"
        )
        zigzag += shiftleft(byte % 128, 7 * (prefix_size - 1))
        length_matches = (
            in_prefix & (byte < 128) & (zigzag == 2 * (length(payload) - prefix_size))
        )
        candidates.append(when(length_matches, substr(payload, lit(prefix_size + 1))))
        in_prefix &= byte >= 128
    return try_validate_utf8(coalesce(*candidates).cast("string"))


def _decode_records(
    schema_ids: pa.Array,
    payloads: pa.Array,
    schemas: AvroSchemas,
    field_types: Mapping[str, str],
) -> pa.Array:
    schema_ids = schema_ids.to_numpy(zero_copy_only=False)
    chunks = []
    take_indices = np.full(len(payloads), -1)
    for schema_id, fields in schemas.items():
        row_indices = np.flatnonzero(schema_ids == schema_id)
        reader = _BatchReader(payloads.take(row_indices))
        decoded = {field.name: reader.read(field) for field in fields}
        columns = [
            decoded[name] if name in decoded else reader.nulls(avro_type)
            for name, avro_type in field_types.items()
        ]
        is_valid = reader.is_sound & (reader.at == reader.end)
        take_indices[row_indices[is_valid]] = sum(map(len, chunks)) + np.flatnonzero(
            is_valid
        )
        chunks.append(pa.StructArray.from_arrays(columns, list(field_types)))
    return pa.concat_arrays(chunks).take(pa.array(take_indices, mask=take_indices < 0))


class _BatchReader:
    """Vectorized Avro reader that keeps a cursor per record and advances them field by field."""

    def __init__(self, payloads: pa.Array) -> None:
        _, offsets, data = payloads.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(payloads) + 1)
        self._data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.at, self.end = bounds[:-1], bounds[1:]
        self.is_sound = np.ones(len(payloads), bool)

    def read(self, field: AvroField) -> pa.Array:
        """Read the next field of every record, marking truncated or malformed records invalid."""
        present = self.is_sound.copy()
        if field.nullable:
            union_index = self._number(present)
            self.is_sound &= (union_index == 0) | (union_index == 1)
            present = self.is_sound & (union_index == 1)
        return self._values(field.type, present)

    def nulls(self, avro_type: str) -> pa.Array:
        """Return an all-null array for a field missing from the writer schema."""
        return self._values(avro_type, np.zeros_like(self.is_sound))

    def _values(self, avro_type: str, present: np.ndarray) -> pa.Array:
        if avro_type in ("string", "bytes"):
            return self._contents(present, avro_type == "string")
        if avro_type in ("int", "long"):
            raw_values = self._number(present)
            values = raw_values.astype(np.int32 if avro_type == "int" else np.int64)
        else:
            dtype = np.dtype(
                {"boolean": "u1", "float": "<f4", "double": "<f8"}[avro_type]
            )
            byte_indices = self._skip(present * dtype.itemsize)[:, None] + np.arange(
                dtype.itemsize
            )
            raw_values = self._data[byte_indices].view(dtype).ravel()
            values = raw_values.astype(bool) if avro_type == "boolean" else raw_values
        if avro_type in ("int", "boolean"):
            self.is_sound &= ~present | (values == raw_values)
        return pa.array(values, mask=~present)

    def _skip(self, lengths: np.ndarray) -> np.ndarray:
        """Advance each cursor by its length, if in bounds, and return the previous positions."""
        in_bounds = (lengths >= 0) & (lengths <= self.end - self.at)
        self.is_sound &= in_bounds
        starts, self.at = self.at, self.at + lengths * in_bounds
        return starts

    def _number(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        for shift in range(0, 64, 7):
            byte = self._data[self._skip(present.astype(np.int64))] * present
            zigzag |= (byte & 127).astype(np.uint64) << shift
            self.is_sound &= (byte <= 1) | (shift < 63)
            present = self.is_sound & (byte >= 128)
            if not present.any():
                break
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _contents(self, present: np.ndarray, is_text: bool) -> pa.Array:
        starts = self._skip(self._number(present))
        # Build a zero-copy array over the record bytes, with the field values at the even indices.
        offsets = np.append(np.column_stack([starts, self.at]), len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        value_indices = 2 * np.arange(len(starts))
        if is_text:
            self.is_sound &= _is_utf8(slices.take(value_indices))
        contents = slices.take(pa.array(value_indices, mask=~(present & self.is_sound)))
        return contents.cast(pa.string() if is_text else pa.binary())


def _is_utf8(contents: pa.Array) -> np.ndarray:
    """Return a boolean mask of the values that are valid UTF-8.

    Arrow validates a whole array at once, so the rare invalid values are located by bisection.
    """
    try:
        contents.cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = len(contents) // 2
        masks = map(_is_utf8, (contents[:mid], contents[mid:])) if mid else [[False]]
        return np.concatenate(list(masks))
    return np.ones(len(contents), bool)

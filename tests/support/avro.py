"""Encode and decode Avro frames with the Apache Avro library bundled with Spark."""

import json
import struct

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tidewheel.functions.avro import AvroField, AvroSchemas


class ReferenceAvroCodec:
    """Independent reference implementation for cross-checking the project's Avro codec."""

    def __init__(self, schemas: AvroSchemas) -> None:
        self._java = SparkSession.active()._jvm.java
        self._avro = SparkSession.active()._jvm.org.apache.avro
        self._fields, self._schemas = schemas, {}
        for schema_id, fields in schemas.items():
            field_defs = [
                {"name": f.name, "type": ["null", f.type] if f.nullable else f.type}
                for f in fields
            ]
            schema_json = json.dumps(
                {"type": "record", "name": "Message", "fields": field_defs}
            )
            self._schemas[schema_id] = self._avro.Schema.Parser().parse(schema_json)
        self._decoders = self._avro.io.DecoderFactory.get()
        self._readers = {
            schema_id: self._avro.generic.GenericDatumReader(schema)
            for schema_id, schema in self._schemas.items()
        }

    def write(self, schema_id: int, **values: object) -> bytes:
        def to_avro_json(field: AvroField) -> object:
            value = values.get(field.name)
            value = value.decode("latin-1") if isinstance(value, bytes) else value
            return (
                {field.type: value} if field.nullable and value is not None else value
            )

        # Use Avro's JSON encoding so that each number gets the Java type its field requires.
        record_json = json.dumps(
            {field.name: to_avro_json(field) for field in self._fields[schema_id]}
        )
        decoder = self._decoders.jsonDecoder(self._schemas[schema_id], record_json)
        record = self._readers[schema_id].read(None, decoder)
        buffer = self._java.io.ByteArrayOutputStream()
        encoder = self._avro.io.EncoderFactory.get().directBinaryEncoder(buffer, None)
        self._avro.generic.GenericDatumWriter(self._schemas[schema_id]).write(
            record, encoder
        )
        return struct.pack(">bi", 0, schema_id) + bytes(buffer.toByteArray())

    def read(self, frame: bytes | None) -> dict | None:
        if (
            not frame
            or len(frame) < 5
            or int.from_bytes(frame[:5]) not in self._readers
        ):
            return None
        decoder = self._decoders.binaryDecoder(frame[5:], None)
        try:
            record = self._readers[int.from_bytes(frame[:5])].read(None, decoder)
        except Py4JJavaError:
            return None
        record_json = record.toString()
        # The Avro library replaces invalid UTF-8 with U+FFFD instead of raising an error.
        return (
            json.loads(record_json)
            if decoder.isEnd() and "\ufffd" not in record_json
            else None
        )

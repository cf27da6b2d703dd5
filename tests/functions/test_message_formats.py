"""Tests for strict JSON and framed Avro. The malformed messages are synthetic."""

import pytest
from pyspark.sql.functions import isnull

from tests.support.avro import ReferenceAvroCodec
from tests.support.rows import at, evaluate_expression
from tidewheel.functions.avro import AvroField, decode_frame, parse_schema, encode_frame

SCHEMAS = {
    7: [AvroField("x", nullable=True)],
    300: [
        AvroField("x"),
        AvroField("count", "long"),
        AvroField("score", "double", nullable=True),
    ],
}


def test_frames_match_reference_codec(spark):
    texts = ["", "x" * 63, "é" * 32, "海" * 3000, "x" * 1_100_000, None]
    encoded = evaluate_expression(spark, encode_frame(7, SCHEMAS[7]), "string", texts)
    assert encoded == [ReferenceAvroCodec(SCHEMAS).write(7, x=text) for text in texts]
    assert (
        evaluate_expression(spark, decode_frame("x", SCHEMAS)["x"], "binary", encoded)
        == texts
    )


def test_frames_are_decoded_by_schema_id(spark):
    codec = ReferenceAvroCodec(SCHEMAS)
    frames = [
        codec.write(7, x="a"),
        codec.write(300, x="b", count=-(2**63), score=0.25),
    ]
    assert evaluate_expression(spark, decode_frame("x", SCHEMAS), "binary", frames) == [
        {"x": "a", "count": None, "score": None},
        {"x": "b", "count": -(2**63), "score": 0.25},
    ]


def test_malformed_frames_decode_to_null(spark):
    valid_frame = ReferenceAvroCodec(SCHEMAS).write(
        300, x="abc", count=2**40, score=1.0
    )
    header = b"\0\0\0\0\x07"
    malformed = [
        *(valid_frame[:length] for length in range(len(valid_frame))),
        *(None, valid_frame + b"\0", b"\1" + valid_frame[1:], b"\0\0\0\0\x08\0"),
        *(header + body for body in (b"\x04", b"\x02\x01", b"\x02\x02\xff")),
        header + b"\x02" + b"\xff" * 12,
    ]
    assert all(
        evaluate_expression(
            spark, isnull(decode_frame("x", SCHEMAS)), "binary", malformed
        )
    )


@pytest.mark.parametrize(
    ("kind", "column", "values"),
    [
        ("int", "int", [0, -1, 63, 64, -65, 2**31 - 1, -(2**31)]),
        ("long", "bigint", [0, 1, 2**35, 2**63 - 1, -(2**63)]),
        ("double", "double", [0.0, -0.1, 1e308, 5e-324]),
        ("float", "float", [0.5, -3.25, 1.000030517578125 - 2**-23]),
        ("boolean", "boolean", [True, False]),
        ("bytes", "binary", [b"", b"\xff\0"]),
    ],
)
def test_primitive_types_match_reference_codec_and_round_trip(
    spark, kind, column, values
):
    schemas, values = {1: [AvroField("x", kind, nullable=True)]}, [*values, None]
    encoded = evaluate_expression(spark, encode_frame(1, schemas[1]), column, values)
    assert encoded == [
        ReferenceAvroCodec(schemas).write(1, x=value) for value in values
    ]
    assert (
        evaluate_expression(spark, decode_frame("x", schemas)["x"], "binary", encoded)
        == values
    )


def test_single_string_key_is_decoded_without_python_udf(spark, capsys):
    schemas = {1: [AvroField("key")]}
    texts = ["", "x" * 63, "é" * 32, "海" * 3000]
    valid = [ReferenceAvroCodec(schemas).write(1, key=text) for text in texts]
    header = valid[0][:5]
    malformed = [None, b"", header, valid[2][:-1], valid[1] + b"\0", b"\0\0\0\0\2\0"]
    malformed += [header + body for body in (b"\x01", b"\x02\xff", b"\x80", b"\x03ab")]
    key = decode_frame("x", schemas)["key"]
    assert evaluate_expression(spark, key, "binary", valid + malformed) == texts + [
        None
    ] * len(malformed)
    spark.range(1).selectExpr("binary(string(id)) AS x").select(key).explain()
    assert "Python" not in capsys.readouterr().out


def test_parses_schema_from_json():
    fields = '{"name": "a", "type": "int"}, {"name": "b", "type": ["null", "string"]}'
    expected = [AvroField("a", "int"), AvroField("b", nullable=True)]
    assert parse_schema(f'{{"fields": [{fields}]}}') == expected
    with pytest.raises(ValueError, match="tags"):
        parse_schema('{"fields": [{"name": "tags", "type": {"type": "array"}}]}')

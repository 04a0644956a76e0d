"""Tests for message framing, Avro payloads and schemas. The corrupt messages are synthetic."""

import json
from urllib.error import URLError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.operators.feeds import normalize_historical
from skyledger.operators.messages import decode_messages, encode_messages
from skyledger.schemas import (
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    RECORD_COLUMNS,
    RESPONSE_SCHEMA,
    REGISTRY_SCHEMA,
)
from skyledger.sources.registry import (
    RECORD_SCHEMA_TEXT,
    RegistryService,
    Subject,
    resolve_schemas,
)
from skyledger.sources.tables import read_table
from skyledger.sources.topics import KafkaTopic, from_kafka_rows, to_kafka_rows
from tests import builders
from tests.builders import (
    frame,
    make_history_body,
    make_message,
    observation,
    make_response,
    schema_text,
    table,
)


@pytest.fixture(scope="module")
def subject(spark) -> Subject:
    return resolve_schemas(table(spark, builders.schema_versions(), REGISTRY_SCHEMA))


def decode(spark, subject, values, *fields) -> list:
    messages_df = table(
        spark,
        (make_message(n, value) for n, value in enumerate(values)),
        MESSAGE_SCHEMA,
    )
    return decode_messages(messages_df.coalesce(1), subject, *fields).collect()


def test_java_avro_decodes_published_messages(spark):
    responses = table(
        spark, [make_response(1, make_history_body(), name="Quận 1")], RESPONSE_SCHEMA
    )
    value = (
        encode_messages(normalize_historical(responses), schema_id=258)
        .first()
        .msg_value
    )
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(RECORD_SCHEMA_TEXT)
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(value[5:], None)
    record = json.loads(reader.read(None, decoder).toString())
    assert value[:5] == b"\x00\x00\x00\x01\x02" and decoder.isEnd()
    assert list(record.values()) == [
        "Quận 1",
        "2024-01-02T01:00:00+07:00",
        "2024-01-02T06:00:00+07:00",
        "2024-01-02T18:00:00+07:00",
        *(
            30.0,
            33.5,
            1010.0,
            70,
            40,
            10000,
            2.5,
            120,
            "Clouds",
            "scattered clouds",
            802,
            23.91,
        ),
    ]


RECORDS = st.builds(
    observation,
    district=st.text(),
    weather_description=st.integers(0, 9000).map(lambda size: "é" * size),
    temp=st.floats(width=32, allow_nan=False),
    humidity=st.integers(-(2**31), 2**31 - 1),
    clouds=st.sampled_from([0, -1, 63, 64, -65, 2**31 - 1, -(2**31)]),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORDS, min_size=30, max_size=40))
def test_records_encode_to_expected_bytes_and_round_trip(spark, subject, records):
    values = [
        row.msg_value
        for row in encode_messages(table(spark, records, RECORD_SCHEMA)).collect()
    ]
    assert values == [frame(record) for record in records]
    for record, decoded in zip(records, decode(spark, subject, values)):
        expected = record | {"timestamp": record["timestamp"].isoformat()}
        assert tuple(decoded.record) == tuple(expected[name] for name in RECORD_COLUMNS)


def test_detects_every_truncation_without_corrupting_next_message(spark, subject):
    valid_frame = frame(observation(), 7)
    values = [
        value
        for size in range(len(valid_frame))
        for value in (valid_frame[:size], valid_frame)
    ]
    decoded = decode(spark, subject, values)
    expected = ["short_frame"] * 5 + ["bad_body"] * (len(valid_frame) - 5)
    assert [row.reason for row in decoded[::2]] == expected
    assert {(row.reason, row.record.district) for row in decoded[1::2]} == {
        (None, "Alder")
    }


def test_malformed_messages_get_expected_reject_reason(spark, subject):
    valid_frame = frame(observation())
    invalid_utf8 = (
        b"\xff",
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xe1\xba",
    )
    cases = [
        (None, "null_value"),
        (b'{"temp": 30}', "bad_magic"),
        (frame(observation(), 2), "unknown_schema"),
        (valid_frame[:5] + builders.encode_varint(-1) + valid_frame[6:], "bad_body"),
        (
            valid_frame[:5] + builders.encode_varint(2**31 - 1) + valid_frame[6:],
            "bad_body",
        ),
        (valid_frame[:5] + b"\x80" * 200, "bad_body"),
        *(
            (frame(observation(clouds=n)), "bad_body")
            for n in (2**31, -(2**31) - 1, 2**62)
        ),
        *((frame(observation(sunset=text)), "bad_body") for text in invalid_utf8),
        (frame(observation(feed=b"\xff"), 4_000_000_000), "bad_body"),
        (frame(observation(sunset="\x00ậ😀�")), None),
        (frame(observation(timestamp="soon")) + b"trailing", None),
    ]
    values, reasons = zip(*cases)
    assert tuple(row.reason for row in decode(spark, subject, values)) == reasons


def test_fields_resolve_by_name_and_missing_fields_use_latest_default(spark, subject):
    values = [
        frame(observation(), schema_id) for schema_id in builders.FIELDS_BY_SCHEMA_ID
    ]
    records = [
        row.record for row in decode(spark, subject, values, subject.latest_fields)
    ]
    assert len({record[:16] for record in records}) == 1
    assert [record[16:] for record in records] == [
        (-1, "unknown"),
        (9.5, "unknown"),
        (9.5, "poll"),
    ]


def make_widened_schema() -> str:
    """Return the record's Avro schema with widened types, nullable fields and extra fields."""
    overrides = {"temp": "double", "visibility": "long", "clouds": ["int", "null"]}
    overrides |= {"gust": ["null", "float"], "note": [{"type": "string"}, "null"]}
    overrides |= {"micros": "long", "wet": "boolean", "windy": ["null", "boolean"]}
    types = dict(field.split(":") for field in builders.V1_FIELDS) | overrides
    fields = [{"name": name, "type": avro_type} for name, avro_type in types.items()]
    return json.dumps({"type": "record", "name": "Weather", "fields": fields})


def encode_with_java_avro(spark, schema_text: str, record: dict) -> bytes:
    """Encode a record with the Java Avro library and frame it with schema ID 2."""
    avro = spark._jvm.org.apache.avro
    sink = spark._jvm.java.io.ByteArrayOutputStream()
    schema = avro.Schema.Parser().parse(schema_text)
    union_types = {
        "clouds": "int",
        "gust": "float",
        "note": "string",
        "windy": "boolean",
    }
    union_values = {
        key: {avro_type: record[key]}
        for key, avro_type in union_types.items()
        if record[key] is not None
    }
    decoder = avro.io.DecoderFactory.get().jsonDecoder(
        schema, json.dumps(record | union_values)
    )
    datum = avro.generic.GenericDatumReader(schema).read(None, decoder)
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(sink, None)
    avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    return b"\0\0\0\0\2" + sink.toByteArray()


def test_nullable_and_widened_fields_match_java_avro(spark):
    subject = Subject.of(
        "weather_topic", [(1, 1, RECORD_SCHEMA_TEXT), (2, 2, make_widened_schema())]
    )
    base_record = {name: observation(timestamp="soon")[name] for name in RECORD_COLUMNS}
    full_record = base_record | {
        "gust": 9.5,
        "note": "é",
        "micros": -(2**63),
        "wet": True,
        "windy": False,
    }
    sparse_record = full_record | {
        "temp": 0.1,
        "gust": None,
        "note": None,
        "micros": 2**63 - 1,
        "windy": None,
    }
    records = [
        full_record,
        sparse_record,
        full_record | {"visibility": 2**40, "wet": False},
        full_record | {"clouds": None},
    ]
    values = [
        encode_with_java_avro(spark, make_widened_schema(), record)
        for record in records
    ]

    messages_df = table(
        spark,
        (make_message(n, value) for n, value in enumerate(values)),
        MESSAGE_SCHEMA,
    )
    widened_df = decode_messages(
        messages_df.coalesce(1), subject, subject.latest_fields
    ).select("record.*")
    assert [row.asDict() for row in widened_df.collect()] == records
    reencoded = encode_messages(widened_df, 2, fields=subject.writers[2]).collect()
    assert [row.msg_value for row in reencoded] == values
    decoded_v1 = decode(
        spark, subject, [*values, *(values[1][:size] for size in range(-14, 0))]
    )
    assert [row.reason for row in decoded_v1] == [None, None] + ["bad_body"] * 16
    assert decoded_v1[0].record.asDict() == base_record


def test_invalid_or_incompatible_schemas_are_treated_as_unknown(spark, caplog):
    invalid_schemas = [
        "{",
        "[]",
        schema_text(builders.V1_FIELDS[1:]),
        schema_text([*builders.V1_FIELDS, "extra:bytes"]),
    ]
    subject = Subject.of(
        "weather_topic", ((n, n, text) for n, text in enumerate(invalid_schemas, 1))
    )
    assert not subject.versions and subject.refused == (1, 2, 3, 4)
    assert "schema 3 of weather_topic cannot be read: it lacks district" in caplog.text
    assert decode(spark, subject, [frame(observation())])[0].reason == "unknown_schema"


def test_registry_client_retries_when_service_is_unavailable():
    versions_url = "http://registry.invalid/subjects/weather_topic-value/versions"
    first_version = {"version": 1, "id": 9, "schema": RECORD_SCHEMA_TEXT}
    responses = {versions_url: [1], f"{versions_url}/1": first_version}
    calls = []

    def fake_call(url, payload):
        calls.append(url)
        if len(calls) <= 3:
            raise URLError("not up yet")
        return {"id": 9} if payload else responses[url]

    service = RegistryService(
        "http://registry.invalid/", attempts=2, pause_seconds=0, call=fake_call
    )
    with pytest.raises(URLError):
        service.subject("weather_topic")
    assert service.subject("weather_topic") == Subject.as_published(schema_id=9)
    assert (
        service.subject("weather_topic").versions
        and calls.count(f"{versions_url}/1") == 1
    )
    assert service.register_record("weather_topic") == 9


def test_kafka_rows_are_unkeyed_and_map_back_to_messages(spark):
    records = table(spark, [observation()], RECORD_SCHEMA).selectExpr("*", "4 AS step")
    produced_df = to_kafka_rows(encode_messages(records, headers=["step"]))
    headers_type = "array<struct<key:string,value:binary>>"
    assert produced_df.dtypes == [("value", "binary"), ("headers", headers_type)]
    assert produced_df.first().headers == [("step", b"4")]
    consumed_df = produced_df.selectExpr(
        "binary(NULL) AS key",
        "value",
        "'weather_topic' AS topic",
        "2 AS partition",
        "5L AS offset",
        "now() AS timestamp",
    )
    row = decode_messages(from_kafka_rows(consumed_df), Subject.as_published()).first()
    assert (row.msg_partition, row.msg_offset, row.record.district) == (2, 5, "Alder")


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss():
    topic = KafkaTopic("broker.invalid:9092", read_options={"minPartitions": "64"})
    options = topic.source_options()
    expected = {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert expected.items() <= options.items()

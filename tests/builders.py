"""Builders for test rows and messages. All names, readings and errors are synthetic."""

import json
import struct
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

LOCAL_TZ = timezone(timedelta(hours=7))
START = datetime(2024, 3, 1, tzinfo=LOCAL_TZ)

V1_FIELDS = (
    "district:string timestamp:string sunrise:string sunset:string temp:float feels_like:float "
    "pressure:float humidity:int clouds:int visibility:int wind_speed:float wind_deg:int "
    "weather_main:string weather_description:string weather_id:int dew_point:float"
).split()
V2_FIELDS = [*V1_FIELDS, "wind_gust:float"]
V3_FIELDS = ["feed:string", *reversed(V2_FIELDS)]
FIELDS_BY_SCHEMA_ID = {1: V1_FIELDS, 7: V2_FIELDS, 4_000_000_000: V3_FIELDS}
FIELD_DEFAULTS = {"wind_gust": -1.0, "feed": "unknown"}


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from local midnight on 1 March 2024."""
    return START + timedelta(**offset)


def observation(district="Alder", timestamp=START, **changes) -> dict:
    """Build a realistic observation record, including its partition date."""
    return {
        "district": district,
        "timestamp": timestamp,
        "sunrise": "2024-03-01T06:00:00+07:00",
        "sunset": "2024-03-01T18:00:00+07:00",
        "temp": 30.0,
        "feels_like": 33.5,
        "pressure": 1010.0,
        "humidity": 70,
        "clouds": 40,
        "visibility": 10000,
        "wind_speed": 2.5,
        "wind_deg": 120,
        "weather_main": "Clouds",
        "weather_description": "scattered clouds",
        "weather_id": 802,
        "dew_point": 24.0,
        "date": (
            timestamp.astimezone(LOCAL_TZ).date()
            if isinstance(timestamp, datetime)
            else None
        ),
    } | changes


def make_current_body(temp=30.0, humidity=70, **changes) -> dict:
    """Build a valid response body for the current-conditions feed."""
    return {
        "name": "Quận 1",
        "sys": {"sunrise": 1704150000, "sunset": 1704193200},
        "main": {
            "temp": temp,
            "feels_like": 33.5,
            "pressure": 1010,
            "humidity": humidity,
        },
        "clouds": {"all": 40},
        "visibility": 10000,
        "wind": {"speed": 2.5, "deg": 120},
        "weather": [{"id": 802, "main": "Clouds", "description": "scattered clouds"}],
    } | changes


def make_history_body(**changes) -> dict:
    """Build a valid response body for the historical feed."""
    return {
        "dt": 1704132000,
        "sunrise": 1704150000,
        "sunset": 1704193200,
        "temp": 30.0,
        "feels_like": 33.5,
        "pressure": 1010,
        "humidity": 70,
        "dew_point": 23.91,
        "clouds": 40,
        "visibility": 10000,
        "wind_speed": 2.5,
        "wind_deg": 120,
        "weather": [{"id": 802, "main": "Clouds", "description": "scattered clouds"}],
    } | changes


def make_response(
    response_id, body, name="Alder", status=200, requested_at=START, fetched_at=None
):
    """Build a response row, serializing ``body`` as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "name": name,
        "requested_at": requested_at,
        "fetched_at": fetched_at or requested_at + timedelta(seconds=response_id),
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def encode_varint(value: int) -> bytes:
    """Encode an integer as an Avro zigzag varint."""
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def frame(record: dict, schema_id: int = 1) -> bytes:
    """Encode a record field by field in Confluent Avro wire format, independently of skyledger."""
    encoded = b"\x00" + schema_id.to_bytes(4, "big")
    for name, avro_type in (
        field.split(":") for field in FIELDS_BY_SCHEMA_ID.get(schema_id, V1_FIELDS)
    ):
        value = ({"wind_gust": 9.5, "feed": "poll"} | record)[name]
        if avro_type == "string":
            text = (
                value.astimezone(LOCAL_TZ).isoformat()
                if isinstance(value, datetime)
                else value
            )
            raw = text if isinstance(text, bytes) else text.encode()
            encoded += encode_varint(len(raw)) + raw
        else:
            encoded += (
                encode_varint(value) if avro_type == "int" else struct.pack("<f", value)
            )
    return encoded


def make_message(
    offset, value, partition=0, topic="weather_topic", sent_at=START
) -> dict:
    """Build a message log row."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": topic,
        "msg_time": sent_at,
        "msg_value": value,
    }


def schema_text(field_specs: list[str]) -> str:
    """Build an Avro schema JSON string from ``name:type`` field specs."""
    fields = [dict(zip(("name", "type"), field.split(":"))) for field in field_specs]
    for field in fields:
        if field["name"] in FIELD_DEFAULTS:
            field["default"] = FIELD_DEFAULTS[field["name"]]
    return json.dumps({"type": "record", "name": "Weather", "fields": fields})


def schema_versions() -> list[dict]:
    """Build schema registry rows for the three schema versions."""
    subject = "weather_topic-value"
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "version": version,
            "schema_text": schema_text(field_specs),
        }
        for version, (schema_id, field_specs) in enumerate(
            FIELDS_BY_SCHEMA_ID.items(), 1
        )
    ]


def table(spark, rows, schema):
    """Create a DataFrame from dicts. Missing columns are null and extra keys are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def generate_observations(spark, num_rows: int, num_districts: int):
    """Generate one observation per district every three hours from ``START``, in time order."""
    poll_index = F.expr(f"id DIV {num_districts}")
    columns = {name: F.lit(value) for name, value in observation().items()}
    float_columns = [
        name for name, value in observation().items() if isinstance(value, float)
    ]
    columns |= {name: columns[name].cast("float") for name in float_columns}
    columns |= {
        "district": F.md5((F.col("id") % num_districts).cast("string")),
        "timestamp": F.timestamp_seconds(
            int(START.timestamp()) + poll_index * 3 * 3600
        ),
        "date": F.date_add(columns["date"], F.floor(poll_index / 8).cast("int")),
    }
    return (
        spark.range(num_rows, numPartitions=num_rows // 10**6 + 1)
        .withColumns(columns)
        .drop("id")
    )


def write_parquet_file(path: Path, rows, schema) -> None:
    """Write dicts to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def create_embedded_database(spark) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the driver JVM, with logging off."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"

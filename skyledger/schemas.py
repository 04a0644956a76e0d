"""Explicit schemas for every table the library reads or writes. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


OBSERVATION_KEY_SCHEMA = struct_of(district=StringType(), timestamp=TimestampType())

# The 16 observation fields, in message serialization order.
RECORD_SCHEMA = struct_of(
    district=StringType(),
    timestamp=TimestampType(),
    sunrise=StringType(),
    sunset=StringType(),
    temp=FloatType(),
    feels_like=FloatType(),
    pressure=FloatType(),
    humidity=IntegerType(),
    clouds=IntegerType(),
    visibility=IntegerType(),
    wind_speed=FloatType(),
    wind_deg=IntegerType(),
    weather_main=StringType(),
    weather_description=StringType(),
    weather_id=IntegerType(),
    dew_point=FloatType(),
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
KEY_COLUMNS = tuple(OBSERVATION_KEY_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in RECORD_COLUMNS if name not in KEY_COLUMNS)

HISTORY_SCHEMA = struct_of(RECORD_SCHEMA, date=DateType())

LOCATION_SCHEMA = struct_of(name=StringType(), lat=DoubleType(), lon=DoubleType())

LOCATION_LIST_SCHEMA = struct_of(
    list_id=LongType(), received_at=TimestampType(), body=StringType()
)

RESPONSE_SCHEMA = struct_of(
    response_id=LongType(),
    name=StringType(),
    requested_at=TimestampType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
    error=StringType(),
)

MESSAGE_SCHEMA = struct_of(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    headers=MapType(StringType(), StringType()),
)

REGISTRY_SCHEMA = struct_of(
    schema_id=LongType(),
    subject=StringType(),
    version=IntegerType(),
    schema_text=StringType(),
)

TABLE_SCHEMAS = {
    "locations": LOCATION_SCHEMA,
    "location_lists": LOCATION_LIST_SCHEMA,
    "current_responses": RESPONSE_SCHEMA,
    "history_responses": RESPONSE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "schema_versions": REGISTRY_SCHEMA,
    "raw_observations": RECORD_SCHEMA,
    "merged_observations": HISTORY_SCHEMA,
    "weather_data": OBSERVATION_KEY_SCHEMA,
}

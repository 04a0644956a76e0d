"""Message wire format: a zero magic byte, a four-byte big-endian schema ID, then an Avro body."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import RECORD_SCHEMA_ID, ZONE
from skyledger.functions.avro import Field, from_avro_body, to_avro_body
from skyledger.operators.records import to_iso_strings
from skyledger.sources.registry import RECORD_FIELDS, Subject

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5
QUARANTINE_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_time",
    "msg_value",
    "schema_id",
    "reason",
)


def encode_messages(
    records: DataFrame,
    schema_id: int = RECORD_SCHEMA_ID,
    timezone: str = ZONE,
    headers: Sequence[str] = (),
    fields: Sequence[Field] = RECORD_FIELDS,
) -> DataFrame:
    """Encode each complete record as a message, with timestamps as ISO strings in ``timezone``.

    ``fields`` must match the schema registered as ``schema_id``. The columns named in ``headers``
    become message headers, so that a message can be traced to its source.
    """
    formatted_records = to_iso_strings(
        records.select(*headers, *(field.name for field in fields)), timezone
    )
    frame_header = F.lit(MAGIC_BYTE + schema_id.to_bytes(HEADER_BYTES - 1, "big"))
    header_entries = [
        part for name in headers for part in (F.lit(name), F.col(name).cast("string"))
    ]
    return formatted_records.select(
        F.concat(frame_header, to_avro_body(fields)).alias("msg_value"),
        F.create_map(*header_entries).cast("map<string,string>").alias("headers"),
    )


def parse_headers(messages: DataFrame) -> DataFrame:
    """Add ``schema_id`` from the frame header, or a ``reason`` if it is missing or invalid."""
    value = F.col("msg_value")
    header_error = (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) < HEADER_BYTES, "short_frame")
        .when(F.substring(value, 1, 1) != F.lit(MAGIC_BYTE), "bad_magic")
    )
    schema_id = F.conv(F.hex(F.substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast(
        "bigint"
    )
    return messages.withColumns(
        {"schema_id": F.when(header_error.isNull(), schema_id), "reason": header_error}
    )


def decode_messages(
    messages: DataFrame, subject: Subject, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Decode each message on the subject's topic using the writer schema ID in its header.

    Adds ``record``, a struct of ``fields``. An undecodable message gets a ``reason`` instead:
    ``null_value``, ``short_frame``, ``bad_magic``, ``unknown_schema`` or ``bad_body``.
    """
    parsed_messages = parse_headers(messages.filter(F.col("topic") == subject.topic))
    body = F.substr("msg_value", F.lit(HEADER_BYTES + 1))
    record = from_avro_body(body, F.col("schema_id"), subject.writers, fields)
    is_unknown_schema = ~F.col("schema_id").isin(list(subject.writers))
    decode_error = F.when(is_unknown_schema, "unknown_schema").when(
        F.col("record").isNull(), "bad_body"
    )
    return parsed_messages.withColumn("record", record).withColumn(
        "reason", F.coalesce("reason", decode_error)
    )


def drop_decoded_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``msg_value`` to null for decoded messages, since ``record`` makes it redundant."""
    return decoded.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )


def flatten_record(decoded: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` followed by the fields of the ``record`` struct."""
    return decoded.select(*passthrough_columns, "record.*")

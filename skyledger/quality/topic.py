"""Quality checks for topic messages: schema usage, offset gaps and late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.functions.times import SECOND, floor_div, local_date
from skyledger.operators.messages import (
    HEADER_BYTES,
    decode_messages,
    flatten_record,
    parse_headers,
)
from skyledger.operators.records import parse_event_time, split_rejects
from skyledger.operators.series import with_adjacent_values
from skyledger.schemas import KEY_COLUMNS
from skyledger.sources.registry import RECORD_FIELDS, SUBJECT_SUFFIX, Subject

# Limits each task's sort to 32,768 rows, even for a topic partition with a trillion messages.
_OFFSET_BUCKET_WIDTHS = (2**14, 2**28)


def schema_usage(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Return message statistics and the registered and latest versions per topic and schema ID."""
    valid_df, _ = split_rejects(parse_headers(messages))
    usage_df = valid_df.groupBy("topic", "schema_id").agg(
        F.count("*").alias("messages"),
        F.sum(F.length("msg_value") - HEADER_BYTES).alias("body_bytes"),
        F.min("msg_time").alias("first_sent"),
        F.max("msg_time").alias("last_sent"),
    )
    latest_df = schema_versions.groupBy("subject").agg(
        F.max("version").alias("latest_version")
    )
    return (
        usage_df.withColumn("subject", F.concat("topic", F.lit(SUBJECT_SUFFIX)))
        .join(schema_versions, ["subject", "schema_id"], "left")
        .join(latest_df, "subject", "left")
        .select(
            "topic", "schema_id", "version", "latest_version", *usage_df.columns[2:]
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between each topic partition's first and last message."""
    keys = ["topic", "msg_partition"]
    offset = F.col("msg_offset")
    offsets_df = messages.select(*keys, offset, "msg_time")
    adjacent_df = with_adjacent_values(
        offsets_df,
        keys,
        "msg_offset",
        _OFFSET_BUCKET_WIDTHS,
        F.struct(offset, "msg_time"),
    )
    gap_size = F.col("after.msg_offset") - offset - 1
    return adjacent_df.filter(gap_size > 0).select(
        *keys,
        (offset + 1).alias("first_missing"),
        (offset + gap_size).alias("last_missing"),
        gap_size.alias("missing"),
        F.col("msg_time").alias("time_before"),
        F.col("after.msg_time").alias("time_after"),
    )


def arrival_delays(
    messages: DataFrame, subject: Subject, zone: str = ZONE
) -> DataFrame:
    """Count records by send date and arrival delay in calendar days."""
    key_fields = [field for field in RECORD_FIELDS if field.name in KEY_COLUMNS]
    decoded_df, _ = split_rejects(decode_messages(messages, subject, key_fields))
    records_df = parse_event_time(flatten_record(decoded_df, "msg_time"), zone)
    sent_date = local_date("msg_time", zone)
    days_late = F.datediff(sent_date, local_date("timestamp", zone))
    max_delay_micros = F.max(F.unix_micros("msg_time") - F.unix_micros("timestamp"))
    return records_df.groupBy(
        sent_date.alias("sent_date"), days_late.alias("days_late")
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct("district").alias("districts"),
        floor_div(max_delay_micros, SECOND).alias("max_delay_seconds"),
    )

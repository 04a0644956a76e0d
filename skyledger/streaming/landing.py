"""Consume the observation topic into the raw table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from skyledger.defaults import ZONE
from skyledger.functions.avro import Field, record_type
from skyledger.operators.messages import (
    QUARANTINE_COLUMNS,
    decode_messages,
    flatten_record,
    drop_decoded_payloads,
)
from skyledger.operators.records import parse_event_time, split_rejects
from skyledger.runtime import evaluate_once, staged, union_all
from skyledger.schemas import struct_of
from skyledger.sources.batches import Outbox
from skyledger.sources.files import make_timestamped_name
from skyledger.sources.registry import RECORD_FIELDS, Subject
from skyledger.sources.tables import scan_parquet, write_split
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import start_foreach_batch, start_stateful_foreach_batch

# Lineage columns stored with each raw record: its source message and the run that ingested it.
_MESSAGE_METADATA_SCHEMA = struct_of(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    schema_id=LongType(),
    run=IntegerType(),
)
_MESSAGE_ID_COLUMNS = ["msg_partition", "msg_offset", "msg_time"]
_QUARANTINE_SCHEMA = struct_of(
    _MESSAGE_METADATA_SCHEMA,
    topic=StringType(),
    msg_value=BinaryType(),
    reason=StringType(),
)


class UndecodableMessageError(ValueError):
    """Raised in strict mode when a message cannot be decoded."""


@dataclass(frozen=True)
class LandingJob:
    """Writes each message exactly once, to ``raw_path`` or, with a reason, to ``quarantine_path``.

    ``schemas`` maps a topic name to its registry subject. It is called for every batch, so new
    schema versions are picked up without a restart. In ``strict`` mode, an undecodable message
    fails the job and none of its batch is committed. All three paths must be on one file system.

    ``fields`` is the reader schema for all message versions. It defaults to the standard record
    fields, which downcasts wider numeric types. Pass a subject's ``latest_fields`` to preserve
    added fields and widened types.
    """

    topic: Topic
    schemas: Callable[[str], Subject]
    raw_path: str
    quarantine_path: str
    progress_path: str
    zone: str = ZONE
    strict: bool = False
    run: int | None = None
    fields: tuple[Field, ...] = RECORD_FIELDS

    def __post_init__(self) -> None:
        if conflicts := {field.name for field in self.fields} & {
            *_QUARANTINE_SCHEMA.names,
            "outcome",
        }:
            raise ValueError(
                f"the raw table has its own columns named {', '.join(sorted(conflicts))}"
            )

    def start(self, spark: SparkSession, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, or start from the earliest message if there is none."""
        handler = partial(self.land_batch, self._outbox(spark))
        return start_foreach_batch(
            self.topic.read_messages(spark), handler, self.progress_path, every
        )

    def start_distinct(
        self, spark: SparkSession, every: str | None = None
    ) -> StreamingQuery:
        """Ingest only the first occurrence of each record, however late its duplicates arrive.

        Records without a parseable timestamp are quarantined. The state holds a 32-byte hash per
        record, and schemas are resolved only once, at startup.
        """
        decoded_df = self._decode(self.topic.read_messages(spark))
        timestamp_error = F.when(F.col("timestamp").isNull(), "no_timestamp")
        decoded_df = drop_decoded_payloads(
            decoded_df.withColumn("reason", F.coalesce("reason", timestamp_error))
        )
        # Streaming dropDuplicates shuffles every duplicate, so deduplicate each Arrow batch first.
        is_first = F.arrow_udf(_is_first_in_batch, BooleanType()).asNondeterministic()(
            "identity"
        )
        hashed_df = decoded_df.withColumn(
            "identity", evaluate_once(_dedup_hash(self.fields))
        )
        deduped_df = (
            hashed_df.withColumn("leads", is_first)
            .filter("leads")
            .dropDuplicates(["identity"])
        )
        handler = partial(self._store, self._outbox(spark))
        return start_stateful_foreach_batch(
            deduped_df.select(*decoded_df.columns), handler, self.progress_path, every
        )

    def land_batch(self, outbox: Outbox, messages: DataFrame, batch_name: str) -> None:
        """Decode and write a batch in one pass, unless an earlier attempt already wrote it."""
        self._store(outbox, drop_decoded_payloads(self._decode(messages)), batch_name)

    def retry_quarantined(self, spark: SparkSession) -> int:
        """Ingest quarantined messages whose schema is now registered, and return their count.

        The quarantine table is not modified. Recovered message IDs are tracked alongside the
        checkpoint, so no message is ingested twice, even after its raw row has been removed.
        """
        recovered_ids_path = f"{self.progress_path}/rescued"
        targets = {"ids": recovered_ids_path, "records": self.raw_path}
        outbox = Outbox(spark, f"{self.progress_path}/rescue-outbox", targets)
        outbox.flush()
        quarantined_df = scan_parquet(spark, self.quarantine_path, _QUARANTINE_SCHEMA)
        pending_df = quarantined_df.filter(F.col("reason") == "unknown_schema").join(
            scan_parquet(spark, recovered_ids_path, _MESSAGE_METADATA_SCHEMA),
            _MESSAGE_ID_COLUMNS,
            "left_anti",
        )
        valid_df, _ = split_rejects(self._decode(pending_df))
        with staged(valid_df.select(*self.raw_schema.names), "rescued") as recovered_df:

            def write_recovered(output_dir: str) -> None:
                recovered_df.select(*_MESSAGE_ID_COLUMNS).write.parquet(
                    f"{output_dir}/ids"
                )
                recovered_df.write.parquet(f"{output_dir}/records")

            if count := recovered_df.count():
                outbox.send(make_timestamped_name(), write_recovered)
            return count

    @property
    def raw_schema(self) -> StructType:
        """The schema of the raw table."""
        field_types = {field.name: field.dataType for field in record_type(self.fields)}
        return struct_of(
            struct_of(**field_types | {"timestamp": TimestampType()}),
            _MESSAGE_METADATA_SCHEMA,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw table, which holds ingested rows that a merge has not yet archived."""
        return scan_parquet(spark, self.raw_path, self.raw_schema)

    def resume_report(self, spark: SparkSession) -> DataFrame:
        """Return per-partition row counts and boundary offsets for earlier runs and this ``run``.

        A gap between ``last_offset_before`` and ``first_offset_after`` indicates expired messages.
        """
        consumed_df = union_all(
            scan_parquet(spark, path, _MESSAGE_METADATA_SCHEMA).withColumn(
                "landed", F.lit(path == self.raw_path)
            )
            for path in (self.raw_path, self.quarantine_path)
        )
        is_earlier_run = F.col("run") < self.run
        is_current_run = F.col("run") == self.run
        return consumed_df.groupBy("msg_partition").agg(
            F.count_if(F.col("landed") & is_earlier_run).alias("landed_before"),
            F.count_if(F.col("landed") & is_current_run).alias("landed_after"),
            F.max(F.when(is_earlier_run, F.col("msg_offset"))).alias(
                "last_offset_before"
            ),
            F.min(F.when(is_current_run, F.col("msg_offset"))).alias(
                "first_offset_after"
            ),
        )

    def _decode(self, messages: DataFrame) -> DataFrame:
        decoded_df = decode_messages(
            messages, self.schemas(self.topic.name), self.fields
        )
        parsed_df = parse_event_time(
            flatten_record(decoded_df, *QUARANTINE_COLUMNS), self.zone
        )
        return parsed_df.withColumn("run", F.lit(self.run).cast("int"))

    def _outbox(self, spark: SparkSession) -> Outbox:
        targets = {
            "outcome=rejected": self.quarantine_path,
            "outcome=accepted": self.raw_path,
        }
        return Outbox(spark, f"{self.progress_path}/outbox", targets)

    def _store(self, outbox: Outbox, df: DataFrame, batch_name: str) -> None:
        def write_batch(output_dir: str) -> None:
            _, rejected_df = write_split(df, F.col("reason").isNotNull(), output_dir)
            if self.strict and (bad_row := rejected_df.first()):
                location = f"{bad_row.topic} partition {bad_row.msg_partition} offset {bad_row.msg_offset}"
                raise UndecodableMessageError(f"{bad_row.reason} at {location}")

        outbox.send(batch_name, write_batch)


def stream_observations(
    spark: SparkSession, topic: Topic, subject: Subject, zone: str = ZONE
) -> DataFrame:
    """Stream the topic's decodable records, for consumers that manage their own checkpoints."""
    valid_df, _ = split_rejects(decode_messages(topic.read_messages(spark), subject))
    return parse_event_time(flatten_record(valid_df), zone)


def _dedup_hash(fields: tuple[Field, ...]) -> Column:
    """Hash valid records by content, and rejected rows by message ID so that each one is kept."""
    # Adding zero normalizes -0.0 to 0.0, and JSON serializes all NaN values identically.
    values = (
        (F.col(name) + 0.0 if field_type in ("float", "double") else F.col(name)).alias(
            name
        )
        for name, field_type, *_ in fields
        if name != "timestamp"
    )
    record_json = F.to_json(F.struct(F.unix_micros("timestamp"), *values))
    message_id_json = F.to_json(
        F.struct("msg_partition", "msg_offset", F.unix_micros("msg_time"))
    )
    return F.unhex(
        F.sha2(
            F.when(F.col("reason").isNull(), record_json).otherwise(message_id_json),
            256,
        )
    )


def _is_first_in_batch(identities: pa.Array) -> pa.Array:
    """Return a boolean mask marking the first occurrence of each value in an Arrow batch."""
    _, first_indices = np.unique(
        identities.dictionary_encode().indices.to_numpy(), return_index=True
    )
    return pa.array(np.isin(np.arange(len(identities)), first_indices))

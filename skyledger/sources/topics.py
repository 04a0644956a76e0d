"""Message topics backed by Kafka or by a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import (
    MAX_BATCH_BYTES,
    MAX_BATCH_MESSAGES,
    RECORD_SCHEMA_ID,
    TOPIC,
)
from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.sources.batches import append_batch
from skyledger.sources.tables import scan_parquet, stream_parquet

# monotonically_increasing_id() starts each task's IDs at a multiple of this value.
_IDS_PER_TASK = 2**33


class Topic(Protocol):
    """A named message log and the schema ID that consumers use to decode its records."""

    name: str
    schema_id: int

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish rows of ``msg_value`` and ``headers`` as unkeyed messages."""

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Stream from the earliest offset, skipping messages that expired before being read."""

    def retained(self, spark: SparkSession) -> DataFrame:
        """Return all retained messages as a batch DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. Publishing a named batch is idempotent."""

    path: str
    name: str = TOPIC
    schema_id: int = RECORD_SCHEMA_ID
    batch_bytes: int = MAX_BATCH_BYTES

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Append the messages, mapping each Spark partition to its own topic partition.

        Offsets continue from each partition's last retained offset. There is no broker to assign
        them, so only one job may publish at a time.
        """
        existing_df = self.retained(messages.sparkSession).filter(
            F.col("topic") == self.name
        )
        end_offsets_df = existing_df.groupBy("msg_partition").agg(
            F.max("msg_offset") + 1
        )
        start_offsets = end_offsets_df.agg(
            F.map_from_entries(F.collect_list(F.struct("*")))
        ).scalar()
        row_index = F.monotonically_increasing_id() % _IDS_PER_TASK
        output_df = messages.select(
            (F.zeroifnull(start_offsets[F.spark_partition_id()]) + row_index).alias(
                "msg_offset"
            ),
            F.spark_partition_id().alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            F.current_timestamp().alias("msg_time"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "headers",
        )
        append_batch(output_df, self.path, batch_name)

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Stream the directory, skipping files that are deleted before being read."""
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.batch_bytes, skip_missing=True
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""
        return scan_parquet(spark, self.path, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the Spark Kafka connector.

    ``client_options`` apply to both source and sink, e.g. ``kafka.security.protocol``.
    ``read_options`` apply only to the source, e.g. ``minPartitions`` and ``maxOffsetsPerTrigger``.
    """

    brokers: str
    name: str = TOPIC
    schema_id: int = RECORD_SCHEMA_ID
    read_options: Mapping[str, str] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish the messages. Replayed batches are resent and later deduplicated by the merge."""
        to_kafka_rows(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic."""
        reader = spark.readStream.format("kafka").options(**self.source_options())
        return from_kafka_rows(reader.load())

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read the topic from its earliest to its latest offsets as a batch DataFrame."""
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.client_options,
        }

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
            # A topic has few partitions; without this each would be read by a single task.
            "maxRecordsPerPartition": "1000000",
            **self.client_options,
            **self.read_options,
        }


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    headers = F.transform(
        F.map_entries("headers"),
        lambda entry: F.struct(
            entry.key.alias("key"), entry.value.cast("binary").alias("value")
        ),
    )
    return messages.select(F.col("msg_value").alias("value"), headers.alias("headers"))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message columns used by ``FolderTopic``."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )

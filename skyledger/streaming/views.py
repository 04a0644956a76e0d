"""Materialized views maintained incrementally from a stream of ingested observations.

Each view is a streaming aggregation whose updated rows are written to a partitioned table. Partial
aggregation combines a hot district's rows before the shuffle. The aggregation emits totals rather
than deltas, so replaying a batch is idempotent and never double-counts.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from skyledger.defaults import ZONE
from skyledger.functions.times import (
    HOUR,
    SLOT_UTC_OFFSET,
    floor_div,
    local_date,
    add_micros,
)
from skyledger.functions.weather import is_thunder, is_wet
from skyledger.operators.readings import filter_timestamped_readings
from skyledger.operators.series import run_number
from skyledger.schemas import RECORD_SCHEMA, VALUE_COLUMNS, struct_of
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.registry import Subject
from skyledger.sources.topics import Topic
from skyledger.streaming.landing import stream_observations
from skyledger.streaming.runner import parse_batch_id, start_stateful_foreach_batch


class MaterializedView(ABC):
    """Base class for a view stored at ``path``, partitioned by the last column of ``schema``."""

    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, self.schema, self.schema.names[-1])

    def start(
        self, stream_df: DataFrame, checkpoint_path: str, every: str | None = None
    ) -> StreamingQuery:
        """Start updating the view from an observation stream, resuming from ``checkpoint_path``."""
        return start_stateful_foreach_batch(
            self.aggregate(stream_df), self.store, checkpoint_path, every
        )

    def follow(
        self,
        topic: Topic,
        get_subject: Callable[[str], Subject],
        checkpoint_path: str,
        every: str | None = None,
        zone: str = ZONE,
    ) -> None:
        """Update the view from a topic, blocking until the streaming query terminates.

        A running query only knows the schemas registered when it started. If a new one has been
        registered, the batch is aborted and reprocessed by a new query, so no messages are lost.
        """

        def store_if_schema_unchanged(updates_df: DataFrame, batch_key: str) -> None:
            if get_subject(topic.name) != subject:
                raise RuntimeError(f"the schemas of {topic.name} have changed")
            self.store(updates_df, batch_key)

        while True:
            subject = get_subject(topic.name)
            updates_df = self.aggregate(
                stream_observations(self.table.spark, topic, subject, zone)
            )
            query = start_stateful_foreach_batch(
                updates_df, store_if_schema_unchanged, checkpoint_path, every
            )
            try:
                query.awaitTermination()
                return
            except StreamingQueryException:
                if get_subject(topic.name) == subject:
                    raise

    def store(self, updates_df: DataFrame, batch_key: str) -> None:
        """Upsert a batch's updated rows, rewriting only the affected partitions."""
        self.table.upsert(updates_df, self.keys)

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""
        return self.table.read().drop(self.table.column)

    @abstractmethod
    def aggregate(self, observations_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation, including the table's partition column."""


class WindowStats(MaterializedView):
    """Per-district statistics over 24-hour windows sliding every six hours from local midnight."""

    keys = ("district", "window_start")
    schema = struct_of(
        district=StringType(),
        window_start=TimestampType(),
        readings=LongType(),
        min_temp=FloatType(),
        mean_temp=DoubleType(),
        max_temp=FloatType(),
        wet_readings=LongType(),
        date=DateType(),
    )

    def aggregate(self, observations_df: DataFrame) -> DataFrame:
        start_offset = f"{-SLOT_UTC_OFFSET % (6 * HOUR)} microseconds"
        window = F.window("timestamp", "24 hours", "6 hours", start_offset)
        stats_df = (
            filter_timestamped_readings(observations_df)
            .groupBy("district", window)
            .agg(
                F.count("*").alias("readings"),
                F.min("temp").alias("min_temp"),
                F.avg("temp").alias("mean_temp"),
                F.max("temp").alias("max_temp"),
                F.count_if(is_wet()).alias("wet_readings"),
            )
        )
        flattened_df = stats_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        return flattened_df.withColumn("date", local_date("window_start"))


class LatestConditions(MaterializedView):
    """The latest record per district by event time, with the district's record count in ``seen``.

    A batch can update districts across the whole table, so each batch writes only its updated rows
    to a separate partition, and readers select the latest version per district. Every
    ``snapshot_every`` batches, a full snapshot is written instead. Partitions are reused as a ring
    buffer that never overwrites the latest snapshot.
    """

    snapshot_every = 16
    keys = ("district",)
    schema = struct_of(RECORD_SCHEMA, seen=LongType(), part=IntegerType())

    def aggregate(self, observations_df: DataFrame) -> DataFrame:
        timestamped_df = observations_df.filter(F.col("timestamp").isNotNull())
        latest_df = timestamped_df.groupBy("district").agg(
            F.max(F.struct("timestamp", *VALUE_COLUMNS)).alias("newest"),
            F.count("*").alias("seen"),
        )
        return latest_df.select("district", "newest.*", "seen")

    def store(self, updates_df: DataFrame, batch_key: str) -> None:
        batch_id = parse_batch_id(batch_key)
        ring_size = 2 * self.snapshot_every
        if batch_id and batch_id % self.snapshot_every == 0:
            partitions = (
                prev_id % ring_size
                for prev_id in range(batch_id - self.snapshot_every, batch_id)
            )
            existing_df = self.table.read_partitions(partitions).drop("part")
            updates_df = self._last_versions(existing_df.unionByName(updates_df))
        self.table.overwrite_partitions(
            updates_df.withColumn("part", F.lit(batch_id % ring_size))
        )

    def read(self) -> DataFrame:
        return self._last_versions(super().read())

    @staticmethod
    def _last_versions(df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.columns), "seen").alias("last")
        return df.groupBy("district").agg(latest_row).select("last.*")


class RainEpisodes(MaterializedView):
    """Wet readings sessionized into episodes per district, with a maximum gap of four hours.

    Spark's session windows would have to drop late rows or rewrite every session in each batch.
    Instead, this view stores one span per district and four-hour tumbling window, within which no
    gap can exceed the limit. Spans are merged into episodes on read, so a late reading can connect
    two episodes while rewriting only its own date partition.
    """

    max_gap = 4 * HOUR
    keys = ("district", "period")
    schema = struct_of(
        district=StringType(),
        period=LongType(),
        started=TimestampType(),
        ended=TimestampType(),
        readings=LongType(),
        thunder=BooleanType(),
        date=DateType(),
    )

    def aggregate(self, observations_df: DataFrame) -> DataFrame:
        wet_df = observations_df.filter(F.col("timestamp").isNotNull() & is_wet())
        period = floor_div(F.unix_micros("timestamp"), self.max_gap).alias("period")
        spans_df = wet_df.groupBy("district", period).agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.count("*").alias("readings"),
            F.bool_or(is_thunder()).alias("thunder"),
        )
        period_start = F.timestamp_micros(F.col("period") * self.max_gap)
        return spans_df.withColumn("date", local_date(period_start))

    def read(self) -> DataFrame:
        window = Window.partitionBy("district").orderBy("period")
        is_same_episode = F.col("started") <= add_micros(
            F.lag("ended").over(window), self.max_gap
        )
        sessionized_df = (
            super().read().withColumn("episode", run_number(is_same_episode, window))
        )
        episodes_df = sessionized_df.groupBy("district", "episode").agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("readings").alias("readings"),
            F.bool_or("thunder").alias("thunder"),
        )
        return episodes_df.drop("episode")


VIEWS = {
    "window-stats": WindowStats,
    "latest-conditions": LatestConditions,
    "rain-episodes": RainEpisodes,
}

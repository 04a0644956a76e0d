"""Shared helpers for starting streaming queries.

Every job takes ``every``: a trigger interval such as ``"30 seconds"`` for a long-running query, or
``None`` to process all available data and then stop.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.runtime import staged

BatchHandler = Callable[[DataFrame, str], object]

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, progress_path: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints its offsets and state to ``progress_path``.

    Backfills arrive days or weeks late and must not be dropped, so no job has a watermark and state
    never expires. State is kept off-heap in RocksDB unless the session configures a state store.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = writer.option("checkpointLocation", progress_path).trigger(**trigger)
    if spark.conf.get(_STATE_STORE_CONFIG_KEY, None) is not None:
        return writer.start()
    spark.conf.set(_STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_CONFIG_KEY)


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    progress_path: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch name that is stable across replays.

    The name includes the query ID, so batches from a query with a new checkpoint are not mistaken
    for replays from an older query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, progress_path, every)


def parse_batch_id(batch_name: str) -> int:
    """Extract the zero-based batch ID from a name generated by ``start_foreach_batch``."""
    return int(batch_name.rpartition("-")[2])


def start_stateful_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    progress_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a stateful stream, passing new or updated rows to ``handler``.

    Each batch is materialized first, so state is updated exactly once however often ``handler``
    reads it. This also lets ``handler`` use adaptive execution, which stateful queries disable.
    """

    def stage_and_process(changes_df: DataFrame, batch_name: str) -> None:
        with staged(changes_df, "changes", stream.sparkSession) as staged_df:
            handler(staged_df, batch_name)

    return start_foreach_batch(
        stream, stage_and_process, progress_path, every, mode="update"
    )

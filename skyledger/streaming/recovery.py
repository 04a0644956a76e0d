"""Match failed polls to their successful retries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampType

from skyledger.functions.times import MINUTE, SECOND, slot_of
from skyledger.operators.series import as_of_join
from skyledger.runtime import cached, union_all
from skyledger.schemas import RESPONSE_SCHEMA, struct_of
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.provider import REQUEST_KEY
from skyledger.streaming.runner import start_foreach_batch

RECOVERY_WINDOW = 10 * MINUTE

_CALL_SCHEMA = StructType(
    [field for field in RESPONSE_SCHEMA if field.name not in ("body", "error")]
)
_LEDGER_SCHEMA = struct_of(
    _CALL_SCHEMA, recovery_id=LongType(), recovered_at=TimestampType(), slot=LongType()
)


def _is_successful() -> Column:
    return F.col("status").eqNullSafe(200)


def match_recoveries(calls: DataFrame) -> DataFrame:
    """Match each failed call to the first success of the same request in the next ten minutes."""
    timestamped_df = calls.withColumn("at", F.unix_micros("fetched_at"))
    failures_df = timestamped_df.filter(~_is_successful())
    has_name = F.col("name").isNotNull()
    join_keys = [*REQUEST_KEY, "at"]
    successes_df = timestamped_df.filter(_is_successful() & has_name)
    successes_df = successes_df.groupBy(*join_keys).agg(
        F.min("response_id").alias("id")
    )
    failure_keys_df = failures_df.filter(has_name).select(*join_keys).distinct()
    recoveries_df = (
        as_of_join(failure_keys_df, successes_df, REQUEST_KEY, "at", SECOND)
        .filter(F.col("after.at") - F.col("at") <= RECOVERY_WINDOW)
        .select(
            *join_keys,
            F.col("after.id").alias("recovery_id"),
            F.timestamp_micros("after.at").alias("recovered_at"),
        )
    )
    return failures_df.join(recoveries_df, join_keys, "left").drop("at")


class RecoveryLedger:
    """Stores every API call, without its response body, at ``path``, partitioned by polling slot.

    A stream-stream outer join would delay the most recent failures and drop late successes.
    Instead, the ledger recomputes matches in the slots affected by each batch, so a failure is
    visible immediately and is updated whenever its successful retry arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, _LEDGER_SCHEMA, "slot")

    def start(
        self, stream: DataFrame, progress_path: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts a stream of responses into the ledger."""
        calls = stream.select(
            *_CALL_SCHEMA.names, slot_of("requested_at").alias("slot")
        )
        return start_foreach_batch(
            calls, lambda batch_df, _: self._record(batch_df), progress_path, every
        )

    def failures(self) -> DataFrame:
        """Return the failed calls. ``recovery_id`` is null for unrecovered polls."""
        return self.table.read().filter(~_is_successful()).drop("slot")

    def _record(self, calls: DataFrame) -> None:
        def upsert_calls(existing_df: DataFrame) -> DataFrame:
            # Response IDs are unique, so an ID that is already stored means this batch is a replay.
            previous_df = existing_df.select(*calls.columns).join(
                calls, "response_id", "left_anti"
            )
            merged_df = previous_df.unionByName(calls)
            return union_all(
                [match_recoveries(merged_df), merged_df.filter(_is_successful())]
            )

        with cached(calls):
            self.table.revise(self.table.partitions_of(calls), upsert_calls)

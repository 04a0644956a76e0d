"""Reconcile retained topic messages against the raw and history tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.operators.messages import decode_messages, flatten_record
from skyledger.operators.records import parse_event_time
from skyledger.operators.skew import join_lookup
from skyledger.runtime import stage, staged, union_all
from skyledger.schemas import KEY_COLUMNS, VALUE_COLUMNS
from skyledger.sources.batches import append_batch
from skyledger.sources.registry import Subject

log = logging.getLogger(__name__)

_MESSAGE_COLUMNS = (
    "msg_time",
    "msg_partition",
    "msg_offset",
    "topic",
    "msg_key",
    "msg_value",
)


class ReconciliationResult(NamedTuple):
    """The ``state`` of each key, plus counts of undecodable messages and missing timestamps."""

    keys: DataFrame
    undecodable: int
    untimed: int


def reconcile_topic(
    messages: DataFrame,
    subject: Subject,
    raw: DataFrame,
    history: DataFrame,
    replay_path: str,
    zone: str = ZONE,
) -> ReconciliationResult:
    """Compare the latest message per district and timestamp with the raw and history tables.

    The state is ``merged`` if the history has an identical record, else ``landed`` if the raw table
    does, else ``differs`` if either has the key, and otherwise ``missing``. Messages in the last
    two states are appended to ``replay_path`` with their original bytes, as a message directory
    that a consumer can read. Neither table is modified.
    """
    key_columns = list(KEY_COLUMNS)
    values = F.struct(*VALUE_COLUMNS).alias("values")
    records = flatten_record(
        decode_messages(messages, subject), *_MESSAGE_COLUMNS, "reason"
    )
    with staged(parse_event_time(records, zone), "decoded") as decoded:
        undecodable_count, missing_timestamp_count = decoded.agg(
            F.count("reason"),
            F.count_if(F.col("reason").isNull() & F.col("timestamp").isNull()),
        ).first()
        by_key = decoded.filter(F.col("timestamp").isNotNull()).groupBy(*key_columns)
        latest = by_key.agg(
            F.count("*").alias("messages"),
            F.max(F.struct(*_MESSAGE_COLUMNS, values)).alias("last"),
        )
        latest = stage(
            latest.select(*key_columns, "messages", "last.*"), "last-messages"
        )
    log.info(
        "%s: %d undecodable, %d without a timestamp",
        subject.topic,
        undecodable_count,
        missing_timestamp_count,
    )

    # The topic retains days and the history years, so filter by time to avoid shuffling most rows.
    time_range = latest.agg(
        F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
    ).first()
    bounds = (F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_range)
    stored = union_all(
        table.select(
            *key_columns,
            F.struct(*VALUE_COLUMNS).alias("stored"),
            F.lit(state).alias("state")
        )
        for state, table in (("merged", history), ("landed", raw))
    ).filter(F.col("timestamp").between(*bounds))
    # The max() below relies on alphabetical order matching precedence: merged > landed > differs.
    state = F.when(F.col("stored") == F.col("values"), F.col("state")).otherwise(
        "differs"
    )
    compared = stored.join(latest, key_columns).select(
        *key_columns, state.alias("state")
    )
    # Grouping by the join key itself would stop Spark from splitting skewed partitions in the join.
    matched = compared.groupBy(
        "district", F.unix_micros("timestamp").alias("micros")
    ).agg(F.max("timestamp").alias("timestamp"), F.max("state").alias("state"))
    reconciled = join_lookup(
        latest.drop("values"), matched.drop("micros"), key_columns, "left"
    )
    reconciled = stage(reconciled.fillna("missing", "state"), "states")
    append_batch(
        reconciled.filter(F.col("state").isin("missing", "differs"))[_MESSAGE_COLUMNS],
        replay_path,
    )
    key_states = reconciled.select(
        *key_columns, "messages", "msg_partition", "msg_offset", "state"
    )
    return ReconciliationResult(key_states, undecodable_count, missing_timestamp_count)

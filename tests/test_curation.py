"""Tests for the curated table and for reconciling the topic against the stored tables."""

from skyledger.plans.curation import CuratedHistory
from skyledger.plans.reconciliation import reconcile_topic
from skyledger.schemas import (
    HISTORY_SCHEMA,
    LOCATION_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
)
from skyledger.sources.registry import Subject
from skyledger.sources.topics import FolderTopic
from tests.builders import at, frame, make_message, observation, table
from tests.compare import list_data_files, collect_sorted_rows


def test_curation_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    history_rows = [
        observation(temp=31.0),
        observation(" ÁLDER", at(hours=1)),
        observation("Nowhere"),
    ]
    raw_rows = [
        observation(temp=29.0),
        observation(timestamp=None),
        observation(humidity=0),
    ]
    input_dfs = table(spark, history_rows, HISTORY_SCHEMA), table(
        spark, raw_rows, RECORD_SCHEMA
    )
    curated = CuratedHistory(spark, str(tmp_path))
    assert curated.read().isEmpty()
    for _ in range(2):
        curated.build(*input_dfs, table(spark, [{"name": "Alder"}], LOCATION_SCHEMA))
        clean_rows = collect_sorted_rows(
            curated.read(), "name", "slot", "candidates", "temp"
        )
        assert clean_rows == [("Alder", at(), 3, 29)]
        reasons = [
            reason for (reason,) in collect_sorted_rows(curated.rejects(), "reason")
        ]
        assert reasons == ["implausible_humidity", "no_name", "no_timestamp"]
    assert any("clean/date=2024-03-01" in path for path in list_data_files(tmp_path))
    curated.build(*input_dfs, table(spark, [], LOCATION_SCHEMA))
    assert curated.read().isEmpty() and curated.rejects().count() == 6


def test_unreconciled_messages_are_saved_for_replay_with_original_bytes(
    spark, tmp_path
):
    records = [observation(name) for name in ("Merged", "Landed", "Revised", "Lost")]
    records += [observation("Revised", temp=1.0), observation(timestamp="soon")]
    # The last message is corrupt on purpose.
    payloads = [*map(frame, records), b"junk"]
    messages_df = table(
        spark,
        (make_message(n, payload) for n, payload in enumerate(payloads)),
        MESSAGE_SCHEMA,
    )
    raw_df = table(spark, records[:2], RECORD_SCHEMA)
    history_df = table(spark, records[0:3:2], HISTORY_SCHEMA)
    result = reconcile_topic(
        messages_df, Subject.as_published(), raw_df, history_df, str(tmp_path)
    )
    assert collect_sorted_rows(result.keys, "district", "messages", "state") == [
        ("Landed", 1, "landed"),
        ("Lost", 1, "missing"),
        ("Merged", 1, "merged"),
        ("Revised", 2, "differs"),
    ]
    assert (result.undecodable, result.untimed) == (1, 1)
    replay_rows = collect_sorted_rows(
        FolderTopic(str(tmp_path)).retained(spark), "msg_offset", "msg_value"
    )
    assert replay_rows == [(3, payloads[3]), (4, payloads[4])]

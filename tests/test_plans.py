"""Tests for physical plan properties that affect performance on large tables."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.trailing import trailing_day_stats
from skyledger.catalog import all_queries
from skyledger.operators.locations import filter_configured_locations
from skyledger.plans.merge import preview_merge
from skyledger.runtime import scratch_folder, scratch_scope
from skyledger.schemas import HISTORY_SCHEMA, RECORD_SCHEMA
from skyledger.sources import files
from skyledger.sources.partitioned import store_history
from tests.builders import at, generate_observations, observation, table
from tests.compare import get_physical_plan, get_shuffle_partition_counts


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "daily_district_summary",
            {"district", "timestamp", "temp", "dew_point", "date"},
            "date",
        ),
        ("heat_spells", {"district", "feels_like", "date"}, "feels_like"),
        ("wind_rose", {"district", "wind_speed", "wind_deg"}, "wind_speed"),
        ("temperature_anomalies", {"district", "timestamp", "temp"}, "temp"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, sample_dir, name, columns, pushed
):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert re.search(rf"PushedFilters: .*\({pushed}", plan)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_response_bodies_are_parsed_once_in_jvm_at_any_scale(spark, data_root, scale):
    plan = get_physical_plan(
        all_queries()["normalize_historical"](spark, str(data_root / scale))
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_messages_are_decoded_once_with_topic_filter_pushed_down(spark, sample_dir):
    plan = get_physical_plan(all_queries()["arrival_delays"](spark, sample_dir))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert "EqualTo(topic,weather_topic)" in plan


def test_merge_preview_prunes_history_to_affected_date_partitions(spark, tmp_path):
    rows = [observation(), observation(timestamp=at(days=1))]
    history = store_history(table(spark, rows, HISTORY_SCHEMA), str(tmp_path))
    plan = get_physical_plan(
        preview_merge(table(spark, rows[:1], RECORD_SCHEMA), history.read())
    )
    assert re.search(r"PartitionFilters: .*2024-03-01", plan)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    name = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("name")
    )
    df = spark.range(60_000).select(name, F.sha1(F.col("id").cast("string")))
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_advisoryPartitionSizeInBytes="64k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
        adaptive_skewJoin_skewedPartitionFactor="2",
    ):
        filtered_df = filter_configured_locations(df, spark.range(3).select(name))
        assert len(filtered_df.collect()) == 20_002
        assert "skew=true" in get_physical_plan(filtered_df)


def test_trailing_window_shuffle_partitions_scale_with_row_count(spark):
    skewed_df = table(
        spark,
        [observation(timestamp=at(seconds=n)) for n in range(300)],
        HISTORY_SCHEMA,
    )
    stats = trailing_day_stats(
        generate_observations(spark, 10_000_000, 100).union(skewed_df)
    )
    assert max(get_shuffle_partition_counts(stats, "district")) >= 20
    assert max(get_shuffle_partition_counts(stats, "bucket", "district")) >= 20


def test_scratch_folders_are_under_checkpoint_dir(spark):
    first, second = (scratch_folder(spark, "test") for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    folders = [scratch_folder(spark, "before")]
    with scratch_scope():
        folders.append(scratch_folder(spark, "inside"))
        for folder in folders:
            files.make_folder(spark, folder)
    assert [files.exists(spark, folder) for folder in folders] == [True, False]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "test")

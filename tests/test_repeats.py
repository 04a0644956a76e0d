"""Tests for duplicate key detection on large tables."""

from skyledger.quality.queries import repeated_keys
from skyledger.sql import get_query_sql
from tests.compare import assert_matches_sql, get_physical_plan
from tests.test_plans import settings


def test_duplicate_key_detection_avoids_shuffle_joins(spark, awkward_dir):
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        duplicates_df = repeated_keys(spark, awkward_dir)
        plan = get_physical_plan(duplicates_df)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert_matches_sql(duplicates_df, get_query_sql(repeated_keys), awkward_dir)

"""Tests for time-series quality checks on large tables."""

from skyledger.quality.sequences import stuck_readings
from tests.builders import generate_observations
from tests.compare import get_shuffle_partition_counts


def test_stuck_readings_shuffle_partitions_scale_with_row_count(spark):
    runs = stuck_readings(generate_observations(spark, 50_000_000, 100_000))
    for keys in (["day", "district"], ["district"]):
        [num_partitions] = get_shuffle_partition_counts(runs, *keys)
        assert num_partitions >= 100

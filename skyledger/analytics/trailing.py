"""Temperature statistics over a trailing 24-hour window."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, MINUTE, floor_div
from skyledger.operators.readings import filter_timestamped_readings
from skyledger.operators.series import cumulative_window
from skyledger.operators.skew import LargeGroups, estimate_task_count
from skyledger.runtime import union_all

MAX_SLIDING_ROWS = 256
_BUCKET = 5 * MINUTE
_BUCKETS_PER_DAY = DAY // _BUCKET
# Maps each field of a partial aggregate to its merge function.
_PARTIAL_AGGREGATES = {"readings": F.sum, "low": F.min, "total": F.sum, "high": F.max}


def trailing_day_stats(
    observations: DataFrame, day_limit: int = MAX_SLIDING_ROWS
) -> DataFrame:
    """Compute the trailing 24-hour count, range and mean per district and reading timestamp.

    A sliding window processes each district in one task and rescans 24 hours for every row, which
    is ideal for eight readings a day. Skewed districts, with more than ``day_limit`` readings on
    any day, are split into time buckets instead.
    """
    epoch_micros = F.unix_micros("timestamp").alias("at")
    readings = filter_timestamped_readings(observations).select(
        "district", epoch_micros, "temp"
    )
    daily_counts = readings.groupBy("district", floor_div(F.col("at"), DAY)).count()
    large_groups = LargeGroups.find(daily_counts.select("district", "count"), day_limit)
    tasks = estimate_task_count(observations)
    strategies = (
        partial(fn, tasks=tasks)
        for fn in (_sliding_window_stats, _bucketed_window_stats)
    )
    return large_groups.route(readings, *strategies).select(
        "district",
        F.timestamp_micros("at").alias("timestamp"),
        "stats.readings",
        F.col("stats.low").alias("min_temp"),
        (F.col("stats.total") / F.col("stats.readings")).alias("mean_temp"),
        F.col("stats.high").alias("max_temp"),
    )


def _aggregate_by_timestamp(readings: DataFrame) -> DataFrame:
    aggs = (F.count("*"), F.min("temp"), F.sum("temp"), F.max("temp"))
    stats = F.struct(*(agg.alias(name) for name, agg in zip(_PARTIAL_AGGREGATES, aggs)))
    return readings.groupBy("district", "at").agg(stats.alias("stats"))


def _merge_partial_stats(column: str, window: WindowSpec | None = None) -> Column:
    """Merge partial aggregates over a group, or over ``window`` if given."""
    aggs = {
        name: merge_fn(F.col(column)[name])
        for name, merge_fn in _PARTIAL_AGGREGATES.items()
    }
    return F.struct(
        *((c.over(window) if window else c).alias(name) for name, c in aggs.items())
    )


def _sliding_window_stats(readings: DataFrame, tasks: int) -> DataFrame:
    trailing_window = (
        Window.partitionBy("district").orderBy("at").rangeBetween(1 - DAY, 0)
    )
    partial_stats = _aggregate_by_timestamp(readings.repartition(tasks, "district"))
    return partial_stats.withColumn(
        "stats", _merge_partial_stats("stats", trailing_window)
    )


def _bucketed_window_stats(readings: DataFrame, tasks: int) -> DataFrame:
    """Compute the sliding window result from running aggregates within five-minute buckets.

    Each window combines the prefix of the reading's bucket, the full buckets before it, and the
    suffix of the bucket one day earlier. That bucket's rows are shifted forward by a day so they
    share a partition with the reading.
    """
    partial_stats = _aggregate_by_timestamp(readings).withColumn(
        "bucket", floor_div(F.col("at"), _BUCKET)
    )
    shifted_stats = partial_stats.select(
        "district",
        (F.col("bucket") + _BUCKETS_PER_DAY).alias("bucket"),
        (F.col("at") + DAY).alias("at"),
        F.col("stats").alias("expiring"),
    )
    district_window = Window.partitionBy("district").orderBy("bucket")
    # These rows have no timestamp, so they sort first in their bucket and apply to all its rows.
    full_bucket_stats = (
        partial_stats.groupBy("district", "bucket")
        .agg(_merge_partial_stats("stats").alias("stats"))
        .withColumn(
            "stats",
            _merge_partial_stats(
                "stats", district_window.rangeBetween(1 - _BUCKETS_PER_DAY, -1)
            ),
        )
    )

    bucket_window = Window.partitionBy("bucket", "district")
    prefix_window = cumulative_window(bucket_window.orderBy("at"))
    suffix_window = cumulative_window(
        bucket_window.orderBy(F.desc("at"), F.col("expiring").isNotNull())
    )
    merged_stats = F.struct(
        (F.col("new.readings") + F.zeroifnull("old.readings")).alias("readings"),
        F.least("new.low", "old.low").alias("low"),
        (F.col("new.total") + F.zeroifnull("old.total")).alias("total"),
        F.greatest("new.high", "old.high").alias("high"),
    )
    return (
        union_all([partial_stats, full_bucket_stats, shifted_stats])
        .repartition(tasks, "bucket", "district")
        .withColumns(
            {
                "new": _merge_partial_stats("stats", prefix_window),
                "old": _merge_partial_stats("expiring", suffix_window),
            }
        )
        .filter(F.col("at").isNotNull() & F.col("expiring").isNull())
        .select("district", "at", merged_stats.alias("stats"))
    )

"""Mergeable sketches that approximate aggregations which are expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import ZONE
from skyledger.functions.times import local_date, week_start
from skyledger.functions.weather import is_finite

MAIN_MEASURES = (
    "temp",
    "feels_like",
    "pressure",
    "humidity",
    "wind_speed",
    "dew_point",
)

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# 2^14 registers give a standard error of 0.8% in 8 KB.
_HLL_BITS = 14
_MERGE_GROUPS = 256


def measure_quantiles(
    history: DataFrame, measures: Sequence[str] = MAIN_MEASURES, accuracy: int = 1000
) -> DataFrame:
    """Estimate p05, p50 and p95 per date and measure, with rank error at most ``1 / accuracy``."""
    summaries = []
    for measure in measures:
        value = F.col(measure).cast("double")
        finite = F.when(is_finite(value), value)
        quantiles = F.percentile_approx(finite, list(_QUANTILES.values()), accuracy)
        quantile_cols = (quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        summaries.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count(finite).alias("readings"),
                *quantile_cols,
            )
        )
    by_date = history.filter(F.col("date").isNotNull()).groupBy("date")
    daily_stats = by_date.agg(F.array(*summaries).alias("summaries"))
    return daily_stats.select("date", F.inline("summaries")).filter(
        F.col("readings") > 0
    )


def daily_sketches(observations: DataFrame, zone: str = ZONE) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of keys and districts per local date."""
    timestamped = observations.filter(F.col("timestamp").isNotNull())
    return timestamped.groupBy(local_date("timestamp", zone).alias("date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("district", "timestamp"), _HLL_BITS).alias(
            "readings"
        ),
        # Hash first, because the sketch would otherwise ignore empty strings.
        F.hll_sketch_agg(F.xxhash64("district"), _HLL_BITS).alias("districts"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readings and districts per day, week and overall from daily sketches."""
    starts = {
        "day": F.col("date"),
        "week": week_start("date"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.map_from_arrays(F.lit(list(starts)), F.array(*starts.values()))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("readings", "districts")
    )
    return (
        sketches.select("*", F.explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def heavy_districts(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all districts with at least ``min_share`` of rows, none below half that.

    Each task builds a frequent-items sketch, which avoids a shuffle by district. The sketch
    overcounts by less than ``min_share / 5``. Sketches are merged in two stages because a large
    scan produces too many for one task.
    """
    max_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    partial_sketches = (
        observations.withColumn("group", merge_group)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(district, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_districts = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        top_districts.alias("district", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))

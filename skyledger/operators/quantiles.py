"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. That is fastest for
typical groups, so it is used for those whose row count is known to be small. Quantiles of larger
groups are computed from a histogram instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.series import cumulative_window
from skyledger.operators.skew import LargeGroups, join_lookup

MAX_GROUP_ROWS_PER_TASK = 1_000_000


def exact_quantiles(
    df: DataFrame,
    large_groups: LargeGroups,
    column: str,
    probabilities: Sequence[float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute linearly interpolated ``quantiles`` of ``column`` and any ``aggregates`` per group.

    ``large_groups`` gives the key columns and the oversized groups. Keys and values must not be null.
    """
    keys = large_groups.schema.names

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        quantiles = F.percentile(column, list(probabilities)).alias("quantiles")
        # Partial aggregates retain all their values, so shuffling the raw rows is cheaper.
        return small_df.repartition(*keys).groupBy(*keys).agg(quantiles, *aggregates)

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        quantiles_df = histogram_quantiles(large_df, keys, column, probabilities)
        return (
            quantiles_df.join(large_df.groupBy(*keys).agg(*aggregates), keys)
            if aggregates
            else quantiles_df
        )

    return large_groups.route(df, aggregate_small_groups, aggregate_large_groups)


def histogram_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    bin_width: float = 2**-10,
) -> DataFrame:
    """Compute exact quantiles of a measure with a bounded range, without sorting entire groups.

    A histogram locates the narrow bin containing each target rank, and only the distinct values in
    those bins are sorted.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("value"))
    values = values.withColumn("bin", F.floor(F.col("value") / bin_width))
    count = F.col("count")
    count_below = F.col("below")
    rank = F.col("rank")
    contains_rank = (count_below <= rank) & (rank < count_below + count)

    group_window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "bin").count()
    histogram = histogram.withColumns(
        {
            "below": F.sum(count).over(cumulative_window(group_window.orderBy("bin")))
            - count,
            "total": F.sum(count).over(group_window),
        }
    )
    target_ranks = (
        histogram.select(
            "*", F.posexplode(F.lit(list(probabilities))).alias("index", "fraction")
        )
        .withColumn("position", F.col("fraction") * (F.col("total") - 1))
        .withColumn("rank", F.explode(F.array(F.floor("position"), F.ceil("position"))))
        .filter(contains_rank)
        .select(*keys, "bin", "index", "position", (rank - count_below).alias("rank"))
        .distinct()
    )

    bin_window = cumulative_window(
        Window.partitionBy(*keys, "bin", "index", "rank").orderBy("value")
    )
    ranked = (
        values.groupBy(*keys, "bin", "value")
        .count()
        .transform(join_lookup, target_ranks, [*keys, "bin"])
        .withColumn("below", F.sum(count).over(bin_window) - count)
        .filter(contains_rank)
    )
    low, high = F.min("value"), F.max("value")
    interpolated = ranked.groupBy(*keys, "index", "position").agg(
        (low + (high - low) * (F.col("position") % 1)).alias("value")
    )
    sorted_quantiles = F.sort_array(F.collect_list(F.struct("index", "value")))
    return interpolated.groupBy(*keys).agg(sorted_quantiles["value"].alias("quantiles"))

"""Ordered operations that stay parallel under key skew.

A window partitioned by key alone would sort all of a hot key's rows in one task. These operators
split each key's series into fixed-width buckets on an integer ordering column, process each bucket
separately, and pass only one or two rows per bucket through a window over the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import floor_div
from skyledger.runtime import union_all


def cumulative_window(window: WindowSpec, current: bool = True) -> WindowSpec:
    """Frame ``window`` over all preceding rows, plus the current row if ``current`` is true."""
    return window.rowsBetween(Window.unboundedPreceding, 0 if current else -1)


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the runs in ``window``; a row starts a new run unless ``continues_run`` is true."""
    return F.count_if(~continues_run.eqNullSafe(True)).over(cumulative_window(window))


def with_adjacent_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_widths: Sequence[int],
    value: Column,
) -> DataFrame:
    """Add ``before`` and ``after``: the lag and lead of ``value`` within each key.

    Interior rows are resolved within their bucket. Only a bucket's first and last rows move on to
    the next of ``bucket_widths``, each a multiple of the previous one, and finally to a window over
    the whole key. ``order_col`` must be unique within a key and ``value`` must not be null.
    """

    def fill_adjacent(pending_df: DataFrame, *bucket_cols: Column) -> DataFrame:
        window = Window.partitionBy(*bucket_cols, *keys).orderBy(order_col)
        adjacent = {
            "before": F.lag(value).over(window),
            "after": F.lead(value).over(window),
        }
        return pending_df.withColumns(
            {name: F.coalesce(name, adjacent[name]) for name in adjacent}
        )

    is_boundary = F.col("before").isNull() | F.col("after").isNull()
    df = df.withColumns({"before": F.lit(None), "after": F.lit(None)})
    resolved_dfs = []
    for width in bucket_widths:
        df = fill_adjacent(df, floor_div(F.col(order_col), width))
        resolved_dfs.append(df.filter(~is_boundary))
        df = df.filter(is_boundary)
    return union_all([*resolved_dfs, fill_adjacent(df)])


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int,
) -> DataFrame:
    """Match each left row to the nearest right rows at or ``before`` it and strictly ``after`` it.

    Both are structs of the right row's ``order_col`` and other non-key columns, or null if there is
    no match. ``order_col`` must be unique per key in ``right``. The two sides are unioned and
    sorted rather than joined pairwise.
    """
    value_cols = [name for name in right.columns if name not in (*keys, order_col)]
    right_structs = right.select(
        *keys, order_col, F.struct(order_col, *value_cols).alias("mark")
    )
    timeline = union_all([left, right_structs]).withColumn(
        "bucket", floor_div(F.col(order_col), bucket_width)
    )

    # Copy the nearest right row from the preceding and following buckets into each bucket.
    bucket_bounds = timeline.groupBy(*keys, "bucket").agg(
        F.min("mark").alias("first"), F.max("mark").alias("last")
    )
    key_window = Window.partitionBy(*keys)
    preceding = F.max("last").over(
        cumulative_window(key_window.orderBy("bucket"), current=False)
    )
    following = F.min("first").over(
        cumulative_window(key_window.orderBy(F.desc("bucket")), current=False)
    )
    boundary_df = (
        bucket_bounds.select(
            *keys, "bucket", F.array(preceding, following).alias("marks")
        )
        .select(*keys, "bucket", F.explode("marks").alias("mark"))
        .filter(F.col("mark").isNotNull())
        .withColumn(order_col, F.col("mark")[order_col])
    )

    bucket_window = Window.partitionBy("bucket", *keys)
    forward = cumulative_window(bucket_window.orderBy(order_col, "is_probe"))
    backward = cumulative_window(
        bucket_window.orderBy(F.desc(order_col), F.desc("is_probe"))
    )
    return (
        union_all([timeline, boundary_df])
        .withColumn("is_probe", F.col("mark").isNull())
        .withColumns(
            {
                "before": F.max("mark").over(forward),
                "after": F.min("mark").over(backward),
            }
        )
        .filter("is_probe")
        .select(*left.columns, "before", "after")
    )

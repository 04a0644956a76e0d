"""Joins and per-group transformations for tables with skewed keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.runtime import create_lookup_table

MAX_BROADCAST_KEYS = 10_000
ROWS_PER_TASK = 500_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count that keeps rows per task bounded as the table grows.

    Spark partitions by a fixed count or by compressed size, but sorts and windows use memory per row.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was aggregated by the join key.

    Adaptive query execution broadcasts the lookup if it is small. Otherwise it splits skewed
    partitions, but only if both sides come directly from the join's own shuffle, which an aggregate
    already partitioned by the key would skip. The lookup is therefore repartitioned by a hash of
    the key first, which, unlike round-robin partitioning, is deterministic on retry.
    """
    return rows.join(lookup.repartition(F.xxhash64(*keys)), list(keys), how)


def blocked_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join ``left`` and ``right``, for results that require the full Cartesian product.

    Both sides are hashed into blocks and each pair of blocks forms a join key. Neither side needs
    to be small, and the join runs across many tasks even if both inputs have few partitions.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = 2 * math.isqrt(n_partitions)
    keys = ["left_block", "right_block"]

    def replicate(rows: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        blocked_df = rows.withColumn(
            block_col, F.pmod(F.hash(*rows.columns), F.lit(n_blocks))
        )
        replicated_df = blocked_df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        return replicated_df.repartition(n_partitions, *keys)

    return (
        replicate(left, *keys).join(replicate(right, *reversed(keys)), keys).drop(*keys)
    )


@dataclass(frozen=True)
class LargeGroups:
    """The keys of groups that are large enough to need skew handling."""

    schema: StructType
    keys: list[Row]

    @classmethod
    def find(cls, group_counts: DataFrame, limit: int) -> "LargeGroups":
        """Find the keys whose ``count`` exceeds ``limit``; all other columns form the key."""
        hot_keys = group_counts.filter(F.col("count") > limit).drop("count").distinct()
        return cls(hot_keys.schema, hot_keys.take(MAX_BROADCAST_KEYS + 1))

    def route(
        self, rows: DataFrame, default_fn: Transform, skew_fn: Transform
    ) -> DataFrame:
        """Apply ``skew_fn`` to large groups and ``default_fn`` to the rest.

        The two must produce the same result. If there are too many large groups to broadcast their
        keys, ``skew_fn`` is applied to all rows.
        """
        if not self.keys:
            return default_fn(rows)
        if len(self.keys) > MAX_BROADCAST_KEYS:
            return skew_fn(rows)
        keys = F.broadcast(
            create_lookup_table(rows.sparkSession, self.keys, self.schema)
        )
        small_df, large_df = (
            rows.join(keys, keys.columns, how) for how in ("left_anti", "left_semi")
        )
        return default_fn(small_df).unionByName(skew_fn(large_df))

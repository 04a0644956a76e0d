"""A salted lookup join for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import stage

# A key is salted only if it holds more than 1 / MAX_SALT_BUCKETS of the rows. Fewer than
# MAX_SALT_BUCKETS keys can be that large, which bounds the broadcast list of hot keys.
MAX_SALT_BUCKETS = 16_384
_MIN_ROWS_PER_SALT = 64


def salted_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``join_key``, salting hot keys to avoid skew.

    ``lookup`` must have one row per key, with ``n_rows`` giving that key's row count in ``df``.
    Rows with a hot key are distributed across tasks by ``salt_by``, and only hot keys are
    replicated in the lookup. The lookup is staged first, so Spark knows its size and can avoid
    shuffling ``df`` when the lookup is small.
    """
    lookup = stage(lookup, "lookup")
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 0
    n_salts = F.ceil(
        F.col("n_rows") / max(total_rows / MAX_SALT_BUCKETS, _MIN_ROWS_PER_SALT)
    )
    hot_keys = lookup.select(join_key, n_salts.alias("salt")).filter(F.col("salt") > 1)
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("salt", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), join_key, "left").withColumn("salt", salt)
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("n_rows")
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt")

"""Deterministic sampling and fold assignment, reproducible across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seed`` and ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def held_out(n_folds: int, holdout_fold: int = 2) -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold, which must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == holdout_fold

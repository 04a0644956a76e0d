"""Find rows with potentially duplicate keys without shuffling the full rows.

Only key hashes are shuffled. Duplicate hashes are broadcast as a Bloom filter of bounded size. It
has no false negatives, and false positives only add rows to the exact comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 2**22
_HASHES_PER_WORD = 4


def repeated_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``hash`` of ``keys`` that occurs more than once, with its ``count``."""
    hash_counts = rows.groupBy(F.xxhash64(*keys).alias("hash")).count()
    return hash_counts.filter(F.col("count") > 1)


def flag_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, n_hashes: int | None = None
) -> DataFrame:
    """Add ``suspect``: true where the hash of ``keys`` is in ``hashes``, with rare false positives.

    ``hashes`` is read more than once, so it should be staged or cached. Pass ``n_hashes`` to avoid
    counting it.
    """
    n_hashes = hashes.count() if n_hashes is None else n_hashes
    n_words = min(n_hashes // _HASHES_PER_WORD + 1, MAX_FILTER_WORDS)
    # The low 24 hash bits select four bit positions (six bits each); the rest select the word.
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int((hash >> {n}) & 63))" for n in range(0, 24, 6))
    )
    word_index = F.pmod(F.shiftright("hash", 24), F.lit(n_words)).alias("word")
    bloom_filter = hashes.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    hashed_df = rows.withColumn("hash", F.xxhash64(*keys)).select("*", word_index)
    is_candidate = F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("suspect")
    return hashed_df.join(F.broadcast(bloom_filter), "word", "left").select(
        *rows.columns, is_candidate
    )

"""Near-duplicate detection with SimHash (Charikar, 2002) and exact vantage-point tree search."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.joins import salted_lookup
from skyledger.llm.sampling import draw
from skyledger.llm.text import iter_utf8
from skyledger.llm.vantage import ShardTree, find_pairs_within_radius, label_components
from skyledger.operators.components import connected_components
from skyledger.runtime import stage

SHINGLE_SEED = 42

# Fingerprints sampled per shard to choose the shard boundaries. Once the sample size reaches its
# cap, shards grow in size rather than in number.
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 500_000
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by
    frequency. Text with fewer than ``shingle_words`` words forms a single shingle, and null or
    blank text hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data, shingle_words) for data in iter_utf8(texts)], pa.int64()
        )

    return simhash_text(text)


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its full ``text``, and ``component_id``.

    See ``simhash`` for text edge cases and ``group_fingerprints`` for the grouping rules. Other
    columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return group_fingerprints(documents.select("doc_id", fingerprint), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Ties are broken by ascending ``text``. Rows with a null id are dropped.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    min_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        min_ids, "doc_id", "semi"
    )
    row_number = F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY row.text)")
    return (
        rows.withColumn("place", row_number).filter(F.col("place") == 1).select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 32_768
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and a long ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each
    connected component is labelled with its smallest ``doc_id``. Fingerprints are deduplicated for
    the search, but duplicate rows are preserved in the output. A row with a null id can connect
    other rows but never supplies the component id. A null fingerprint has no component, and empty
    input returns no rows.

    A vantage-point tree partitions the fingerprints into overlapping shards of about
    ``shard_size``, which does not affect the result. Each shard emits one edge per fingerprint it
    connects, rather than every matching pair.
    """
    rows = stage(fingerprints.select("doc_id", "fingerprint"), "fingerprints")
    groups = rows.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct = stage(
        groups.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")),
        "distinct",
    )
    edges = _build_edges(distinct.select("fingerprint"), max_distance, shard_size)
    components = connected_components(edges).select(
        F.col("node").cast("long").alias("fingerprint"), "component"
    )
    members = stage(components.join(distinct.drop("n_rows"), "fingerprint"), "linked")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    labelled = salted_lookup(members, component_ids, "component", F.col("fingerprint"))
    joined = distinct.join(
        labelled.select("fingerprint", "component_id"), "fingerprint", "left"
    )
    lookup = joined.select(
        "fingerprint",
        "n_rows",
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    result = salted_lookup(rows, lookup, "fingerprint", F.col("doc_id"))
    return result.select("doc_id", "fingerprint", "component_id")


def _build_edges(points: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Build ``src``/``dst`` edges with the same components as all pairs within ``max_distance``."""
    rate = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(points.count(), 1)
    )
    sample = np.sort(
        _unsigned_fingerprints(points.filter(draw(0, "fingerprint") < rate).toArrow())
    )
    tree = ShardTree.fit(sample, max_distance, _SAMPLE_PER_SHARD)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, shard_ids in tree.route(_unsigned_fingerprints(batch)):
                yield batch.take(row_indices).append_column(
                    "shard", pa.array(shard_ids)
                )

    def find_shard_edges(key: tuple, shard: pa.Table) -> pa.Table:
        nodes = np.sort(_unsigned_fingerprints(shard))
        pairs = find_pairs_within_radius(
            nodes, tree.metrics[key[0].as_py()], max_distance
        )
        roots = nodes[label_components(len(nodes), pairs)]
        endpoints = {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        return pa.table(
            {name: values.view(np.int64) for name, values in endpoints.items()}
        )

    shards = points.mapInArrow(assign_shards, "fingerprint long, shard long").groupBy(
        "shard"
    )
    edges = shards.applyInArrow(find_shard_edges, "src long, dst long")
    return edges.select(F.col("src").cast("string"), F.col("dst").cast("string"))


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)

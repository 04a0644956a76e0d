"""Nearest neighbours by inner product, with randomly rotated one-bit codes (Gao and Long, 2024).

A vector's offset from the centre is rotated at random, and only the signs are kept. With one scalar
they give an unbiased estimate of its inner product with any query, and with a second a bound on
that estimate's error. Only vectors whose upper bound could still place them are scored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.llm.sampling import draw
from skyledger.llm.text import (
    matrix_to_lists,
    lists_to_matrix,
    run_starts,
    iter_run_slices,
)
from skyledger.runtime import stage

_WORD_BITS = 64
_QUERY_BITS = 4
# A vector at the centre has no error to allow for, but its estimate is still rounded.
_ROUNDING_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantiser:
    """The centre of the vectors, and a rotation from their space into that of the code's bits."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's packed signs, their scale, and the standard error for a unit query."""
        rotated = (vectors - self.centre) @ self.rotation
        bits = rotated.shape[1]
        squares = (rotated**2).sum(axis=1)
        spread = abs(rotated).sum(axis=1)
        scales = np.divide(
            squares, spread, out=np.zeros(len(vectors)), where=spread > 0
        )
        errors = np.sqrt(np.maximum(bits * scales**2 - squares, 0) / (bits - 1))
        return _pack_bits(rotated > 0), scales, errors

    def estimate(
        self, query: np.ndarray, words: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Inner products of ``query`` with coded vectors, whose codes are columns of ``words``.

        The query is rounded to a few bit planes, so that the work is exclusive-or and bit counts.
        """
        rotated = query @ self.rotation
        top = 2**_QUERY_BITS - 1
        step = abs(rotated).max() / top
        # Level n stands for 2n - top steps: a sum of powers of two, each signed by one bit.
        levels = np.rint((rotated / step + top) / 2).astype(np.uint8)
        disagreement = np.zeros(len(scales), np.int32)
        for plane in reversed(range(_QUERY_BITS)):
            disagreement *= 2
            for own, asked in zip(words, _pack_bits(levels >> plane & 1)):
                disagreement += np.bitwise_count(own ^ asked)
        return query @ self.centre + scales * (
            (top * len(rotated) - 2 * disagreement) * step
        )


@dataclass(frozen=True)
class CodeIndex:
    """Rows of ``vec_id``, ``vector``, ``code``, ``scale`` and ``error``, and how many there are."""

    quantiser: Quantiser
    rows: DataFrame
    size: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with an id and a finite, non-zero ``embedding``."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    usable = (
        F.col("vec_id").isNotNull()
        & finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(usable).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    embeddings: DataFrame, min_bits: int = 128, max_sample: int = 4_096, seed: int = 0
) -> CodeIndex:
    """Code every one of the ``usable_vectors``.

    The centre is the median of at most ``max_sample`` vectors, so that outliers do not move it. A
    code has one bit per dimension but at least ``min_bits``, since longer codes have tighter
    bounds. Vectors shorter than the longest count as padded with zeros.
    """
    vectors = filter_valid_vectors(embeddings)
    size, width = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = vectors.orderBy(draw(seed, "vec_id")).limit(max_sample).toArrow()["vector"]
    centre = (
        np.median(_to_padded_matrix(sample, width), axis=0) if size else np.zeros(width)
    )
    bits = _WORD_BITS * math.ceil(max(width, min_bits) / _WORD_BITS)
    axes, triangle = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, width))
    )
    quantiser = Quantiser(centre, (axes * np.sign(triangle.diagonal())).T)

    @F.arrow_udf("code array<long>, scale double, error double")
    def encode_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            codes, scales, errors = quantiser.encode(_to_padded_matrix(lists, width))
            columns = [matrix_to_lists(codes.view(np.int64)), scales, errors]
            yield pa.StructArray.from_arrays(columns, ["code", "scale", "error"])

    coded = vectors.withColumn("coded", encode_vector("vector"))
    return CodeIndex(quantiser, coded.select("vec_id", "vector", "coded.*"), size)


def nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    values_per_block: int = 2**20,
) -> DataFrame:
    """For each row of ``queries``, the ``k`` other indexed vectors with the greatest inner product.

    The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, which is exact in double
    precision. A true neighbour is missed only if its estimate is too low by more than
    ``confidence`` standard errors. Ties go to the smaller id, and with fewer than ``k`` candidates
    all are returned.

    Only ``usable_vectors`` are queries, and none finds its own id. Rows that share an id count as
    one, with their best score. Other columns are ignored, and an empty table gives no rows.

    Both sides are dealt into blocks of up to ``values_per_block`` by id, so copies of a vector
    spread evenly, and one task scans one block of codes for one block of queries. A few blocks of
    codes go first. What they yield is a bar for each query, which few vectors of all the others can
    reach.
    """
    asked = filter_valid_vectors(queries).toDF("query_id", "query")
    quantiser = index.quantiser
    rows_per_block = max(values_per_block // len(quantiser.centre), 1)
    code_blocks = max(math.ceil(index.size / rows_per_block), 1)
    fewest_query_blocks = math.ceil(asked.count() / rows_per_block)
    cores = queries.sparkSession.sparkContext.defaultParallelism

    def search_tile(codes: pa.Table, block: pa.Table) -> pa.Table:
        found = (
            _search_tile(quantiser, codes, block, k, confidence)
            if codes.num_rows
            else []
        )
        return pa.Table.from_batches(found, _RESULT_SCHEMA).combine_chunks()

    def search(barred: DataFrame, scanned: range) -> DataFrame:
        parts = range(max(fewest_query_blocks, math.ceil(cores / len(scanned))))
        codes = index.rows.withColumn(
            "code_block", F.pmod(F.hash("vec_id"), F.lit(code_blocks))
        )
        codes = codes.filter(F.col("code_block").between(scanned[0], scanned[-1]))
        barred = barred.withColumn(
            "query_block", F.pmod(F.hash("query_id"), F.lit(len(parts)))
        )
        tiles = _group_by_tile(codes, "query_block", parts).cogroup(
            _group_by_tile(barred, "code_block", scanned)
        )
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )

    first = math.isqrt(code_blocks)
    best = _top_k_per_query(
        search(asked.withColumn("bar", F.lit(-math.inf)), range(first)), k
    )
    if first < code_blocks:
        best = stage(best, "neighbours")
        bars = best.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("bar")
        )
        barred = asked.join(bars, "query_id", "left").fillna({"bar": -math.inf})
        best = _top_k_per_query(
            best.drop("rank").unionByName(search(barred, range(first, code_blocks))), k
        )
    return best


def _group_by_tile(rows: DataFrame, other_side: str, blocks: range) -> GroupedData:
    every = F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))
    return rows.withColumn(other_side, every).groupBy("code_block", "query_block")


def _top_k_per_query(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_tile(
    quantiser: Quantiser, codes: pa.Table, queries: pa.Table, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    width = len(quantiser.centre)
    codes = codes.sort_by("vec_id")
    ids, vectors = codes["vec_id"].to_numpy(), _to_padded_matrix(codes["vector"], width)
    kept = _limit_duplicate_vectors(ids, vectors, k + 1)
    ids, vectors, codes = ids[kept], vectors[kept], codes.take(kept)
    words = lists_to_matrix(codes["code"].combine_chunks(), -1).view(np.uint64).T.copy()
    scales = codes["scale"].to_numpy()
    errors = codes["error"].to_numpy() * confidence

    def best_of(rows: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids[rows], -scores))
        order = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        return rows[order], scores[order]

    def search(
        query_id: int, query: np.ndarray, bar: float
    ) -> tuple[np.ndarray, np.ndarray]:
        estimates = quantiser.estimate(query, words, scales)
        ceilings = estimates + errors * np.linalg.norm(query)
        if bar == -np.inf:
            # The exact scores of the most promising vectors set the bar for the others.
            rows = np.argpartition(estimates, -min(4 * k, len(ids)))[-4 * k :]
            rows = rows[ids[rows] != query_id]
            rows, scores = best_of(rows, (vectors[rows] * query).sum(axis=1))
            ceilings[rows], bar = np.inf, scores[-1] if len(scores) == k else bar
        rows = np.flatnonzero(ceilings >= bar - _ROUNDING_TOLERANCE * abs(bar))
        rows = rows[ids[rows] != query_id]
        scores = (vectors[rows] * query).sum(axis=1)
        return rows[scores >= bar], scores[scores >= bar]

    queries = queries.sort_by("query_id")
    query_ids = queries["query_id"].to_numpy()
    bars = queries["bar"].to_numpy()
    asked = _to_padded_matrix(queries["query"], width)
    for own in iter_run_slices(query_ids):
        parts = zip(*map(search, query_ids[own], asked[own], bars[own]))
        rows, scores = best_of(*map(np.concatenate, parts))
        columns = [np.full(len(rows), query_ids[own.start]), ids[rows], scores]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, wanted: int
) -> np.ndarray:
    """Of equal vectors, the rows with the first ``wanted`` ids; ties leave the others no chance."""
    whole = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    kinds = np.unique(whole, return_inverse=True)[1]
    order = np.argsort(kinds, kind="stable")
    order = order[np.union1d(run_starts(kinds[order]), run_starts(ids[order]))]
    earlier = np.arange(len(order)) - np.searchsorted(kinds[order], kinds[order])
    return np.sort(order[earlier < wanted])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of ``width`` doubles. Values beyond that would only ever meet zeros."""
    lists = pc.list_slice(lists, 0, width)
    matrix = np.zeros((len(lists), width))
    filled = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[filled] = pc.list_flatten(lists).to_numpy()
    return matrix

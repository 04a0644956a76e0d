"""Count n-grams for Kneser-Ney smoothing, with one shuffle per order.

The highest-order n-grams are counted from the text. Each distinct n-gram then increments the
continuation count of its suffix and adds its own count to the totals of its prefix (its context).
Rows are always partitioned by the hash of the full n-gram and pre-aggregated before the shuffle,
so frequent words and bigrams do not cause skew.

A corpus has nearly as many distinct trigrams as words. To keep the shuffle size close to the text
size, rows are shuffled as compressed blocks of word ids rather than individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.hash_arrays import HashArrays, hash_rows, leading, downcast_counts
from skyledger.llm.text import run_starts, iter_run_slices

# Statistics stored for each lower-order n-gram: its count and, as a context, the total count of
# its continuations and the number of continuations with a count of 1, 2 and 3 or more.
COUNT_COLUMNS = ("count", "total", "ones", "twos", "larger")

# Each row is either a data block for ``shard`` or the summary (``tally``) of a written shard,
# which is passed through to the final result.
BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "rows": pa.int64(),
        "widths": pa.binary(),
        "planes": pa.binary(),
        "order": pa.int64(),
        "tally": pa.list_(pa.int64()),
    }
)

# Byte planes have different distributions, so each is compressed separately unless it is smaller
# than this many bytes.
_MIN_FRAME_SIZE = 512

Columns = list[np.ndarray]


@dataclass(frozen=True)
class Level:
    """The stored n-grams of one order.

    ``tally`` holds the total count, followed by the counts of counts for 1, 2, 3, 4 and 5 or more.
    """

    table: HashArrays
    shards: frozenset[int]
    tally: tuple[int, ...]


def to_blocks(word_ids: Columns, counts: Columns, shard_bits: int) -> pa.RecordBatch:
    """Aggregate n-grams (one id column per word) and encode one compressed block per shard."""
    hashes, word_ids, counts = _sum_by_ngram(word_ids, counts)
    shards = leading(hashes, shard_bits)
    # Sort each shard by the first word id so that column can be delta-encoded as small values.
    sort_indices = np.argsort(shards << 40 | word_ids[0].astype(np.int64))
    shards, first_ids, *other_columns = (
        column[sort_indices] for column in (shards, *word_ids, *counts)
    )
    starts = run_starts(shards)
    deltas = np.diff(first_ids, prepend=first_ids[:1])
    deltas[starts] = first_ids[starts]
    column_planes = [_byte_planes(column) for column in (deltas, *other_columns)]
    widths = bytes(map(len, column_planes))
    planes = np.concatenate(column_planes)
    codec = pa.Codec("zstd")

    def encode_block(shard_slice: slice) -> dict:
        n_rows = shard_slice.stop - shard_slice.start
        data = planes[:, shard_slice].tobytes()
        frame_size = max(n_rows, _MIN_FRAME_SIZE)
        frames = b"".join(
            codec.compress(data[i : i + frame_size])
            for i in range(0, len(data), frame_size)
        )
        return {
            "shard": shards[shard_slice.start],
            "rows": n_rows,
            "widths": widths,
            "planes": frames,
        }

    return pa.RecordBatch.from_pylist(
        list(map(encode_block, iter_run_slices(shards))), BLOCK_SCHEMA
    )


def store_levels(
    blocks: DataFrame, max_order: int, shard_bits: int, output_dir: str
) -> list[Level]:
    """Write the n-gram tables for orders 1 to ``max_order`` from ``blocks`` in a single job."""
    tables = {
        order: HashArrays(
            f"{output_dir}/order-{order}",
            shard_bits,
            width=len(COUNT_COLUMNS) if order < max_order else 1,
        )
        for order in range(max_order, 0, -1)
    }
    for order, table in tables.items():
        blocks = _store_level(blocks, order, table)
    shard_summaries = blocks.select("order", "shard", "tally").collect()

    def build_level(order: int) -> Level:
        stats_by_shard = {
            row.shard: row.tally for row in shard_summaries if row.order == order
        }
        totals = tuple(map(sum, zip([0] * 6, *stats_by_shard.values())))
        return Level(tables[order], frozenset(stats_by_shard), totals)

    return [build_level(order) for order in sorted(tables)]


def _store_level(blocks: DataFrame, order: int, table: HashArrays) -> DataFrame:
    """Write the n-grams of one order and return the blocks for the next lower order."""

    def store_group(group: pa.Table) -> pa.Table:
        return _store_shard(order, table, group)

    return blocks.groupBy("shard").applyInArrow(
        store_group, from_arrow_schema(BLOCK_SCHEMA)
    )


def _store_shard(order: int, table: HashArrays, group: pa.Table) -> pa.Table:
    output_batches = group.filter(group["tally"].is_valid()).to_batches()
    blocks = group.filter(group["tally"].is_null())
    if blocks.num_rows:
        shard = blocks["shard"][0].as_py()
        columns = _from_blocks(blocks)
        hashes, word_ids, counts = _sum_by_ngram(columns[:order], columns[order:])
        table.write(shard, hashes, counts)
        del columns, hashes

        count = counts[0]
        histogram = np.bincount(np.minimum(count, 5).astype(np.uint8), minlength=6)
        summary = {
            "shard": shard,
            "order": order,
            "tally": [int(count.sum()), *histogram[1:]],
        }
        output_batches.append(pa.RecordBatch.from_pylist([summary], BLOCK_SCHEMA))
        if order > 1 and (is_observed := count > 0).any():
            lower_order = _lower_order_counts(
                [column[is_observed] for column in word_ids], count[is_observed]
            )
            output_batches.extend(
                to_blocks(*rows, table.shard_bits) for rows in lower_order
            )
    return pa.Table.from_batches(output_batches, BLOCK_SCHEMA)


def _lower_order_counts(
    word_ids: Columns, count: np.ndarray
) -> Iterator[tuple[Columns, Columns]]:
    """Yield the ``COUNT_COLUMNS`` increments for the suffixes and prefixes of distinct n-grams."""
    zeros = np.zeros(len(count), np.uint8)
    yield word_ids[1:], [zeros + 1, zeros, zeros, zeros, zeros]
    yield word_ids[:-1], [zeros, count, count == 1, count == 2, count > 2]


def _sum_by_ngram(
    word_ids: Columns, counts: Columns
) -> tuple[np.ndarray, Columns, Columns]:
    hashes = hash_rows(word_ids)
    sort_indices = np.argsort(hashes)
    starts = run_starts(hashes[sort_indices])
    ends = np.append(starts[1:], len(sort_indices)) - 1
    unique_indices = sort_indices[starts]

    def sum_groups(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(starts), np.uint8)
        return downcast_counts(
            np.diff(np.cumsum(column[sort_indices], dtype=np.int64)[ends], prepend=0)
        )

    return (
        hashes[unique_indices],
        [column[unique_indices] for column in word_ids],
        list(map(sum_groups, counts)),
    )


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into one plane per byte position, omitting unused high-order bytes."""
    n_bytes = (int(column.max()).bit_length() + 7) // 8
    return np.ascontiguousarray(
        column.view(np.uint8).reshape(len(column), -1).T[:n_bytes]
    )


def _from_blocks(blocks: pa.Table) -> Columns:
    row_counts = blocks["rows"].to_numpy()
    widths = np.frombuffer(b"".join(blocks["widths"].to_pylist()), np.uint8).reshape(
        len(row_counts), -1
    )
    max_widths = widths.max(axis=0)
    codec = pa.Codec("zstd")
    # Mark which byte planes each block stores; omitted planes are all zero.
    plane_masks = np.hstack(
        [
            np.arange(max_width) < col_widths[:, None]
            for col_widths, max_width in zip(widths.T, max_widths)
        ]
    )
    planes = np.zeros((plane_masks.shape[1], row_counts.sum()), np.uint8)
    starts = row_counts.cumsum() - row_counts
    for frames, mask, start, n_rows in zip(
        blocks["planes"].to_pylist(), plane_masks, starts, row_counts
    ):
        data = np.frombuffer(codec.decompress(frames, mask.sum() * n_rows), np.uint8)
        planes[mask, start : start + n_rows] = data.reshape(-1, n_rows)

    def decode_column(column_planes: np.ndarray) -> np.ndarray:
        column = np.zeros(
            column_planes.shape[1], np.min_scalar_type(256 ** len(column_planes) - 1)
        )
        for index, plane in enumerate(column_planes):
            column |= plane.astype(column.dtype) << 8 * index
        return column

    deltas, *other_columns = map(
        decode_column, np.split(planes, max_widths.cumsum()[:-1])
    )
    delta_sums = deltas.cumsum()
    return [
        downcast_counts(
            delta_sums - np.repeat(delta_sums[starts] - deltas[starts], row_counts)
        ),
        *other_columns,
    ]

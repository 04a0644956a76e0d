"""Read-only lookup tables from 64-bit hashes to counts, as sorted arrays that workers memory-map.

The leading bits of a hash select a shard (one Arrow file) and the next bits select a bucket within
it, so those bits are not stored. Most entries share a few common rows of counts, which are
dictionary-encoded with one-byte codes. Only rare rows are stored per entry.
"""

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as filesystems
from pyspark import SparkFiles

from skyledger.llm.text import run_starts, iter_run_slices

_ENTRIES_PER_BUCKET = 32
_RARE = 255
# SplitMix64 multipliers.
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPREAD = np.uint64(0x94D049BB133111EB)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    state = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        state *= _MIX
        state += column.astype(np.uint64)
        state *= _MIX
        state ^= state >> 31
        state *= _SPREAD
    return state


def downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def partition_bits(n_entries: int, target_size: int) -> int:
    """Return the number of leading bits needed for partitions of at most about ``target_size``."""
    return (max(n_entries - 1, 0) // target_size).bit_length()


def leading(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the ``n_bits`` most significant bits of each hash."""
    return (hashes >> 1 >> (63 - n_bits)).view(np.int64)


class _Shard(NamedTuple):
    bucket_starts: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rare_entries: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """A table of ``width`` counts per hash, in ``2 ** shard_bits`` files named after ``prefix``.

    With 32 ``stored_bits``, the false positive rate is about one in 100 million.
    With 64, the full hash is compared.
    """

    prefix: str
    shard_bits: int
    width: int
    stored_bits: int = 32

    def write(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write one shard atomically, so task retries are safe. ``hashes`` must be ascending."""
        bucket_bits = partition_bits(len(hashes), _ENTRIES_PER_BUCKET)
        buckets, remainders = self._cut(hashes, bucket_bits)
        _, first_indices, inverse, frequencies = np.unique_all(hash_rows(columns))
        most_common = np.argsort(-frequencies, kind="stable")[:_RARE]
        code_lookup = np.full(len(frequencies), _RARE, np.uint8)
        code_lookup[most_common] = np.arange(len(most_common))
        codes = code_lookup[inverse]
        rare_indices = np.flatnonzero(codes == _RARE)
        stored_indices = np.concatenate([first_indices[most_common], rare_indices])
        arrays = _Shard(
            downcast_counts(np.searchsorted(buckets, np.arange(2**bucket_bits + 1))),
            remainders,
            codes,
            rare_indices.astype(np.uint32),
            np.column_stack(
                [downcast_counts(column[stored_indices]) for column in columns]
            ).ravel(),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        table = pa.table(list_arrays, arrays._fields)

        fs, path = locate(self._file(shard))
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path) as sink:
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write(table)
        fs.move(tmp_path, path)

    def _file(self, shard: int) -> str:
        return f"{self.prefix}-{shard}.arrow"

    def _cut(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        shifted = hashes << self.shard_bits
        remainders = shifted << bucket_bits >> (64 - self.stored_bits)
        return leading(shifted, bucket_bits), remainders.astype(
            f"uint{self.stored_bits}"
        )


class MappedArrays:
    """Per-task table reader. Shards are memory-mapped lazily and never loaded in full."""

    def __init__(self, table: HashArrays, written_shards: frozenset[int]):
        self._table, self._written = table, written_shards
        self._mapped: dict[int, _Shard] = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each hash as ``width`` rows of floats, with zeros if missing."""
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        starts = run_starts(sorted_hashes)
        unique_hashes = sorted_hashes[starts]
        counts = np.zeros((len(unique_hashes), self._table.width))
        shards = leading(unique_hashes, self._table.shard_bits)
        for shard_slice in iter_run_slices(shards):
            if (shard := int(shards[shard_slice.start])) in self._written:
                self._search(
                    self._map(shard), unique_hashes[shard_slice], counts[shard_slice]
                )
        inverse = np.empty(len(hashes), np.int64)
        inverse[order] = np.repeat(
            np.arange(len(unique_hashes)), np.diff(starts, append=len(hashes))
        )
        return counts.take(inverse, axis=0).T

    def _search(self, shard: _Shard, hashes: np.ndarray, out: np.ndarray) -> None:
        buckets, remainders = self._table._cut(
            hashes, (len(shard.bucket_starts) - 2).bit_length()
        )
        pos = shard.bucket_starts[buckets].astype(np.int64)
        end = shard.bucket_starts[buckets + 1].astype(np.int64)
        for power in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + (2**power - 1)
            too_low = (probe < end) & (
                shard.remainders.take(probe, mode="clip") < remainders
            )
            pos += too_low << power
        hits = np.flatnonzero(
            (pos < end) & (shard.remainders.take(pos, mode="clip") == remainders)
        )
        row_indices = shard.codes[pos[hits]].astype(np.int64)
        rare_indices = np.flatnonzero(row_indices == _RARE)
        row_indices[rare_indices] += np.searchsorted(
            shard.rare_entries, pos[hits[rare_indices]].astype(np.uint32)
        )
        out[hits] = shard.rows.reshape(-1, self._table.width).take(row_indices, axis=0)

    def _map(self, shard: int) -> _Shard:
        if shard not in self._mapped:
            with pa.memory_map(_ensure_local_file(self._table._file(shard))) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = _Shard(
                *(column.values.to_numpy() for column in batch.columns)
            )
        return self._mapped[shard]


def locate(location: str) -> tuple[filesystems.FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return filesystems.LocalFileSystem(), location
    if scheme == "file":
        return filesystems.LocalFileSystem(), "/" + rest.lstrip("/")
    return filesystems.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


def _ensure_local_file(location: str) -> str:
    """Return a local path to memory-map, caching remote files per executor under ``SparkFiles``."""
    fs, path = locate(location)
    if isinstance(fs, filesystems.LocalFileSystem):
        return path
    local_path = os.path.join(
        SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, location).hex
    )
    if not os.path.exists(local_path):
        tmp_path = os.path.abspath(f"{local_path}.{uuid.uuid4().hex}")
        filesystems.copy_files(path, tmp_path, source_filesystem=fs)
        os.replace(tmp_path, local_path)
    return local_path

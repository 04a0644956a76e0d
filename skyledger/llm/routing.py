"""Distributed lookups in hash arrays too large for one executor, routing hashes to their shards.

The input is split into chunks, identified by the ``piece`` column. Each chunk deduplicates its
hashes before requesting them, which limits skew from hot keys. Each lookup task memory-maps only
one partition of the hash range.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.hash_arrays import HashArrays, MappedArrays, leading
from skyledger.llm.text import run_starts, iter_run_slices

# ``values`` holds sorted hashes in a request, and their counts in row-major order in a response.
MESSAGE_SCHEMA = "piece long, table long, part long, values array<long>"


@dataclass(frozen=True)
class Router:
    """Routes lookups to the written shards of ``tables``, in ``2 ** part_bits`` partitions each."""

    tables: tuple[tuple[HashArrays, frozenset[int]], ...]
    part_bits: int

    def requests(self, chunk_id: int, table: int, hashes: np.ndarray) -> pa.Table:
        """Build a chunk's requests for the counts of ``hashes``, grouped by table partition."""
        unique_hashes = _distinct(hashes)
        partition_ids = leading(unique_hashes, self.part_bits)
        starts = run_starts(partition_ids)
        offsets = np.append(starts, len(unique_hashes)).astype(np.int32)
        return pa.table(
            {
                "piece": np.full(len(starts), chunk_id),
                "table": np.full(len(starts), table),
                "part": partition_ids[starts],
                "values": pa.ListArray.from_arrays(
                    offsets, unique_hashes.view(np.int64)
                ),
            }
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response per request. Each task streams its requests one batch at a time."""

        def lookup_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            mapped_tables = [MappedArrays(*table) for table in self.tables]
            for batch in batches:
                for run in iter_run_slices(batch["table"].to_numpy()):
                    table_requests = batch[run]
                    hashes = (
                        table_requests["values"].flatten().to_numpy().view(np.uint64)
                    )
                    results = mapped_tables[table_requests["table"][0].as_py()].lookup(
                        hashes
                    )
                    offsets = table_requests["values"].offsets.to_numpy()
                    counts = pa.ListArray.from_arrays(
                        (offsets - offsets[0]) * len(results),
                        results.T.ravel().astype(np.int64),
                    )
                    yield table_requests.drop_columns("values").append_column(
                        "values", counts
                    )

        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        routed = requests.repartition(
            max(2**self.part_bits, parallelism), "table", "part"
        )
        return routed.sortWithinPartitions("table", "part").mapInArrow(
            lookup_counts, MESSAGE_SCHEMA
        )


class FetchedArrays:
    """Counts fetched from one table for one chunk. Only the requested hashes can be looked up."""

    def __init__(self, answers: pa.Table, table: int, requested_hashes: np.ndarray):
        responses = answers.filter(pc.equal(answers["table"], table)).sort_by("part")
        self._hashes = _distinct(requested_hashes)
        self._counts = (
            pc.list_flatten(responses["values"])
            .to_numpy()
            .reshape(len(self._hashes), -1)
        )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each hash, in the same format as ``MappedArrays.lookup``."""
        return self._counts.take(
            np.searchsorted(self._hashes, hashes), axis=0
        ).T.astype(float)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[run_starts(sorted_hashes)]

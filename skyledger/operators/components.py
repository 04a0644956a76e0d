"""Connected components of a large graph, computed by iterative contraction.

Each iteration partitions the edges into tasks of bounded size. A task finds its local components
and labels each with the member that has the smallest hash. Local components that share a node form
the next iteration's smaller graph. Reseeding the hash shrinks any graph, including long chains, by a
constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), and range partitioning by node name usually does far better.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` to each ``node`` in the string columns ``src`` and ``dst``.

    Two nodes share a label if and only if a path connects them. The label is a member node's name.
    """
    edges = stage(edges.select("src", "dst"), "edges")
    min_tasks = edges.sparkSession.sparkContext.defaultParallelism
    node_mappings = []
    while True:
        tasks = max(math.ceil(edges.count() / edges_per_task), min_tasks)
        local_labels = _contract_graph(edges, tasks, seed=len(node_mappings))
        if tasks == 1:
            break
        local_labels = stage(local_labels, "pieces")
        node_mapping = local_labels.groupBy("node").agg(F.min("piece").alias("home"))
        node_mappings.append(node_mapping)
        shared_nodes = local_labels.join(node_mapping, "node").where(
            F.col("piece") != F.col("home")
        )
        edges = stage(
            shared_nodes.select("piece", "home").distinct().toDF("src", "dst"), "edges"
        )
        min_tasks = 1

    labels = local_labels.toDF("node", "component")
    for node_mapping in reversed(node_mappings):
        joined = node_mapping.join(
            labels.withColumnRenamed("node", "home"), "home", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "home").alias("component")
        )
    return labels


def _contract_graph(edges: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Return the local component (``piece``) of each ``node`` in every partition containing it."""
    if tasks == 1:
        partitioned_edges = edges.coalesce(1)
    else:
        bidirectional_edges = edges.union(edges.select("dst", "src"))
        partitioned_edges = bidirectional_edges.repartitionByRange(tasks, "src", "dst")
    return partitioned_edges.mapInArrow(
        partial(_label_local_components, seed=seed), "node string, piece string"
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("src", "dst") for batch in batches]
    )
    endpoints = endpoints.dictionary_encode()
    hashes = pd.util.hash_array(
        endpoints.dictionary.to_numpy(zero_copy_only=False),
        hash_key=f"{seed:016d}",
        categorize=False,
    )
    hash_order = np.argsort(hashes)
    src, dst = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)

    parent = np.arange(len(hash_order))
    while not np.array_equal(left := parent[src], right := parent[dst]):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch([nodes, nodes.take(parent)], ["node", "piece"])

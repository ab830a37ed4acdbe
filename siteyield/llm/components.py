"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each task first runs the steps locally on its partition of the edges, which needs no shuffle and
leaves at most one edge per node in that partition. The steps then run across partitions as joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siteyield.llm.tasks import Batches, Columns, map_partition_chunks
from siteyield.llm.work_tables import WorkTables
from siteyield.operators import graph

LINKS_PER_TASK = 1_000_000


def connected_components(work_tables: WorkTables, links: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to ``low``, the smallest node in its component.

    The smallest node of each component has no row of its own.
    """
    links = work_tables.store(links.toDF("node", "low"))
    n_partitions = math.ceil(links.count() / LINKS_PER_TASK)
    if n_partitions <= 1:
        return work_tables.store(_contract_partitions(links.coalesce(1)))
    partitioned = links.repartitionByRange(n_partitions, "low", "node")
    return work_tables.store(
        graph.connected_components(_contract_partitions(partitioned))
    )


def _contract_partitions(links: DataFrame) -> DataFrame:
    return map_partition_chunks(
        links, _concat_partition_batches, _compute_star_edges, "node long, low long"
    )


def _concat_partition_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield pa.concat_batches(batches)


def _compute_star_edges(links: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in links.columns], return_inverse=True
    )

    def encode_unique_edges(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return np.unique((high * len(nodes) + low)[high != low])

    def find_min_neighbours(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        min_neighbour = np.arange(len(nodes))
        np.minimum.at(min_neighbour, high, low)
        return min_neighbour

    prev_edges, edges = None, encode_unique_edges(
        endpoints.max(axis=0), endpoints.min(axis=0)
    )
    while not np.array_equal(prev_edges, edges):
        high, low = np.divmod(edges, len(nodes))
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        low = find_min_neighbours(high, low)[low]
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbour = find_min_neighbours(high, low)[high]
        prev_edges, edges = edges, encode_unique_edges(
            np.where(low == min_neighbour, high, low), min_neighbour
        )
    return [nodes[indices] for indices in np.divmod(edges, len(nodes))]

"""Near-duplicate detection for embeddings using spherical-cap filters.

1. Deduplicate identical vectors, then list-decode each one to all the filters it passes.
2. Verify vectors that share a filter by cosine similarity, and compute connected components.
3. Count each vector's links within its component without materializing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero, sum_if
from siteyield.llm.arrays import lengths_to_offsets, run_offsets, to_list_array
from siteyield.llm.cap_filters import design_codes
from siteyield.llm.linking import (
    PairPredicate,
    find_group_components,
    node_id,
    assign_comparison_tiles,
    with_component_labels,
)
from siteyield.llm.tasks import (
    Batches,
    Columns,
    id_column,
    map_partition_chunks,
    map_group_batches,
)
from siteyield.llm.work_tables import WorkTables, broadcast_if_small, store

VECTORS_PER_CHUNK = 1_024
DECODE_BATCH_SIZE = 2_048

_LINK_COUNTS_SCHEMA = "node long, component_id long, n_links long"


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``min_cosine``. There are no false positives; about 0.1% of pairs exactly at the
    threshold are missed. A component is labelled with its smallest id, and that vector is kept.

    Vectors that are null, empty or all zeros, or that contain null or non-finite values, are never
    linked. Neither are vectors of different lengths. Duplicate rows are linked to each other like
    any identical vectors. Rows with a null id are assigned a very large surrogate id.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and at most at 1")
    rows = embeddings.select(
        id_column("vec_id"),
        node_id("vec_id", "embedding").alias("id"),
        F.when(_is_valid_vector(F.col("embedding")), F.xxhash64("embedding")).alias(
            "node"
        ),
        "embedding",
    )
    with WorkTables(embeddings.sparkSession) as work_tables:
        grouped = rows.dropna(subset="node").groupBy("node", "embedding")
        vectors = work_tables.store(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        decode = partial(_assign_filters, min_cosine, vectors.count(), seed)
        payloads = vectors.select("node", "embedding")
        schema = "node long, filters array<long>"
        filters = work_tables.store(
            map_partition_chunks(payloads, _split_batches, decode, schema)
        )
        members = filters.select(F.explode("filters"), "node", F.lit(1))
        members = members.toDF("group", "node", "weight")
        make_predicate = partial(_make_cosine_predicate, min_cosine)
        components = find_group_components(
            work_tables, members, payloads, make_predicate, VECTORS_PER_CHUNK
        )
        link_counts = work_tables.store(
            _count_links(
                work_tables, with_component_labels(vectors, components), min_cosine
            )
        )
        joined = rows.drop("embedding").join(
            broadcast_if_small(link_counts), "node", "left"
        )
        component_id = F.coalesce("component_id", "id")
        return store(
            joined.select(
                "vec_id",
                coalesce_zero("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("id")).alias("kept"),
            )
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return all_finite & F.exists(vector, lambda x: x != 0)


def _count_links(
    work_tables: WorkTables, labelled: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``node``, ``component_id`` and ``n_links`` for each distinct vector that has links.

    Core vectors, those within half the threshold angle of a component's centre, are all linked to
    each other, so a dense cluster of any size is counted with a single sum. Only the outliers
    (flagged in the ``stray`` column) are compared pairwise with the rest of their component.
    """
    members = work_tables.store(labelled.withColumnRenamed("label", "group"))
    centres = members.filter(F.col("node") == F.col("group")).select(
        "group", "embedding"
    )
    enriched = members.join(centres.toDF("group", "centre"), "group")
    core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-12

    @F.arrow_udf("boolean")
    def is_outside_core(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            (_to_unit_vectors(vectors) * _to_unit_vectors(centres)).sum(axis=1)
            < core_cosine
        )

    is_outlier = F.col("stray")
    outlier_expr = (F.col("node") != F.col("group")) & is_outside_core(
        "embedding", "centre"
    )
    enriched = work_tables.store(
        enriched.withColumn("stray", outlier_expr).drop("centre")
    )
    group_stats = enriched.groupBy("group").agg(
        F.min("id").alias("component_id"),
        sum_if(~is_outlier, F.col("copies")).alias("core"),
        F.count_if(~is_outlier).alias("main_weight"),
        F.count_if(is_outlier).alias("stray_weight"),
    )
    linked_groups = work_tables.store(
        group_stats.filter(F.col("core") + F.col("stray_weight") > 1)
    )
    enriched = enriched.join(broadcast_if_small(linked_groups), "group")
    tiles = assign_comparison_tiles(enriched, VECTORS_PER_CHUNK)
    tile_counts = map_group_batches(
        tiles, "tile", partial(_count_tile_links, min_cosine), _LINK_COUNTS_SCHEMA
    )
    guaranteed_links = F.when(is_outlier, F.col("copies")).otherwise(F.col("core")) - 1
    counts = tile_counts.union(
        enriched.select("node", "component_id", guaranteed_links)
    )
    return counts.groupBy("node", "component_id").agg(F.sum("n_links").alias("n_links"))


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).to_batches(DECODE_BATCH_SIZE)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalized matrix rows, zero-padding shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_filters(
    min_cosine: float, n_vectors: int, seed: int, batch: pa.RecordBatch
) -> Columns:
    lengths = batch["embedding"].value_lengths().to_numpy()
    matches = []
    for dimension in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == dimension)
        codes = design_codes(dimension, min_cosine, n_vectors, seed)
        rows, filters = codes.decode(_to_unit_vectors(batch["embedding"].take(indices)))
        matches.append((indices[rows], filters.view(np.int64)))
    rows, filters = map(np.concatenate, zip(*matches, strict=True))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows))
    return batch["node"], to_list_array(
        filters[np.argsort(rows, kind="stable")], offsets
    )


def _make_cosine_predicate(min_cosine: float, rows: pa.RecordBatch) -> PairPredicate:
    vectors = _to_unit_vectors(rows["embedding"])
    return (
        lambda left, right: np.einsum("ij,ij->i", vectors[left], vectors[right])
        >= min_cosine
    )


def _count_tile_links(min_cosine: float, tiles: pa.RecordBatch) -> Columns:
    """Count each row's links that involve an outlier, among the pairs assigned to its tile."""
    vectors = _to_unit_vectors(tiles["embedding"])
    copies = tiles["copies"].to_numpy()
    chunks = tiles["chunk"].to_numpy()
    other_chunks = tiles["other"].to_numpy()
    is_outlier = tiles["stray"].to_numpy(zero_copy_only=False)
    counts = []
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        tile = slice(start, end)
        adjacency = np.triu(vectors[tile] @ vectors[tile].T >= min_cosine, 1)
        adjacency &= (other_chunks[tile, None] == chunks[tile]) & (
            is_outlier[tile, None] | is_outlier[tile]
        )
        counts.append((adjacency | adjacency.T) @ copies[tile])
    return tiles["node"], tiles["component_id"], np.concatenate(counts)

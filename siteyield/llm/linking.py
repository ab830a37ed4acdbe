"""Pairwise comparison within groups, without materializing the pairs.

Groups of any size are split into chunks of bounded weight. A task processes a *tile*, made up of
one or two chunks, and emits a spanning forest of the matches in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.llm.arrays import run_offsets
from siteyield.llm.components import connected_components
from siteyield.llm.tasks import Columns, map_group_batches
from siteyield.llm.work_tables import WorkTables, broadcast_if_small

# A matcher takes a batch of payload rows and returns a vectorized predicate on pairs of row indices.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]


def node_id(id_col: str, content_col: str) -> Column:
    """Return the row's id or, if null, a surrogate hashed from its content and larger than real ids."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64(content_col), 1).bitwiseOR(1 << 62)
    return F.coalesce(F.col(id_col).cast("bigint"), surrogate_id)


def find_group_components(
    work: WorkTables,
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    chunk_weight: int,
) -> DataFrame:
    """Return the connected components of within-group matches, as ``node`` and minimum node ``low``.

    ``members`` has ``group``, ``node`` and ``weight``; ``payloads`` has ``node`` and the columns
    that ``matcher`` reads. The result is equivalent to comparing every pair in every group.

    A group that exceeds ``chunk_weight`` is first hash-partitioned into chunks twice, with different
    salts. This connects most of a group of duplicates with linear work. Pairs inside the group's
    main component cannot change the result, so only the members outside it are then compared with
    all the others.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.select("tile", "label", *payloads.drop("node").columns)
        build_forests = partial(_build_spanning_forests, matcher)
        return map_group_batches(
            tile_rows, "tile", build_forests, "node long, low long"
        )

    groups = work.store(_select_candidate_groups(members, chunk_weight))
    n_groups, n_members, max_chunks = groups.agg(
        F.count("*"), coalesce_zero(F.sum("n")), coalesce_zero(F.max("n_chunks"))
    ).first()
    members = work.store(
        members.join(broadcast_if_small(groups.drop("n"), n_groups), "group")
    )
    salts = F.explode(F.sequence(F.lit(1), F.least("n_chunks", F.lit(2))))
    chunk = F.pmod(F.xxhash64("group", "deal", "node"), "n_chunks")
    tiles = (
        payloads.join(broadcast_if_small(members, n_members), "node")
        .withColumn("deal", salts)
        .withColumns(
            {"tile": F.xxhash64("group", "deal", chunk), "label": F.col("node")}
        )
    )
    components = connected_components(work, find_edges(tiles))
    if max_chunks <= 1:
        return components

    large_group_members = with_component_labels(
        members.filter(F.col("n_chunks") > 1), components
    )
    multi_label_groups = broadcast_if_small(
        work.store(_find_multi_label_groups(large_group_members))
    )
    large_group_members = work.store(
        large_group_members.join(multi_label_groups, "group")
    )
    if not (n_remaining := large_group_members.count()):
        return components
    large_group_members = payloads.join(
        broadcast_if_small(large_group_members, n_remaining), "node"
    )
    tiles = assign_comparison_tiles(
        large_group_members.withColumn("stray", F.col("label") != F.col("main")),
        chunk_weight,
    )
    return connected_components(work, components.union(find_edges(tiles)))


def with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column: the minimum node of each ``node``'s component, defaulting to itself."""
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.select(*nodes.columns, F.coalesce("low", "node").alias("label"))


def assign_comparison_tiles(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Assign tiles so that each ``stray`` member shares one with every member of its ``group``.

    Each row must have its group's ``stray_weight`` and ``main_weight``, the total weights of the
    stray and non-stray members. Stray members are partitioned into separate chunks, each of which
    forms one ``tile`` by itself and one with every other chunk. The output has one row per member
    and tile, with the member's ``chunk`` and the ``other`` chunk in that tile.
    """
    n_stray_chunks, n_main_chunks = (
        F.ceil(F.col(name) / chunk_weight) for name in ("stray_weight", "main_weight")
    )
    node_hash = F.xxhash64("node")
    chunk = F.when(F.col("stray"), F.pmod(node_hash, n_stray_chunks)).otherwise(
        n_stray_chunks + F.pmod(node_hash, n_main_chunks)
    )
    n_paired_chunks = F.when(F.col("stray"), n_stray_chunks + n_main_chunks).otherwise(
        n_stray_chunks
    )
    tile = F.xxhash64("group", F.least("chunk", "other"), F.greatest("chunk", "other"))
    return (
        members.filter(n_stray_chunks > 0)
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)))
        .withColumn("tile", tile)
    )


def _select_candidate_groups(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Return the groups of size ``n`` > 1 with their ``n_chunks``, deduplicated by member set."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("n"),
        F.xxhash64(F.bit_xor(F.xxhash64("node")), F.sum(F.hash("node"))).alias(
            "roster"
        ),
        F.ceil(F.sum("weight") / chunk_weight).alias("n_chunks"),
    )
    by_member_set = groups.filter(F.col("n") > 1).groupBy("n", "roster", "n_chunks")
    return by_member_set.agg(F.min("group").alias("group")).drop("roster")


def _find_multi_label_groups(labelled_members: DataFrame) -> DataFrame:
    """Return multi-label groups with the highest-weight label ``main``, its weight and the rest's."""
    weights = labelled_members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    groups = weights.groupBy("group").agg(
        F.max_by("label", "weight").alias("main"),
        F.max("weight").alias("main_weight"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
    )
    return groups.filter(F.col("stray_weight") > 0)


def _build_spanning_forests(matcher: Matcher, tiles: pa.RecordBatch) -> Columns:
    """Return edges between labels that form a spanning forest of the matches within each tile."""
    is_match = matcher(tiles)
    labels = tiles["label"].to_numpy()
    offsets = run_offsets(tiles["tile"].to_numpy())
    starts, sizes = offsets[:-1], np.diff(offsets)
    pair_starts = starts[sizes == 2]
    pair_starts = pair_starts[is_match(pair_starts, pair_starts + 1)]
    edges = set(
        zip(labels[pair_starts].tolist(), labels[pair_starts + 1].tolist(), strict=True)
    )
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        rows = start + np.argsort(labels[start : start + size])
        edges.update(_grow_components(rows, labels, is_match))
    return list(map(max, edges)), list(map(min, edges))


def _grow_components(
    unvisited: np.ndarray, labels: np.ndarray, is_match: PairPredicate
) -> Iterator[tuple[int, int]]:
    """Yield edges by traversing one component at a time, comparing rows only with unvisited ones."""
    while len(unvisited) > 1:
        root_label = int(labels[unvisited[0]])
        reached = labels[unvisited] == root_label
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            matched_labels = labels[
                unvisited[is_match(np.full(len(unvisited), frontier.pop()), unvisited)]
            ]
            if len(matched_labels):
                yield from ((root_label, label) for label in matched_labels.tolist())
                reached = np.isin(labels[unvisited], matched_labels)
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]

"""Pack documents into training sequences, splitting only those longer than one sequence.

Documents are tokenized once into a table of pieces. Planning the sequences shuffles only the piece
lengths, which are bin-packed in pools of bounded size, each with a representative mix of lengths.
"""

from __future__ import annotations

import zlib
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)
from siteyield.llm.bin_packing import best_fit_decreasing, improve_packing
from siteyield.llm.tasks import (
    Columns,
    id_column,
    map_texts,
    map_group_batches,
    text_column,
)
from siteyield.llm.tokenizing import encoder_for
from siteyield.llm.work_tables import WorkTables, store
from siteyield.operators.ranking import add_row_numbers

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4_096,
    end_id: int = 1,
    pool_size: int = 20_000,
) -> DataFrame:
    """Split documents into pieces and assign each a ``sequence_id`` and an ``offset`` within it.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that
    id. Only documents longer than ``capacity`` are split, into full pieces plus a remainder. Each
    output row has ``doc_id``, ``piece`` (its index), ``start`` (its position in the document),
    ``length``, ``ids`` (little-endian 32-bit token ids) and their checksum ``ids_crc32``.

    Every row is packed, including duplicates and rows with a null id. The plan is deterministic
    regardless of row order or partitioning. Pools of ``pool_size`` pieces are packed independently,
    at an overhead of less than one sequence per pool. The tokenizer file is read on the driver and
    broadcast, so executors don't need access to it.
    """
    if min(capacity, pool_size) < 1:
        raise ValueError("capacity and pool_size must be positive")
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = documents.select(id_column(), text_column())
    tokenized = map_texts(
        texts,
        partial(_tokenize_and_split, tokenizer_bc, capacity, end_id),
        _PIECES_SCHEMA,
    )
    pieces = store(tokenized.withColumn("row", F.monotonically_increasing_id()))
    with WorkTables(spark) as work_tables:
        sort_key = F.xxhash64("doc_id", "piece", "ids_crc32").alias("draw")
        shuffled = add_row_numbers(
            pieces.select(sort_key, "row", "length"), ["draw", "row"], work_tables.store
        )
        pools = shuffled.select(
            F.expr(f"(place - 1) div {pool_size:d}").alias("pool"), "*"
        )
        schema = "row long, sequence_id long, offset long"
        plan = store(
            map_group_batches(
                pools.drop("draw"), "pool", partial(_pack_pools, capacity), schema
            )
        )
    return pieces.join(plan, "row").drop("row")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, block: pa.RecordBatch
) -> Columns:
    ids, offsets = encoder_for(definition.value).encode(block["text"])
    ids, lengths = (
        np.insert(ids, offsets[1:], end_id).astype("<u4"),
        np.diff(offsets) + 1,
    )
    n_pieces = (lengths - 1) // capacity + 1
    doc_idx = list_parent_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    starts = piece_idx * capacity
    lengths = np.minimum(lengths[doc_idx] - starts, capacity)
    offsets = lengths_to_offsets(lengths)
    checksums = [
        zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return (
        block["doc_id"].take(doc_idx),
        piece_idx,
        starts,
        lengths,
        checksums,
        to_binary(ids, offsets),
    )


def _pack_pools(capacity: int, pools: pa.RecordBatch) -> Columns:
    """Bin-pack each pool. A sequence's id is the row number (``place``) of its first piece."""
    pools = pools.sort_by("place")
    lengths, bins = pools["length"].to_numpy(), []
    for start, end in pairwise(run_offsets(pools["pool"].to_numpy()).tolist()):
        sizes = lengths[start:end].tolist()
        packed = improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)
        bins += [[start + item for item in sorted(items)] for items in packed]
    order = np.fromiter(chain.from_iterable(bins), np.int64)
    n_pieces = np.fromiter(map(len, bins), np.int64)
    bin_starts = np.repeat(lengths_to_offsets(n_pieces)[:-1], n_pieces)
    token_offsets = lengths_to_offsets(lengths[order])[:-1]
    return (
        pools["row"].take(order),
        pools["place"].take(order[bin_starts]),
        token_offsets - token_offsets[bin_starts],
    )

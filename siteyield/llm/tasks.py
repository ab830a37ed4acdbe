"""Helpers for applying NumPy code to DataFrames in chunks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteyield.llm.arrays import run_offsets
from siteyield.session import ship_library

BLOCK_BYTES = 2 << 20
ROW_BYTES = 64

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Batches = Iterable[pa.RecordBatch]


def id_column(name: str = "doc_id") -> Column:
    return F.col(name).cast("bigint").alias(name)


def text_column(name: str = "text") -> Column:
    """Return the column as a string named ``text``, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias("text")


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can call to build a record batch with the given schema."""
    return partial(_to_batch, to_arrow_schema(StructType.fromDDL(schema)))


def _to_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partition_chunks(
    df: DataFrame,
    chunker: Callable[[Batches], Batches],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Split each partition into chunks with ``chunker`` and apply ``func`` to each chunk."""
    ship_library(df.sparkSession)
    to_batch = make_batch_builder(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunker(batches):
            yield to_batch(func(chunk))

    return df.mapInArrow(process_partition, schema)


def map_each_row(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to one row at a time. Use when each row is a large unit of work."""

    def iter_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))

    return map_partition_chunks(df, iter_rows, func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows containing about ``block_bytes`` of ``text``."""

    def iter_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[block] for block in split_text_blocks(batch["text"], block_bytes)
            )

    return map_partition_chunks(df, iter_blocks, func, schema)


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep the rows whose ``text`` satisfies ``predicate``. Other columns never leave the JVM."""
    ship_library(df.sparkSession)

    @F.arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predicate(texts[b]) for b in split_text_blocks(texts)])
        )

    return df.where(predicate_udf(text_column()))


def split_text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split ``texts`` into the fewest evenly sized slices of at most roughly ``block_bytes``."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    total_bytes = max(row_sizes.sum(), 1)
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_ids = (np.cumsum(row_sizes) - 1) * n_blocks // total_bytes
    return [
        slice(start, end) for start, end in pairwise(run_offsets(block_ids).tolist())
    ]


def map_group_batches(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    The caller must bound the group size. Unlike ``applyInArrow``, this avoids a Python round trip
    per group, which matters when there are millions of small groups.
    """

    def iter_complete_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            carryover = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
        yield from carryover

    partitioned = df.repartition(key).sortWithinPartitions(key)
    return map_partition_chunks(partitioned, iter_complete_groups, func, schema)


def map_each_group(
    df: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to one group at a time. Use for large groups of bounded size."""
    ship_library(df.sparkSession)
    to_batch = make_batch_builder(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_each_group`, but for two DataFrames cogrouped by ``key``."""
    ship_library(left.sparkSession)
    to_batch = make_batch_builder(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(to_batch(func(lhs, rhs))), schema
    )

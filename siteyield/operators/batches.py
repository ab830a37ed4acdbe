"""Helpers for splitting a table into sequential batches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import to_local_date
from siteyield.session import new_work_dir
from siteyield.sinks.parquet import write_partitioned
from siteyield.storage import StoragePath

# Sorting or aggregating this many narrow rows takes tens of megabytes of memory.
ROWS_PER_TASK = 250_000


def repartition_by_row_count(
    df: DataFrame, key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Hash-partition up to ``n_rows`` rows by a high-cardinality key into bounded-size partitions.

    Adaptive query execution (AQE) sizes a task by its compressed input, regardless of how many
    sorts and aggregations each hold an uncompressed copy. It does not coalesce these partitions.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(n_rows / ROWS_PER_TASK), default_parallelism), *key_columns
    )


def compute_balanced_ranges(df: DataFrame, max_ranges: int) -> list[tuple[int, int]]:
    """Split a single integer column into at most ``max_ranges`` ranges of similar row count.

    The ranges are inclusive and in ascending order.
    """
    (column,) = df.columns
    quantiles = [index / max_ranges for index in range(max_ranges)]
    min_value, max_value, boundaries = df.agg(
        F.min(column), F.max(column), F.percentile_approx(column, quantiles, 100)
    ).first()
    if min_value is None:
        return []
    starts = sorted(
        {min_value}
        | {boundary for boundary in boundaries[1:] if min_value < boundary <= max_value}
    )
    return [
        (start, next_start - 1)
        for start, next_start in pairwise([*starts, max_value + 1])
    ]


def arrival_week() -> Column:
    """Return the Monday of the UTC week in which a row was loaded."""
    return F.trunc(to_local_date("loaded_at", "UTC"), "week")


def split_into_batches(df: DataFrame, column: str) -> dict[str, DataFrame]:
    """Return one DataFrame per value of ``column``, keyed by that value as a string.

    The input is computed once and written to shared storage, partitioned by the column.
    Filtering per batch would need a full scan each time, unless the input was already
    clustered by that column.
    """
    spark = df.sparkSession
    schema = df.drop(column).schema
    staging_dir = StoragePath(spark, new_work_dir(spark, "batches"))
    write_partitioned(df, staging_dir, column)
    partition_paths = staging_dir.partitions(column)
    return {
        value: spark.read.schema(schema).parquet(str(path))
        for value, path in partition_paths.items()
    }

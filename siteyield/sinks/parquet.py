"""Plain Parquet writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siteyield.storage import StoragePath


def write_table(rows: DataFrame, out: StoragePath, name: str) -> DataFrame:
    """Publish ``rows`` to ``out/name``, replacing any existing table, and read it back."""
    with out.staging() as staging:
        rows.write.parquet(str(staging / "table"))
        out.publish(staging / "table", name)
    return out.spark.read.schema(rows.schema).parquet(str(out / name))


def write_partitioned(
    rows: DataFrame,
    path: StoragePath,
    *partition_cols: str,
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` to a new directory as partitioned Parquet.

    The rebalance hint avoids small files while still splitting skewed partitions across tasks.
    Sorting lets scans that filter on the ``sort_by`` columns skip non-matching Parquet pages.
    """
    rebalanced_df = rows.hint("rebalance", *partition_cols)
    if sort_by:
        rebalanced_df = rebalanced_df.sortWithinPartitions(*partition_cols, *sort_by)
    rebalanced_df.write.partitionBy(*partition_cols).parquet(str(path))

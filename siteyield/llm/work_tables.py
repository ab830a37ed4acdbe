"""Intermediate results as Parquet tables under ``spark.checkpoint.dir``.

Like a checkpoint, such a table cuts the lineage and outlives any executor. It is also compressed,
and later steps read only the columns that they need.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.session import get_checkpoint_dir
from siteyield.storage import StoragePath, UniqueFolder

# A single row can be megabytes, so the writer must check sizes often to keep row groups small.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# With a few numeric columns, this many rows take tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 500_000


class WorkTables:
    """Tracks a computation's intermediate tables. As a context manager, it drops them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, UniqueFolder] = {}

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table and immediately clean up the upstream shuffle files."""
        folder = UniqueFolder(
            StoragePath(self._spark, get_checkpoint_dir(self._spark)), "table"
        )
        previous_setting = self._spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            rows.write.options(**WRITER_OPTIONS).parquet(str(folder))
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
        table = self._spark.read.schema(rows.schema).parquet(str(folder))
        self._folders[table] = folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).discard()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that is kept for the rest of the session."""
    return WorkTables(rows.sparkSession).store(rows)


@contextmanager
def dealt_once(
    tables: Sequence[DataFrame], key: str, n_keys: int
) -> Iterator[list[DataFrame]]:
    """Repartition and sort the tables by ``key``, and persist them to disk until the context exits.

    Subsequent joins or cogroups on that key shuffle only the other side. A lost partition is
    recomputed from its source table.
    """
    n_partitions = max(n_keys, tables[0].sparkSession.sparkContext.defaultParallelism)
    partitioned = [
        df.repartition(n_partitions, key).sortWithinPartitions(key) for df in tables
    ]
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        for df in partitioned:
            df.persist(StorageLevel.DISK_ONLY).count()
        yield partitioned
    finally:
        for df in partitioned:
            df.unpersist()


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Assumes only a few numeric columns. Larger tables fall back to a shuffle join, in which Spark
    splits skewed keys.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df

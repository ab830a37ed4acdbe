"""A partitioned Parquet table with exactly-once batch writes.

Spark's partition overwrite deletes a partition before renaming the new one into place, leaves
stale rows when a partition becomes empty, and doesn't record which batch it wrote. Instead, each
batch is written to a new directory and becomes visible once a small versioned JSON commit maps
every partition to its current directories. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteyield.operators.batches import repartition_by_row_count
from siteyield.operators.joins import semi_join_on_keys
from siteyield.session import create_small_df
from siteyield.sinks.parquet import write_partitioned
from siteyield.storage import StoragePath, UniqueFolder

# Integer IDs must increase monotonically, like streaming batch IDs. String IDs may be in any order.
BatchId = int | str

# Number of commits a reader may lag behind before the files of its version can be deleted.
KEPT_VERSIONS = 10

# A partition is compacted once appends have spread it across this many directories.
MAX_FOLDERS_PER_PARTITION = 32


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    layout: dict[str, list[str]] = field(default_factory=dict)
    last_number: int = -1
    names: list[str] = field(default_factory=list)
    newest_folder: str = ""
    n_rows: dict[str, int] = field(default_factory=dict)

    def includes(self, batch_id: BatchId) -> bool:
        return (
            batch_id <= self.last_number
            if isinstance(batch_id, int)
            else batch_id in self.names
        )

    def including(self, batch_id: BatchId) -> _Commit:
        if isinstance(batch_id, int):
            return replace(self, last_number=batch_id)
        return replace(self, names=[*self.names, batch_id])

    def folders(self) -> set[str]:
        return {folder for folders in self.layout.values() for folder in folders}

    def newest_partitions(self) -> set[str]:
        return {
            partition
            for partition, folders in self.layout.items()
            if self.newest_folder in folders
        }


class StoredTable:
    """A table at ``path``, partitioned by a non-null, low-cardinality column such as a date.

    With ``combine``, the table stores partial aggregates, such as sums, which that function reduces
    to one row per key. It runs on each batch and again on read, so the cost of an append depends
    only on the batch size. If the ``key`` columns are given, reads repartition by them using the
    commit's row counts, so task size stays bounded as the table grows. Files are sorted by
    ``sort_by`` to speed up reads that filter on those columns.
    """

    def __init__(
        self,
        path: StoragePath,
        schema: str,
        partition_by: str = "report_date",
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self._folder = path
        self._schema = schema
        self._partition_by = partition_by
        self._combine = combine
        self._key = key
        self._sort_by = sort_by
        self._last_use_of_own_folders: dict[UniqueFolder, int] = {}

    def read(
        self,
        partitions: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest version, optionally filtered to ``partitions`` and ``keys_df``."""
        df = self.uncombined(partitions, keys_df)
        if self._key:
            df = repartition_by_row_count(df, self._key, self.count_stored(partitions))
        return self._combine(df)

    def uncombined(
        self,
        partitions: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return the partial aggregates for the caller to combine."""
        stored_df = self._stored(partitions)
        return stored_df if keys_df is None else semi_join_on_keys(stored_df, keys_df)

    def count_stored(self, partitions: Collection[str] | None) -> int:
        """Estimate the row count of ``partitions`` before aggregation, for sizing tasks.

        Falls back to a scan only if the commit has no row count for one of the partitions.
        """
        commit = self._last_commit()
        counts = [
            commit.n_rows.get(p)
            for p in commit.layout
            if partitions is None or p in partitions
        ]
        return self._stored(partitions).count() if None in counts else sum(counts)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        commit = self._last_commit()
        return self._scan(
            dict.fromkeys(commit.newest_partitions(), [commit.newest_folder])
        )

    def last_number(self) -> int:
        """Return the latest committed integer batch ID, or -1 if there is none."""
        return self._last_commit().last_number

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(self._last_commit().layout)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {
            str(row[0]) for row in rows.select(self._partition_by).distinct().collect()
        }

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._last_commit().includes(batch_id)

    def replace(
        self, batch_id: BatchId, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Atomically clear ``partitions`` and add ``rows``, unless the batch is already committed."""
        last_commit = self._last_commit()
        if not last_commit.includes(batch_id):
            self._write(last_commit.including(batch_id), rows, partitions)

    def append(self, batch_id: BatchId, rows: DataFrame) -> set[str]:
        """Append a batch unless already committed, and return the latest batch's partitions."""
        commit = self._last_commit()
        fragmented = {
            p
            for p in commit.layout
            if len(commit.layout[p]) >= MAX_FOLDERS_PER_PARTITION
        }
        if fragmented and not commit.includes(batch_id):
            self._write(commit, self.read(fragmented), fragmented)
        self.replace(batch_id, self._combine(rows), ())
        return self._last_commit().newest_partitions()

    def merge(
        self,
        batch_id: BatchId,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Rewrite the partitions affected by ``updates_df`` and return their values.

        ``combine`` takes the union of their existing rows and the updates, and returns the new rows.
        """
        affected_partitions = self.partitions_of(updates_df)
        if affected_partitions:
            union_df = (
                self.read(affected_partitions)
                .select(updates_df.columns)
                .unionByName(updates_df)
            )
            self.replace(batch_id, combine(union_df), affected_partitions)
        return affected_partitions

    def unused_folders(self) -> list[str]:
        """List the directories that the latest commit doesn't reference.

        A writer only deletes directories it created. The table's owner must clean up any that
        earlier runs left behind.
        """
        referenced = self._last_commit().folders()
        return [
            f"{self._folder}/{name}"
            for name in self._folder.names()
            if name not in referenced
        ]

    def _stored(self, partitions: Collection[str] | None) -> DataFrame:
        layout = self._last_commit().layout
        return self._scan(
            {p: layout[p] for p in layout if partitions is None or p in partitions}
        )

    def _scan(self, layout: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            f"{self._folder}/{name}/part={p}" for p in layout for name in layout[p]
        ]
        if not paths:
            return create_small_df(self._folder.spark, [], self._schema)
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def _write(
        self,
        base_commit: _Commit,
        rows: DataFrame,
        replaced_partitions: Collection[str],
    ) -> None:
        layout = {
            p: folders
            for p, folders in base_commit.layout.items()
            if p not in replaced_partitions
        }
        row_counts = {
            p: n for p, n in base_commit.n_rows.items() if p not in replaced_partitions
        }
        batch_dir = UniqueFolder(self._folder, "batch")
        self._last_use_of_own_folders[batch_dir] = base_commit.version
        added_counts = self._write_files(rows, batch_dir)
        for partition in batch_dir.partitions("part"):
            previous_count = (
                row_counts.pop(partition, None) if partition in layout else 0
            )
            if previous_count is not None and partition in added_counts:
                row_counts[partition] = previous_count + added_counts[partition]
            layout[partition] = [*layout.get(partition, []), batch_dir.name]
        commit = replace(
            base_commit,
            version=base_commit.version + 1,
            layout=layout,
            newest_folder=batch_dir.name,
            n_rows=row_counts,
        )
        staged_commit = batch_dir / "_commit.json"
        staged_commit.write_text(json.dumps(asdict(commit)))
        staged_commit.move_to(self._commit_file(commit.version))
        self._discard_own_unused_folders(commit)

    def _write_files(self, rows: DataFrame, batch_dir: StoragePath) -> dict[str, int]:
        """Write a batch. For keyed tables, return the row counts observed per partition."""
        conformed_df = rows.to(StructType.fromDDL(self._schema))
        observation = Observation()
        output_df = conformed_df.withColumn("part", F.col(self._partition_by))
        if self._key:
            # Observations don't support grouping, but this sketch is exact for a few thousand values.
            output_df = output_df.observe(
                observation, F.expr("approx_top_k(string(part), 10000) AS parts")
            )
        write_partitioned(output_df, batch_dir, "part", sort_by=self._sort_by)
        return dict(observation.get["parts"]) if self._key and batch_dir.names() else {}

    def _commit_file(self, version: int) -> StoragePath:
        return self._folder / f"_commits/{version}.json"

    def _last_commit(self) -> _Commit:
        """Load the latest commit. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return _Commit()
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _discard_own_unused_folders(self, commit: _Commit) -> None:
        referenced = commit.folders()
        for folder, last_used_version in list(self._last_use_of_own_folders.items()):
            if folder.name in referenced:
                self._last_use_of_own_folders[folder] = commit.version
            elif commit.version - last_used_version > KEPT_VERSIONS:
                folder.discard()
                del self._last_use_of_own_folders[folder]

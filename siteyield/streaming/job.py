"""Base class for the streaming jobs.

These jobs accept arbitrarily late data, so there is no watermark that would let Spark's state
store evict anything. State is kept in day-partitioned tables instead. Each micro-batch is read
once and appends partial aggregates, which are merged on read. Each table records the batch IDs it
has committed, so writes are idempotent when Spark retries a batch after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from siteyield.sources.schemas import SCHEMAS, SOURCE_COLUMN_NAMES, conform_to_schema
from siteyield.sources.warehouse import PARQUET_SUFFIX
from siteyield.storage import StoragePath


class StreamJob(ABC):
    """A job that streams from Parquet directories. ``out`` holds its tables and its checkpoint."""

    sources: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = StoragePath(spark, out)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the source streams into a single stream, using only row-level transformations."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Update the stored tables with a micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        max_files: Mapping[str, int] | None = None,
        stored_names: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start streaming files from ``input_dir/<table>.parquet``, resuming from the checkpoint.

        ``every`` is the trigger interval, such as ``5 minutes``. Without it, the query processes
        the available files and stops. ``max_files`` limits a table's files per micro-batch.
        The files may have any schema that the batch jobs accept. ``stored_names`` overrides the
        names that tables are stored under.
        """
        input_path = StoragePath(self.spark, input_dir)
        limits = max_files or {}
        names = stored_names or {}
        streams = (
            self._follow(
                table, input_path / (names.get(table, table) + PARQUET_SUFFIX), limits
            )
            for table in self.sources
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", str(self.out / "_progress"))
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        input_dir: str,
        every: str | None = None,
        max_files: Mapping[str, int] | None = None,
        stored_names: Mapping[str, str] | None = None,
    ) -> None:
        """Run the job: :meth:`start` the query and block until it terminates."""
        self.start(input_dir, every, max_files, stored_names).awaitTermination()

    def _follow(
        self, table: str, path: StoragePath, max_files: Mapping[str, int]
    ) -> DataFrame:
        path.make_folder()
        # By default Spark skips files whose modification time is a week behind the newest.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        schema = SCHEMAS[table]
        if table in max_files:
            reader = reader.option("maxFilesPerTrigger", max_files[table])
        if path.names():
            file_schema = self.spark.read.parquet(str(path)).schema
            return conform_to_schema(
                reader.schema(file_schema).parquet(str(path)), schema
            )
        # With no files to infer the schema from, read both the declared and source column names.
        aliases = {
            name: source
            for name, source in SOURCE_COLUMN_NAMES.items()
            if name in schema.names
        }
        alias_fields = [
            StructField(source, schema[name].dataType)
            for name, source in aliases.items()
        ]
        rows = reader.schema(StructType([*schema, *alias_fields])).parquet(str(path))
        return conform_to_schema(
            rows.withColumns({n: F.coalesce(n, aliases[n]) for n in aliases}), schema
        )

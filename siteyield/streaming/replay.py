"""Replay historical data through a streaming job, to backfill its tables or to test it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.operators.batches import compute_balanced_ranges
from siteyield.operators.joins import union_all
from siteyield.session import run_concurrently
from siteyield.sources.warehouse import PARQUET_SUFFIX, Warehouse
from siteyield.storage import StoragePath
from siteyield.streaming.job import StreamJob

# A task reads whole row groups, so small ones let a micro-batch spread over many tasks.
_ROW_GROUP_SIZE = 250_000


def _get_arrival_column(rows: DataFrame) -> str:
    return "loaded_at" if "loaded_at" in rows.columns else "fetched_at"


def replay(
    job: StreamJob, warehouse: Warehouse, input_dir: str, n_batches: int = 3
) -> DataFrame:
    """Write the job's source tables to an empty ``input_dir`` in arrival order, then run the job.

    The data is processed in about ``n_batches`` micro-batches. Returns the job's result.
    """
    input_path = StoragePath(job.spark, input_dir)
    if input_path.names():
        raise ValueError(f"{input_dir} is not empty, so rows could be delivered twice")
    tables = {table: warehouse.read(table) for table in job.sources}
    arrival_times = union_all(
        rows.select(_get_arrival_column(rows)).toDF("time") for rows in tables.values()
    )
    time_ranges = compute_balanced_ranges(
        arrival_times.select(F.unix_micros("time").alias("micros")), n_batches
    )

    def write_batches(table: str, rows: DataFrame) -> tuple[str, int]:
        table_path = input_path / (table + PARQUET_SUFFIX)
        for bounds in time_ranges:
            in_range = F.col(_get_arrival_column(rows)).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
            writer = rows.filter(in_range).write.option(
                "parquet.block.row.count.limit", _ROW_GROUP_SIZE
            )
            writer.mode("append").parquet(str(table_path))
        return table, max(len(table_path.names()) // len(time_ranges), 1)

    if time_ranges:
        files_per_batch = run_concurrently(
            job.spark, [partial(write_batches, *t) for t in tables.items()]
        )
        job.run(input_dir, max_files=dict(files_per_batch))
    return job.result()

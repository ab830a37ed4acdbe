"""Spark session setup, shared working directories and helpers for running actions."""

from __future__ import annotations

import io
import logging
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteyield.storage import StoragePath

log = logging.getLogger(__name__)

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so timestamp filters can't skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default codegen cache can keep for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column nearly doubles a job's JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MIN_CLUSTER_PARTITIONS = 2_048
MAX_CONCURRENT_ACTIONS = 8
LIBRARY_ARCHIVE = "siteyield.zip"

_ship_library_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs. If ``master`` is omitted, ``spark-submit`` sets it.

    Unless configured, the shuffle partition count is set high on a cluster: adaptive query
    execution coalesces small partitions but never splits those of an aggregation.
    """
    conf = SparkConf().setAll(list((SESSION_SETTINGS | (settings or {})).items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.appName("siteyield").config(conf=conf).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = (
            num_cores
            if _is_local_master(spark)
            else max(4 * num_cores, MIN_CLUSTER_PARTITIONS)
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return spark


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not _is_local_master(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="siteyield-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            f.endswith(LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_path = (
            StoragePath(spark, new_work_dir(spark, "library")) / LIBRARY_ARCHIVE
        )
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(str(archive_path))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid running a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize(action: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that caches the result of ``action`` for all callers."""
    cached_action, lock = cache(action), Lock()

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper


def attempt(description: str, action: Callable[[], T]) -> T | None:
    """Run an optional job step. On failure, log the error and return None."""
    try:
        return action()
    except Exception as error:
        log.error("%s failed: %s", description, error)
        return None

"""CSV report reader and writers.

A report is a directory of part files, each with a header row. Sorted reports preserve their order
across part files by file name, and small reports have a single part. Values round-trip: strings
are quoted per RFC 4180 and never trimmed, null is an empty field, and an empty string is ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from siteyield.functions.numbers import COST_DIGITS, REVENUE_DIGITS
from siteyield.session import run_concurrently, create_small_df
from siteyield.storage import StoragePath

SIDE_TABLES_SUFFIX = ".tables"

# Columns that are renamed in the CSV header.
_HEADER_ALIASES = {"report_date": "date"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def _create_csv_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.withColumnsRenamed(_HEADER_ALIASES).write.format("csv")
    return writer.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_csv(
    df: DataFrame,
    out: StoragePath,
    name: str,
    side_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish ``df`` to ``out/name``. An empty DataFrame produces a header-only report.

    Side tables are written to ``out/name.tables``. The report is published last, so its presence
    means that the side tables are complete.
    """
    side_tables = side_tables or {}
    outputs = {"report": df} | {
        f"side/{side_name}": side_df for side_name, side_df in side_tables.items()
    }
    with out.staging() as staging:
        run_concurrently(
            out.spark,
            (
                partial(_create_csv_writer(output_df).save, f"{staging}/{path}")
                for path, output_df in outputs.items()
            ),
        )
        if side_tables:
            out.publish(staging / "side", name + SIDE_TABLES_SUFFIX)
        out.publish(staging / "report", name)


def write_csv_if_not_empty(
    df: DataFrame,
    out: StoragePath,
    name: str,
    side_tables: Mapping[str, DataFrame] | None = None,
) -> bool:
    """Publish a report unless it is empty, and return whether it was written."""
    if df.isEmpty():
        return False
    write_csv(df, out, name, side_tables)
    return True


def write_csv_per_report(
    df: DataFrame, out: StoragePath, required_reports: Iterable[str] = ()
) -> None:
    """Publish one report per distinct ``report_name`` in a single partitioned write.

    ``df`` should have ``report_name`` as its leading sort key, so that each report preserves the
    remaining sort order and large reports are split across tasks. Any of the ``required_reports``
    that has no rows is written as a header-only file.
    """
    columns = [name for name in df.columns if name != "report_name"]
    header = ",".join(_HEADER_ALIASES.get(name, name) for name in columns)
    with out.staging() as staging:
        _create_csv_writer(df).partitionBy("report_name").save(str(staging))
        report_paths = staging.partitions("report_name")
        for name in required_reports:
            if name not in report_paths:
                report_paths[name] = staging / name
                (report_paths[name] / "part-00000.csv").write_text(header + "\n")
        for name, staged_path in report_paths.items():
            out.publish(staged_path, name)


def format_money_columns(alerts_df: DataFrame) -> DataFrame:
    """Format rounded cost and revenue in fixed-point notation, as Spark would write ``1.2E-4``."""
    formats = {"cost": f"%.{COST_DIGITS}f", "revenue": f"%.{REVENUE_DIGITS}f"}
    return alerts_df.withColumns(
        {name: F.format_string(fmt, name) for name, fmt in formats.items()}
    )


def write_alert_csv(alerts_df: DataFrame, out: StoragePath, name: str) -> None:
    """Publish an alert report. A header-only report means that no alerts were triggered."""
    write_csv(format_money_columns(alerts_df), out, name)


def read_csv(
    spark: SparkSession, report_paths: Sequence[StoragePath], schema: str
) -> DataFrame:
    """Read reports into a single DataFrame and add a ``report_name`` column.

    The read fails on a header mismatch or a malformed row.
    """
    if not report_paths:
        return create_small_df(spark, [], f"{schema}, report_name string")
    declared_schema = StructType.fromDDL(schema)
    csv_fields = [
        StructField(_HEADER_ALIASES.get(f.name, f.name), f.dataType)
        for f in declared_schema
    ]
    # Spark reads an empty field as nullValue, and also reads "" as null when nullValue is empty.
    # Use a sentinel that appears in no file to distinguish nulls from empty strings.
    reader = spark.read.schema(StructType(csv_fields)).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
    report_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    df = reader.csv([str(path) for path in report_paths]).select("*", report_name)
    return df.toDF(*declared_schema.names, "report_name")


def extract_report_day_key() -> Column:
    """Extract the ``YYYYMMDD`` suffix from a daily report's ``report_name``."""
    return F.substring_index("report_name", "_", -1)

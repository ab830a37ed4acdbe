"""Write, expire and read the archive of daily request reports."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import date_key
from siteyield.jobs.request_reports import ALL_SITES_REPORT
from siteyield.operators.volume import (
    DETAIL_KEY,
    DETAIL_SCHEMA,
    order_requests,
    request_detail,
)
from siteyield.settings import Period, yesterday
from siteyield.sinks import csv_reports
from siteyield.sources.schemas import REQUESTS
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

RETENTION_DAYS = 30
EXPIRED_DIR = "_expired"


def _list_daily_reports(archive_dir: StoragePath) -> list[str]:
    return [
        name
        for name in archive_dir.names()
        if re.fullmatch(rf"{ALL_SITES_REPORT}_\d{{8}}", name)
    ]


def archive_reports(detail_df: DataFrame, archive_dir: StoragePath) -> None:
    """Write one report per day in the request detail."""
    report_name = F.concat(
        F.lit(f"{ALL_SITES_REPORT}_"), date_key(F.col("report_date"), compact=True)
    )
    named_df = detail_df.withColumn("report_name", report_name)
    csv_reports.write_csv_per_report(
        order_requests(named_df, within=["report_name"]), archive_dir
    )


def expire_reports(
    archive_dir: StoragePath, today: date, retention_days: int = RETENTION_DAYS
) -> None:
    """Move daily reports older than the retention period to the ``_expired`` subdirectory."""
    cutoff_name = (
        f"{ALL_SITES_REPORT}_{Period.of(today - timedelta(days=retention_days)).key}"
    )
    for name in _list_daily_reports(archive_dir):
        if name < cutoff_name:
            archive_dir.set_aside(name + csv_reports.SIDE_TABLES_SUFFIX, EXPIRED_DIR)
            archive_dir.set_aside(name, EXPIRED_DIR)


def read_archive(archive_dir: StoragePath) -> DataFrame:
    """Read all daily reports, tagging each row with its report's ``day_key``."""
    report_paths = [archive_dir / name for name in _list_daily_reports(archive_dir)]
    return csv_reports.read_csv(archive_dir.spark, report_paths, DETAIL_SCHEMA).select(
        csv_reports.extract_report_day_key().alias("day_key"),
        *DETAIL_KEY,
        "total_requests",
    )


def run_report_archive(
    warehouse: Warehouse,
    output_path: str,
    period: Period | None = None,
    today: date | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive reports for a period (default: all days), expire old ones and return the rest.

    After the initial load, days outside the retention period are not read again.
    """
    archive_dir = StoragePath(warehouse.spark, output_path)
    today = today or yesterday() + timedelta(days=1)
    requests_df = warehouse.read(REQUESTS, period)
    if _list_daily_reports(archive_dir) or (archive_dir / EXPIRED_DIR).exists():
        requests_df = requests_df.filter(
            F.col("report_date") >= today - timedelta(days=retention_days)
        )
    archive_reports(request_detail(requests_df), archive_dir)
    expire_reports(archive_dir, today, retention_days)
    return read_archive(archive_dir)

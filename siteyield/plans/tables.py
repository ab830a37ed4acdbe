"""Query plans for warehouse profiling, ingestion and feed data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siteyield.jobs.loading import run_ingest
from siteyield.operators import profiling, quality
from siteyield.operators.filters import on_report_date
from siteyield.operators.joins import union_all
from siteyield.plans.defaults import REPORT_DAY
from siteyield.session import new_work_dir
from siteyield.sources.schemas import COSTS, FEEDS, REQUESTS, REVENUE, SCHEMAS
from siteyield.sources.warehouse import ParquetWarehouse

EXPECTED_TABLES = (REVENUE, COSTS, "ad_budgets")
KEYWORDS = ("request", "_ID$", "cost|revenue")


def _get_warehouse(spark: SparkSession, data_dir: str) -> ParquetWarehouse:
    return ParquetWarehouse(spark, data_dir, only=SCHEMAS)


def table_row_counts(
    spark: SparkSession, data_dir: str, expected: Sequence[str] = EXPECTED_TABLES
) -> DataFrame:
    """Count the rows in each table and report any expected tables that are missing."""
    return profiling.count_table_rows(_get_warehouse(spark, data_dir), expected)


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every table."""
    return profiling.build_column_inventory(_get_warehouse(spark, data_dir))


def search_columns(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Find tables with column names matching any pattern in ``keywords``."""
    matches_df = profiling.search_columns(column_inventory(spark, data_dir), keywords)
    return profiling.group_matches_by_table(matches_df)


def table_preview(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Preview three revenue rows for ``day`` and five rows of each other feed as truncated text."""
    warehouse = _get_warehouse(spark, data_dir)
    revenue_preview_df = profiling.preview_table(
        REVENUE, on_report_date(warehouse.scan_table(REVENUE), day), 3
    )
    other_previews = (
        profiling.preview_table(name, warehouse.scan_table(name))
        for name in (COSTS, REQUESTS)
    )
    return union_all([revenue_preview_df, *other_previews])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and value ranges for every feed column."""
    warehouse = _get_warehouse(spark, data_dir)
    return union_all(
        profiling.profile_columns(name, warehouse.scan_table(name)) for name in FEEDS
    )


def warehouse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds into date-partitioned tables and a quarantine, and return a load summary."""
    return run_ingest(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "warehouse")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a feed has no rows for a site."""
    return quality.find_feed_gaps(ParquetWarehouse(spark, data_dir).feeds())


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows in each feed and the resulting overcount."""
    return quality.audit_duplicate_rows(ParquetWarehouse(spark, data_dir).feeds())


def incomplete_last_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose latest revenue snapshot is missing ad units present in earlier snapshots."""
    return quality.find_incomplete_last_snapshots(
        ParquetWarehouse(spark, data_dir).revenue()
    )

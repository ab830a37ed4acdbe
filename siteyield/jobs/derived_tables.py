"""Tables derived from the feeds and persisted for downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siteyield.operators.domains import build_site_domain_history
from siteyield.operators.estimates import (
    SKETCH_SCHEMA,
    estimate_active_counts,
    build_daily_sketches,
)
from siteyield.operators.volume import request_detail
from siteyield.settings import Period
from siteyield.sinks.parquet import write_table
from siteyield.sources.schemas import REQUESTS, REVENUE
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

DOMAIN_HISTORY = "site_domain_history.parquet"
DAILY_SKETCHES = "daily_sketches.parquet"


def run_domain_history(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Rebuild the effective-dated history of each site's primary domain and return the table."""
    history_df = build_site_domain_history(request_detail(warehouse.read(REQUESTS)))
    return write_table(
        history_df, StoragePath(warehouse.spark, output_path), DOMAIN_HISTORY
    )


def run_active_counts(
    warehouse: Warehouse, output_path: str, period: Period | None = None
) -> DataFrame:
    """Write sketches for a period (default: all days) and estimate counts from the full table.

    The table holds one small row per day, so adding a day reads only that day of the feed.
    """
    output_dir = StoragePath(warehouse.spark, output_path)
    sketches_df = build_daily_sketches(warehouse.read(REVENUE, period))
    if period and (output_dir / DAILY_SKETCHES).exists():
        existing_df = warehouse.spark.read.schema(SKETCH_SCHEMA).parquet(
            str(output_dir / DAILY_SKETCHES)
        )
        is_outside_period = ~existing_df["report_date"].between(
            period.start, period.end
        )
        sketches_df = sketches_df.unionByName(
            existing_df.filter(is_outside_period)
        ).hint("rebalance")
    return estimate_active_counts(write_table(sketches_df, output_dir, DAILY_SKETCHES))

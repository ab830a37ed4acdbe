"""Query plans for cost, revenue and profit at snapshot and daily grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.functions.dates import date_key, format_local_time
from siteyield.functions.numbers import finite
from siteyield.jobs.derived_tables import run_active_counts
from siteyield.jobs.upserts import run_cost_upsert
from siteyield.operators import intraday, labels, profit, snapshots
from siteyield.operators.filters import in_date_range
from siteyield.operators.joins import union_all
from siteyield.operators.visitors import get_daily_visitors
from siteyield.operators.volume import request_detail
from siteyield.plans.defaults import HISTORY, LAST_30_DAYS
from siteyield.session import new_work_dir
from siteyield.settings import COST_DIVISOR, REVENUE_DIVISOR, Period
from siteyield.sources.feeds import SITE_DAY_KEY
from siteyield.sources.schemas import (
    COSTS,
    MEASURES,
    REQUESTS,
    REVENUE,
    VISITOR_RESPONSES,
)
from siteyield.sources.warehouse import ParquetWarehouse


def conform_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform cost rows to the report schema, with snapshot second, local time and local date."""
    costs_df = ParquetWarehouse(spark, data_dir).costs()
    return costs_df.select(
        "site_id",
        "campaign_id",
        "snapshot_second",
        format_local_time("snapshot_ts").alias("local_time"),
        "report_date",
        date_key(F.col("report_date"), compact=True).alias("day_key"),
        finite(F.col(MEASURES[COSTS])).alias("cost"),
    )


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rows from the latest snapshot per site and day."""
    return snapshots.get_latest_snapshot(
        ParquetWarehouse(spark, data_dir).revenue()
    ).select(
        *SITE_DAY_KEY,
        "snapshot_ts",
        "domain",
        "ad_unit_id",
        finite(F.col(MEASURES[REVENUE])).alias("revenue_micros"),
        "impressions",
    )


def latest_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local times of the latest cost and revenue snapshots per site and day."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return snapshots.get_latest_timestamps(warehouse.costs(), warehouse.revenue())


def latest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and domain from the latest snapshot per site and day."""
    return snapshots.get_latest_revenue(ParquetWarehouse(spark, data_dir).revenue())


def latest_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost from the latest snapshot per site and day, keeping only positive totals."""
    return snapshots.get_latest_cost(ParquetWarehouse(spark, data_dir).costs())


def recent_domain(
    spark: SparkSession, data_dir: str, period: Period = HISTORY, lookback_days: int = 7
) -> DataFrame:
    """Return each site's most recently seen domain as of each day in ``period``."""
    revenue_df = ParquetWarehouse(spark, data_dir).revenue(
        period.with_lookback(lookback_days)
    )
    return in_date_range(
        labels.get_recent_domain(revenue_df, lookback_days), period.start, period.end
    )


def all_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing all snapshots overcounts cost and revenue per site and day."""
    warehouse = ParquetWarehouse(spark, data_dir)
    feeds = {
        "cost": (warehouse.costs(), COST_DIVISOR),
        "revenue": (warehouse.revenue(), REVENUE_DIVISOR),
    }
    return union_all(
        snapshots.compare_snapshot_totals(df, divisor).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, (df, divisor) in feeds.items()
    )


def intraday_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental spend between consecutive cost snapshots."""
    return intraday.compute_intraday_spend(ParquetWarehouse(spark, data_dir).costs())


def cost_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cost snapshot to the site's latest revenue as of that time."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return intraday.join_cost_revenue_as_of(warehouse.costs(), warehouse.revenue())


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue restatements made after the report date closed."""
    return intraday.find_revenue_restatements(
        ParquetWarehouse(spark, data_dir).revenue()
    )


def cost_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly batches into the current cost table and return the result."""
    return run_cost_upsert(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "costs")
    )


def site_profit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit and loss per site."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return profit.compute_daily_site_profit(warehouse.costs(), warehouse.revenue())


def profit_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost, revenue and alerts by day, week, month and overall."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return profit.build_profit_rollup(warehouse.costs(), warehouse.revenue())


def site_unit_economics(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Compute cost and revenue per visitor for each site over ``period``."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return profit.site_unit_economics(
        warehouse.costs(period),
        warehouse.revenue(period),
        request_detail(warehouse.read(REQUESTS, period)),
        get_daily_visitors(warehouse.read(VISITOR_RESPONSES, period)),
    )


def ad_unit_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate and eCPM (revenue per thousand impressions) for each ad unit."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return profit.compute_ad_unit_yield(warehouse.revenue(), warehouse.read(REQUESTS))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites, domains and ad units with revenue from stored daily sketches."""
    return run_active_counts(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "sketches")
    )

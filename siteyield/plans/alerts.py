"""Queries for the low-revenue alert, its jobs, and analysis of past alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.jobs import alerts as jobs
from siteyield.jobs.site_review import run_site_review
from siteyield.operators import alert_review, diagnostics
from siteyield.operators.filters import in_date_range
from siteyield.plans.defaults import DESTINATION, HISTORY, REPORT_DAY
from siteyield.session import new_work_dir
from siteyield.settings import Period
from siteyield.sources.schemas import REQUESTS
from siteyield.sources.warehouse import ParquetWarehouse


def low_revenue_alert(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Save and notify about sites that had spend but almost no revenue on ``day``."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "alert")
    return jobs.run_low_revenue_alert(
        warehouse, output_dir, day, destination=DESTINATION
    )


def alert_diagnostics(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return a day's top spenders, lowest earners, and spenders without revenue rows."""
    return jobs.run_alert_diagnostics(ParquetWarehouse(spark, data_dir), day)


def alert_message_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's chat message, read back from the outbox."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "messages")
    return jobs.run_alert_outbox(warehouse, output_dir, DESTINATION).select(
        "report_date",
        "n_sites",
        "preview_site_ids",
        "message.content",
        F.col("message.embeds")[0]["color"].alias("color"),
        F.to_json("message").alias("message_json"),
    )


def requested_alert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for every scheduled and manual run, using each run's own settings."""
    return jobs.run_requested_alerts(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "runs")
    )


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for all days with a 7-day domain lookback and read back the reports."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "backfill")
    return jobs.run_alert_backfill(warehouse, output_dir)


def spend_without_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site and day with spend but no rows in the revenue feed."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return diagnostics.find_spend_without_revenue(
        warehouse.costs(), warehouse.revenue()
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten largest cost totals, summed over all snapshots."""
    return diagnostics.top_spenders(ParquetWarehouse(spark, data_dir).costs())


def lowest_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten smallest revenue totals over all snapshots, up to the threshold."""
    return diagnostics.get_lowest_earners(ParquetWarehouse(spark, data_dir).revenue())


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's streaks of consecutive alert days."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return alert_review.find_alert_streaks(warehouse.costs(), warehouse.revenue())


def alert_changes(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Return the sites that started or stopped alerting between consecutive days of ``period``."""
    warehouse = ParquetWarehouse(spark, data_dir)
    changes = alert_review.alert_changes(
        warehouse.costs(period), warehouse.revenue(period)
    )
    return in_date_range(changes, period.start + timedelta(days=1), period.end)


def alert_late_data_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify morning alerts as confirmed, withdrawn or missed given late-arriving data."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return alert_review.find_late_data_revisions(warehouse.costs(), warehouse.revenue())


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alerts that each candidate threshold would have raised."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return alert_review.sweep_alert_thresholds(warehouse.costs(), warehouse.revenue())


def alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its most likely cause, based on the site's ad requests."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return alert_review.classify_alert_causes(
        warehouse.costs(), warehouse.revenue(), warehouse.read(REQUESTS)
    )


def campaign_wasted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's spend on days when its site alerted."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return alert_review.compute_campaign_wasted_spend(
        warehouse.costs(), warehouse.revenue()
    )


def daily_site_review(
    spark: SparkSession, data_dir: str, day: date = HISTORY.end
) -> DataFrame:
    """Return a day's sites with an alert change or request drop, saved with supporting reports."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return run_site_review(warehouse, output_dir, day).rows

"""Query plans that replay the stored tables through the streaming jobs in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from siteyield.plans.defaults import CHECK_DAYS, DESTINATION, TODAY
from siteyield.session import new_work_dir
from siteyield.settings import DEFAULT_TIMEZONE, Period
from siteyield.sources.warehouse import ParquetWarehouse
from siteyield.streaming import calls, money, traffic
from siteyield.streaming.job import StreamJob
from siteyield.streaming.notices import AlertNotices
from siteyield.streaming.replay import replay


def _replay_job(
    job: Callable[[SparkSession, str], StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    work_dir = new_work_dir(spark, "stream")
    return replay(
        job(spark, f"{work_dir}/out"),
        ParquetWarehouse(spark, data_dir),
        f"{work_dir}/inbox",
    )


def stream_refresh_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts, updated incrementally as snapshots arrive."""
    return _replay_job(money.RefreshAlerts, spark, data_dir)


def stream_alert_notices(
    spark: SparkSession, data_dir: str, period: Period = CHECK_DAYS
) -> DataFrame:
    """Return the raised and withdrawn alert notices sent by each morning check in ``period``."""
    date_range = {"first_day": period.start, "last_day": period.end}
    return _replay_job(
        partial(AlertNotices, **date_range, destination=DESTINATION), spark, data_dir
    )


def stream_intraday_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day warnings for sites with spend but almost no revenue in the afternoon."""
    return _replay_job(money.IntradayWarnings, spark, data_dir)


def stream_latest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per site and day, updated incrementally as snapshots arrive."""
    return _replay_job(money.LatestRevenue, spark, data_dir)


def stream_cost_feed_silences(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Detect gaps of over a day in each site's cost snapshots, as of the start of ``today``."""
    midnight = datetime.combine(today, time(), ZoneInfo(DEFAULT_TIMEZONE))
    return _replay_job(partial(money.CostFeedSilences, as_of=midnight), spark, data_dir)


def stream_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request detail, with a count of late arrivals after the morning run."""
    return _replay_job(traffic.RequestTotals, spark, data_dir)


def stream_traffic_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily requests per visitor by domain, emitted once both join inputs have arrived."""
    return _replay_job(traffic.TrafficRatios, spark, data_dir)


def stream_visitor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated analytics responses, both stored and quarantined."""
    return _replay_job(calls.VisitorDecode, spark, data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure metrics for analytics API calls over one-hour sliding windows."""
    return _replay_job(calls.FetchHealth, spark, data_dir)

"""Plans for ad request volume by site, domain and day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from siteyield.jobs import request_reports
from siteyield.jobs.archive import run_report_archive
from siteyield.jobs.derived_tables import run_domain_history
from siteyield.operators import domains, estimates, trends, volume
from siteyield.operators.filters import in_date_range
from siteyield.plans.defaults import HISTORY, LAST_30_DAYS, REPORT_DAY, SELECTION, TODAY
from siteyield.session import new_work_dir
from siteyield.settings import Period
from siteyield.sources.schemas import REQUESTS
from siteyield.sources.warehouse import ParquetWarehouse


def _read_requests(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return ParquetWarehouse(spark, data_dir).read(REQUESTS, period)


def all_sites_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write a day's requests per site and domain, with summary statistics, and return the rows."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return request_reports.run_all_sites_report(
        warehouse, output_dir, Period.of(day)
    ).rows


def top_sites_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write and return a day's requests for sites in the top ten site-domain pairs, with stats."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return request_reports.run_top_sites_report(
        warehouse, output_dir, Period.of(day)
    ).rows


def selected_sites_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    selection: str = SELECTION,
) -> DataFrame:
    """Write and return a day's requests for sites at the selected ranks; also write the ranking."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return request_reports.run_selected_sites_report(
        warehouse, output_dir, selection, Period.of(day)
    ).rows


def request_report_archive(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the last 30 days of request reports, read back from the archive as one table."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "archive")
    return run_report_archive(warehouse, output_dir, today=today)


def request_detail(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Aggregate requests by site, day and domain."""
    return volume.request_detail(_read_requests(spark, data_dir, period))


def request_totals(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return total requests and the number of days with data per site and domain."""
    return volume.aggregate_request_totals(request_detail(spark, data_dir, period))


def ranked_sites(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Rank all site-domain pairs by total requests over a period."""
    return volume.rank_sites(request_totals(spark, data_dir, period))


def site_totals(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Aggregate each site's requests across all of its domains over a period."""
    return volume.site_totals(request_detail(spark, data_dir, period))


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by requests for each day."""
    return volume.get_top_sites(request_detail(spark, data_dir))


def top_site_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten site-domain pairs by requests for each day."""
    return volume.get_top_site_domains(request_detail(spark, data_dir))


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics for requests."""
    return volume.summarize_requests(request_detail(spark, data_dir))


def request_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the site-domain pairs in each request volume band per day."""
    return volume.count_request_bands(request_detail(spark, data_dir))


def request_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each day's requests are among the top sites."""
    return volume.compute_request_concentration(
        volume.aggregate_site_requests(_read_requests(spark, data_dir))
    )


def request_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily requests per site with the 7-day mean and week-over-week ratio."""
    return trends.compute_request_trends(
        volume.aggregate_site_requests(_read_requests(spark, data_dir))
    )


def request_drop_alerts(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Detect sharp drops in each site's daily requests, excluding the period's first week."""
    drops_df = trends.request_drop_alerts(
        volume.aggregate_site_requests(_read_requests(spark, data_dir, period))
    )
    return in_date_range(
        drops_df, period.start + timedelta(days=trends.DAYS_PER_WEEK), period.end
    )


def site_domain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each site's primary domain."""
    return run_domain_history(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "history")
    )


def site_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into connected components linked by shared domains."""
    return domains.group_sites_by_shared_domain(_read_requests(spark, data_dir))


def approx_request_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of requests per site and domain."""
    return estimates.estimate_request_quantiles(request_detail(spark, data_dir))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter domains that account for at least 0.1% of all requests."""
    return estimates.find_heavy_hitter_domains(_read_requests(spark, data_dir))

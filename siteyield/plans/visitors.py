"""Plans for site lists, visitor metrics and ad requests per visitor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.jobs import fetch, traffic_reports
from siteyield.jobs.daily_analysis import run_daily_analysis
from siteyield.jobs.listed_sites import ListedSites
from siteyield.jobs.upserts import run_visitors_upsert
from siteyield.operators import domains, site_lists, traffic, visitors, volume
from siteyield.plans.defaults import HISTORY, LAST_30_DAYS, REPORT_DAY, SELECTION
from siteyield.session import new_work_dir
from siteyield.settings import Period
from siteyield.sources.analytics_service import RecordedService, VisitorQuery
from siteyield.sources.schemas import REQUESTS, SITE_LISTS, VISITOR_RESPONSES
from siteyield.sources.warehouse import ParquetWarehouse
from siteyield.storage import StoragePath


def _read_visitor_responses(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return ParquetWarehouse(spark, data_dir).read(VISITOR_RESPONSES, period)


def _cast_totals_to_bigint(summary: DataFrame, *totals: str) -> DataFrame:
    """Cast the ``totals`` columns to bigint. Values that overflow 64 bits become null."""
    return summary.withColumns(
        {name: F.col(name).try_cast("bigint") for name in totals}
    )


def visitors_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write a day's visitors per listed domain, with summary statistics, and return the rows."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return traffic_reports.run_visitors_report(warehouse, output_dir, day).rows


def traffic_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write a day's requests and visitors per site and domain, with a summary; return the rows."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return traffic_reports.run_traffic_report(warehouse, output_dir, day).rows


def selected_traffic_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    selection: str = SELECTION,
) -> DataFrame:
    """Run the traffic report with visitor counts only for the selected site list positions."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return traffic_reports.run_selected_traffic_report(
        warehouse, output_dir, selection, day
    ).rows


def multi_day_traffic_report(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Write a period's daily requests and visitors as a single report and return the rows."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return traffic_reports.run_multi_day_traffic_report(
        warehouse, output_dir, period
    ).rows


def visitor_refetch_plan(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Write and return a refetch queue of date ranges where listed domains lack valid responses."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return traffic_reports.run_refetch_plan(warehouse, output_dir, period)


def full_daily_analysis(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write the daily request, visitor and traffic reports and return the run summary."""
    return run_daily_analysis(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "reports"), day
    )


def fetch_visitors(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Call the recorded service once per listed domain and return the stored responses."""
    output_dir = new_work_dir(spark, "answers")
    listed_sites = ListedSites(
        ParquetWarehouse(spark, data_dir), StoragePath(spark, output_dir), day
    )
    service = RecordedService(_read_visitor_responses(spark, data_dir))
    query = VisitorQuery(Period.of(day))
    responses_df = fetch.fetch_visitors(
        listed_sites.domains, service, query, output_dir
    )
    has_response = F.col("http_status").isNotNull().alias("answered")
    return responses_df.select(
        "domain", "start_date", "end_date", "http_status", "body", has_response
    )


def site_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains of valid site lists by position. Invalid responses go to a report."""
    warehouse = ParquetWarehouse(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    return traffic_reports.run_site_list(warehouse, output_dir)


def site_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when domains were added to or removed from an analytics account."""
    return site_lists.detect_site_list_changes(
        ParquetWarehouse(spark, data_dir).read(SITE_LISTS)
    )


def domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the domains in the warehouse with those in the site lists."""
    warehouse = ParquetWarehouse(spark, data_dir)
    listed_domains_df = site_lists.get_listed_domains(warehouse.read(SITE_LISTS))
    return domains.compute_domain_coverage(warehouse.read(REQUESTS), listed_domains_df)


def visitor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the period responses into a typed time series."""
    return visitors.explode_visitor_series(_read_visitor_responses(spark, data_dir))


def visitors_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors per requested domain and period. Failed calls count as 0 and are flagged."""
    return visitors.get_period_visitors(_read_visitor_responses(spark, data_dir))


def visitors_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors per requested domain and day. Failed calls count as 0 and are flagged."""
    return visitors.get_day_call_counts(_read_visitor_responses(spark, data_dir))


def visitor_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views per visitor and bounce rate for each domain."""
    return visitors.compute_visitor_engagement(_read_visitor_responses(spark, data_dir))


def visitors_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into the daily visitors table in batches and return the table."""
    return run_visitors_upsert(
        ParquetWarehouse(spark, data_dir), new_work_dir(spark, "visitors")
    )


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics for visitors."""
    return _cast_totals_to_bigint(
        visitors.summarize_visitors(visitors_on_day(spark, data_dir)), "total_visitors"
    )


def visitor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains in each visitor band per day."""
    return visitors.count_visitor_bands(visitors_on_day(spark, data_dir))


def top_visitor_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten domains by visitors for each day."""
    return visitors.get_top_visitor_domains(visitors_on_day(spark, data_dir))


def requests_with_visitors(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Join requests per site, day and domain with the domain's visitors and add both ratios."""
    return traffic.join_requests_with_visitors(
        volume.request_detail(ParquetWarehouse(spark, data_dir).read(REQUESTS, period)),
        visitors.get_daily_visitors(_read_visitor_responses(spark, data_dir, period)),
    )


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals after joining requests with visitors."""
    summary_df = traffic.summarize_traffic(requests_with_visitors(spark, data_dir))
    return _cast_totals_to_bigint(summary_df, "total_visitors", "visitors_once")


def period_traffic_report(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Compute requests per visitor for each site and domain over a period."""
    return traffic.aggregate_period_traffic(
        requests_with_visitors(spark, data_dir, period)
    )


def traffic_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a domain's requests per visitor deviate sharply from its median."""
    return traffic.find_traffic_ratio_outliers(
        volume.aggregate_domain_requests(
            ParquetWarehouse(spark, data_dir).read(REQUESTS)
        ),
        visitors.get_daily_visitors(_read_visitor_responses(spark, data_dir)),
    )

"""Reports that depend on analytics service data: visitors, and requests vs. visitors."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.jobs.listed_sites import ListedSites
from siteyield.jobs.report import Report
from siteyield.operators import refetch, site_lists, traffic, visitors, volume
from siteyield.operators.ranking import Selection, select_sites
from siteyield.session import materialize
from siteyield.settings import PERIOD_DAYS, Period, yesterday
from siteyield.sinks.csv_reports import write_csv, write_csv_if_not_empty
from siteyield.sources.schemas import REQUESTS, SITE_LISTS, VISITOR_RESPONSES
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

log = logging.getLogger(__name__)

VISITORS_REPORT = "visitors"
TRAFFIC_REPORT = "requests_vs_visitors"
SELECTED_TRAFFIC_REPORT = "requests_vs_visitors_selected"
MULTI_DAY_TRAFFIC_REPORT = "requests_vs_visitors_by_day"
REFETCH_QUEUE = "refetch_queue"
REJECTED_SITE_LISTS = "rejected_site_lists"

VISITORS_REPORT_SCHEMA = "domain string, report_date date, visitors bigint"


def run_site_list(warehouse: Warehouse, out: str) -> DataFrame:
    """Decode all site lists and write a report of the rejected responses."""
    lists_df = materialize(
        site_lists.decode_site_lists(warehouse.read(SITE_LISTS)).distinct()
    )
    rejected_df = site_lists.rejected_site_lists(lists_df)
    write_csv(rejected_df, StoragePath(warehouse.spark, out), REJECTED_SITE_LISTS)
    log.info("rejected site lists are reported in %s/%s", out, REJECTED_SITE_LISTS)
    return site_lists.explode_site_lists(lists_df)


def run_visitors_report(
    warehouse: Warehouse, out: str, day: date | None = None
) -> Report:
    """Write visitor counts for every listed domain on a day (default: yesterday)."""
    day = day or yesterday()
    output_dir = StoragePath(warehouse.spark, out)
    responses_df = warehouse.read(VISITOR_RESPONSES, Period.of(day))
    return publish_visitors(
        responses_df, ListedSites(warehouse, output_dir, day), output_dir, day
    )


def publish_visitors(
    responses_df: DataFrame, listed_sites: ListedSites, out: StoragePath, day: date
) -> Report:
    """Write a day's visitors report, unless there are no listed domains."""
    name = f"{VISITORS_REPORT}_{Period.of(day).key}"
    visitors_df = materialize(
        visitors.visitors_report(responses_df, listed_sites.domains, day)
    )
    side_tables = {
        "summary": visitors.summarize_visitors(visitors_df),
        "top_domains": visitors.get_top_visitor_domains(visitors_df),
        "bands": visitors.count_visitor_bands(visitors_df),
        "failed_calls": visitors_df.filter(~F.col("fetch_ok")).select("domain"),
    }
    written = write_csv_if_not_empty(
        visitors_df.drop("fetch_ok"), out, name, side_tables
    )
    if written:
        listed_sites.remember()
    return Report(name, visitors_df, written)


def run_traffic_report(
    warehouse: Warehouse, out: str, days: date | Period | None = None
) -> Report:
    """Write daily requests, visitors and their ratios for every site and domain.

    ``days`` is a period or a single day (default: yesterday). Visitor counts are included for the
    domains listed at the end of the period.
    """
    return _run_traffic(warehouse, out, days, None)


def run_selected_traffic_report(
    warehouse: Warehouse, out: str, selection: str, days: date | Period | None = None
) -> Report:
    """Write the traffic report with visitors only for selected positions in each account's list.

    ``selection`` is ``all`` or positions such as ``1,3,5``. Other domains still report requests.
    """
    return _run_traffic(
        warehouse, out, days, Selection.parse(selection, allow_top=False)
    )


def _run_traffic(
    warehouse: Warehouse,
    out: str,
    days: date | Period | None,
    selection: Selection | None,
) -> Report:
    period = days if isinstance(days, Period) else Period.of(days)
    output_dir = StoragePath(warehouse.spark, out)
    detail_df = volume.request_detail(warehouse.read(REQUESTS, period))
    responses_df = warehouse.read(VISITOR_RESPONSES, period)
    listed_sites = ListedSites(warehouse, output_dir, period.end)
    return publish_traffic(
        detail_df, responses_df, listed_sites, output_dir, period, selection
    )


def publish_traffic(
    detail_df: DataFrame,
    responses_df: DataFrame,
    listed_sites: ListedSites,
    out: StoragePath,
    period: Period,
    selection: Selection | None = None,
) -> Report:
    """Write a period's traffic report, unless there are no requests or no listed domains."""
    name = f"{SELECTED_TRAFFIC_REPORT if selection else TRAFFIC_REPORT}_{period.key}"
    domains_df, side_tables = listed_sites.domains, {}
    max_position = domains_df.agg(F.max("place")).first()[0]
    if selection and max_position:
        side_tables["site_list"] = domains_df.orderBy("account_id", "place")
        domains_df = select_sites(domains_df, selection.within(max_position))
    visitors_df = visitors.fill_listed_domain_days(
        visitors.get_daily_visitors(responses_df), domains_df, period
    )
    traffic_df = materialize(
        traffic.join_requests_with_visitors(detail_df, visitors_df)
    )
    side_tables |= {
        "summary": traffic.summarize_traffic(traffic_df),
        "top_sites": volume.get_top_sites(traffic_df),
    }
    sorted_df = volume.order_requests(traffic_df, by="site")
    written = bool(max_position) and write_csv_if_not_empty(
        sorted_df, out, name, side_tables
    )
    if written:
        listed_sites.remember()
    return Report(name, sorted_df, written)


def run_multi_day_traffic_report(
    warehouse: Warehouse, out: str, days: Period | int = PERIOD_DAYS
) -> Report:
    """Write a single report of daily requests vs. visitors, with statistics for the period.

    ``days`` is a period or a number of days ending yesterday. Unlike the traffic report, this also
    extracts daily visitor counts from multi-day responses. Visitor counts are included for the
    domains listed at period end. Nothing is written if there are no requests or no listed domains.
    """
    period = _resolve_period(days)
    output_dir = StoragePath(warehouse.spark, out)
    name = f"{MULTI_DAY_TRAFFIC_REPORT}_{period.key}"
    listed_sites = ListedSites(warehouse, output_dir, period.end)
    daily_visitors_df = visitors.get_visitors_by_item_date(
        warehouse.read(VISITOR_RESPONSES), period
    )
    visitors_df = visitors.fill_listed_domain_days(
        daily_visitors_df, listed_sites.domains, period
    )
    detail_df = volume.request_detail(warehouse.read(REQUESTS, period))
    traffic_df = materialize(
        traffic.join_requests_with_visitors(detail_df, visitors_df)
    )
    side_tables = {
        "summary": traffic.summarize_traffic(traffic_df, per_day=False),
        "top_sites": volume.get_top_sites(traffic_df, within=()),
    }
    sorted_df = volume.order_requests(traffic_df, by="site")
    written = not listed_sites.domains.isEmpty() and write_csv_if_not_empty(
        sorted_df, output_dir, name, side_tables
    )
    if written:
        listed_sites.remember()
    return Report(name, sorted_df, written)


def run_refetch_plan(
    warehouse: Warehouse, out: str, days: Period | int = PERIOD_DAYS
) -> DataFrame:
    """Queue the date-range API calls needed to backfill visitor counts, without making them.

    ``days`` is a period or a number of days ending yesterday. The queue overwrites the previous
    one, and is header-only if there is nothing to backfill.
    """
    period = _resolve_period(days)
    domain_days_df = site_lists.get_listed_domain_days(
        warehouse.read(SITE_LISTS), period
    )
    plan_df = materialize(
        refetch.build_refetch_plan(
            domain_days_df, warehouse.read(VISITOR_RESPONSES), period
        )
    )
    queue_df = plan_df.select("domain", "first_day", "last_day").orderBy(
        "domain", "first_day"
    )
    write_csv(queue_df, StoragePath(warehouse.spark, out), REFETCH_QUEUE)
    return plan_df


def _resolve_period(days: Period | int) -> Period:
    if isinstance(days, Period):
        return days
    if days < 1:
        raise ValueError("the lookback must cover at least one day")
    return Period.of().with_lookback(days)

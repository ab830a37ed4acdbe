"""Daily review of sites with an alert change or a request drop, including their unit economics."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import safe_ratio
from siteyield.jobs.daily_analysis import NO_DATA, RUN_SUMMARY, WRITTEN
from siteyield.jobs.report import Report
from siteyield.operators import alert_review, profit, traffic, trends, visitors, volume
from siteyield.operators.filters import in_date_range, on_report_date
from siteyield.operators.snapshots import last_snapshots
from siteyield.session import materialize, run_concurrently, create_small_df
from siteyield.settings import DEFAULT_RULE, PERIOD_DAYS, AlertRule, Period, yesterday
from siteyield.sinks.csv_reports import write_csv
from siteyield.sources.feeds import SITE_DAY_KEY
from siteyield.sources.schemas import REQUESTS, VISITOR_RESPONSES
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

SITE_REVIEW = "site_review"
REVIEW_LIST = "sites_to_review"

_REVIEW_LIST_SCHEMA = (
    "report_date date, site_id bigint, change_kind string, share_left double, "
    "period_cost double, period_revenue double, cost_per_visitor double, "
    "revenue_per_visitor double, requests_per_visitor double"
)


def run_site_review(
    warehouse: Warehouse,
    output_path: str,
    when: datetime | date | None = None,
    lookback_days: int = PERIOD_DAYS,
    rule: AlertRule = DEFAULT_RULE,
) -> Report:
    """Write a day's four review reports, the list of flagged sites and a run summary.

    ``when`` is either the date to review or a run's start time (default: now), in which case the
    previous local day is reviewed. Unit economics cover the ``lookback_days`` ending on that day.

    All six CSVs are published atomically as one directory, so they are always consistent. An empty
    report is written header-only and marked ``no_data`` in the summary. If no feed has rows for the
    day, every site would appear to have stopped, so nothing is written or flagged.
    """
    if lookback_days < 1:
        raise ValueError("the lookback must cover at least one day")
    day = (
        yesterday(rule.zone, when)
        if when is None or isinstance(when, datetime)
        else when
    )
    spark = warehouse.spark
    day_key = Period.of(day).key
    name = f"{SITE_REVIEW}_{day_key}"
    if all(
        feed_df.isEmpty()
        for feed_df in warehouse.feeds(Period.of(day), rule.zone).values()
    ):
        return Report(
            name, create_small_df(spark, [], _REVIEW_LIST_SCHEMA), written=False
        )

    reports = _build_review_reports(
        warehouse, Period.of(day).with_lookback(lookback_days), rule
    )
    reports[REVIEW_LIST] = materialize(_select_sites_to_review(**reports))
    output_dir = StoragePath(spark, output_path)
    with output_dir.staging() as staging_dir:

        def write_report(report_name: str, df: DataFrame) -> tuple[str, str, int]:
            sort_cols = [
                col_name for col_name in ("site_id", "domain") if col_name in df.columns
            ]
            write_csv(
                df.orderBy(sort_cols), staging_dir / name, f"{report_name}_{day_key}"
            )
            n_rows = df.count()
            return report_name, WRITTEN if n_rows else NO_DATA, n_rows

        summary_rows = run_concurrently(
            spark, (partial(write_report, *report) for report in reports.items())
        )
        summary_df = create_small_df(
            spark, summary_rows, "report_name string, status string, n_rows bigint"
        )
        write_csv(
            summary_df.coalesce(1), staging_dir / name, f"{RUN_SUMMARY}_{day_key}"
        )
        output_dir.publish(staging_dir / name, name)
    return Report(name, reports[REVIEW_LIST], written=True)


def _build_review_reports(
    warehouse: Warehouse, period: Period, rule: AlertRule
) -> dict[str, DataFrame]:
    """Build the four reports from one scan per table, so they agree even if rows arrive mid-run."""

    def get_lookback_period(n_days: int) -> Period:
        return Period.of(period.end).with_lookback(max(n_days + 1, len(period.days())))

    def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            warehouse.spark, (partial(materialize, df) for df in dfs)
        )

    costs_df, revenue_df, detail_df, visitors_df = materialize_all(
        last_snapshots(warehouse.costs(get_lookback_period(1), rule.zone)),
        last_snapshots(warehouse.revenue(get_lookback_period(1))),
        volume.request_detail(
            warehouse.read(REQUESTS, get_lookback_period(trends.DAYS_PER_WEEK))
        ),
        visitors.get_daily_visitors(warehouse.read(VISITOR_RESPONSES, period)),
    )
    site_totals_df = detail_df.groupBy(SITE_DAY_KEY).agg(
        F.sum("total_requests").alias("total_requests")
    )
    filter_to_day = partial(on_report_date, day=period.end)
    filter_to_period = partial(in_date_range, start=period.start, end=period.end)
    reports = {
        "alert_changes": filter_to_day(
            alert_review.alert_changes(costs_df, revenue_df, rule)
        ),
        "request_drop_alerts": filter_to_day(
            trends.request_drop_alerts(site_totals_df.dropna(subset="site_id"))
        ),
        "site_unit_economics": profit.site_unit_economics(
            filter_to_period(costs_df),
            filter_to_period(revenue_df),
            filter_to_period(detail_df),
            visitors_df,
            rule,
        ),
        "period_traffic_report": traffic.aggregate_period_traffic(
            traffic.join_requests_with_visitors(
                filter_to_period(detail_df), visitors_df
            )
        ),
    }
    return dict(zip(reports, materialize_all(*reports.values()), strict=True))


def _select_sites_to_review(
    alert_changes: DataFrame,
    request_drop_alerts: DataFrame,
    site_unit_economics: DataFrame,
    period_traffic_report: DataFrame,
) -> DataFrame:
    ratios_df = period_traffic_report.groupBy("site_id").agg(
        safe_ratio(F.sum("matched_requests"), F.sum("visitors")).alias(
            "requests_per_visitor"
        )
    )
    return (
        alert_changes.select(*SITE_DAY_KEY, "change_kind")
        .join(
            request_drop_alerts.select(*SITE_DAY_KEY, "share_left"),
            SITE_DAY_KEY,
            "full",
        )
        .join(site_unit_economics, "site_id", "left")
        .join(ratios_df, "site_id", "left")
        .select(
            "report_date",
            "site_id",
            "change_kind",
            "share_left",
            F.col("cost").alias("period_cost"),
            F.col("revenue").alias("period_revenue"),
            "cost_per_visitor",
            "revenue_per_visitor",
            "requests_per_visitor",
        )
    )

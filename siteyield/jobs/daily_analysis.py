"""Daily job that writes the request, visitor and traffic reports, plus a run summary."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.jobs import request_reports, traffic_reports
from siteyield.jobs.listed_sites import ListedSites
from siteyield.jobs.report import Report
from siteyield.operators.traffic import TRAFFIC_SCHEMA
from siteyield.operators.volume import DETAIL_SCHEMA
from siteyield.session import attempt, memoize, run_concurrently, create_small_df
from siteyield.settings import Period, yesterday
from siteyield.sinks.csv_reports import read_csv, write_csv
from siteyield.sources.schemas import VISITOR_RESPONSES
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

RUN_SUMMARY = "run_summary"

WRITTEN = "written"
NO_DATA = "no_data"
FAILED = "failed"

_SUMMARY_SCHEMA = (
    "report_name string, status string, "
    "n_rows bigint, n_domains bigint, total_requests bigint, total_visitors bigint"
)
_EMPTY_METRICS = (0, 0, 0, 0)


@dataclass(frozen=True)
class _ReportSpec:
    title: str
    report: str
    schema: str
    publish: Callable[[], Report]
    is_current: Callable[[DataFrame], bool] = lambda _: True


def run_daily_analysis(
    warehouse: Warehouse, out: str, day: date | None = None, resume: bool = True
) -> DataFrame:
    """Write a day's three reports concurrently, then write and return a summary of the output.

    Each report's ``status`` is ``written``, ``no_data`` or ``failed``. Failures are isolated, so
    the request report is still written during an analytics service outage. Existing reports are
    reused unless ``resume`` is false. The traffic report always uses the same request counts as
    the request report, even if late data has arrived since that report was written.
    """
    spark = warehouse.spark
    day = day or yesterday()
    period = Period.of(day)
    output_dir = StoragePath(spark, out)

    def can_reuse(report_name: str) -> bool:
        return resume and (output_dir / f"{report_name}_{period.key}").exists()

    def read_report(report_name: str, schema: str) -> DataFrame:
        return read_csv(
            spark, [output_dir / f"{report_name}_{period.key}"], schema
        ).drop("report_name")

    if can_reuse(request_reports.ALL_SITES_REPORT):
        get_detail = partial(
            read_report, request_reports.ALL_SITES_REPORT, DETAIL_SCHEMA
        )
    else:
        get_detail = memoize(partial(request_reports.stored_detail, warehouse, period))
    get_listed_sites = memoize(partial(ListedSites, warehouse, output_dir, day))
    get_responses = memoize(partial(warehouse.read, VISITOR_RESPONSES, period))
    specs = [
        _ReportSpec(
            "all_sites_report",
            request_reports.ALL_SITES_REPORT,
            DETAIL_SCHEMA,
            lambda: request_reports.publish_all_sites(get_detail(), output_dir, period),
        ),
        _ReportSpec(
            "visitors_report",
            traffic_reports.VISITORS_REPORT,
            traffic_reports.VISITORS_REPORT_SCHEMA,
            lambda: traffic_reports.publish_visitors(
                get_responses(), get_listed_sites(), output_dir, day
            ),
        ),
        _ReportSpec(
            "traffic_report",
            traffic_reports.TRAFFIC_REPORT,
            TRAFFIC_SCHEMA,
            lambda: traffic_reports.publish_traffic(
                get_detail(), get_responses(), get_listed_sites(), output_dir, period
            ),
            lambda df: _compute_report_metrics(df.drop("visitors"))
            == _compute_report_metrics(get_detail()),
        ),
    ]

    def run_report(spec: _ReportSpec) -> tuple:
        read_output = partial(read_report, spec.report, spec.schema)
        if (
            can_reuse(spec.report) and spec.is_current(read_output())
        ) or spec.publish().written:
            return (WRITTEN, *_compute_report_metrics(read_output()))
        return (NO_DATA, *_EMPTY_METRICS)

    def run_and_summarize(spec: _ReportSpec) -> tuple:
        result = attempt(spec.title, partial(run_report, spec))
        return (spec.title, *(result or (FAILED, *_EMPTY_METRICS)))

    summary_rows = run_concurrently(
        spark, (partial(run_and_summarize, spec) for spec in specs)
    )
    summary_df = create_small_df(spark, summary_rows, _SUMMARY_SCHEMA)
    write_csv(summary_df.coalesce(1), output_dir, f"{RUN_SUMMARY}_{period.key}")
    return summary_df


def _compute_report_metrics(report_df: DataFrame) -> tuple:
    sum_exprs = (
        coalesce_zero(F.sum(col_name)) if col_name in report_df.columns else F.lit(0)
        for col_name in ("total_requests", "visitors")
    )
    return tuple(
        report_df.agg(F.count("*"), F.count_distinct("domain"), *sum_exprs).first()
    )

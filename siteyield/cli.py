"""Command-line interface. Exits with 0 on success, 1 on failure or no data, 2 on usage errors."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from siteyield.jobs import (
    alerts,
    archive,
    daily_analysis,
    derived_tables,
    fetch,
    loading,
    request_reports,
    site_review,
    traffic_reports,
    upserts,
)
from siteyield.jobs.report import Report
from siteyield.operators import profiling
from siteyield.operators.ranking import DEFAULT_TOP_K, Selection, select_sites
from siteyield.operators.site_lists import get_current_lists, explode_site_lists
from siteyield.operators.visitors import DAY_CALL, PERIOD_CALL
from siteyield.plans.index import QUERIES, build_date_arguments
from siteyield.session import attempt, build_session
from siteyield.settings import (
    DEFAULT_RULE,
    PERIOD_DAYS,
    WEEK_LOOKBACK_RULE,
    AlertRule,
    Period,
    yesterday,
)
from siteyield.sinks.csv_reports import write_csv
from siteyield.sources.analytics_service import (
    CALLS_PER_SECOND,
    LiveService,
    VisitorQuery,
)
from siteyield.sources.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
    Warehouse,
)
from siteyield.storage import StoragePath
from siteyield.streaming import calls, money, traffic
from siteyield.streaming.notices import AlertNotices

log = logging.getLogger(__name__)

# Read secrets from environment variables to keep them out of process listings.
TOKEN_ENV_VAR = "SITEYIELD_ANALYTICS_TOKEN"
PASSWORD_ENV_VAR = "SITEYIELD_DATABASE_PASSWORD"

MAX_DISPLAY_ROWS = 100

# Each factory takes the Spark session, the job's output directory and the alert rule.
STREAMING_JOBS = {
    "alerts": money.RefreshAlerts,
    "intraday-warnings": money.IntradayWarnings,
    "latest-revenue": money.LatestRevenue,
    "cost-silences": lambda spark, output_dir, _: money.CostFeedSilences(
        spark, output_dir
    ),
    "request-totals": lambda spark, output_dir, rule: traffic.RequestTotals(
        spark, output_dir, rule.zone
    ),
    "traffic-ratios": lambda spark, output_dir, _: traffic.TrafficRatios(
        spark, output_dir
    ),
    "visitor-decode": lambda spark, output_dir, _: calls.VisitorDecode(
        spark, output_dir
    ),
    "fetch-health": lambda spark, output_dir, _: calls.FetchHealth(spark, output_dir),
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_OPTION = {"action": "store_true"}

OPTIONS = {
    "--out": {"required": True, "help": "folder for the results"},
    "--day": {**_DATE_OPTION, "help": "report day (default: yesterday)"},
    "--start": {**_DATE_OPTION, "help": "first day of the period"},
    "--end": {**_DATE_OPTION, "help": "last day of the period"},
    "--days": {"type": int, "default": PERIOD_DAYS, "help": "length of the period"},
    "--started-at": {
        "type": datetime.fromisoformat,
        "help": "start of the run (default: now)",
    },
    "--since": {
        **_DATE_OPTION,
        "help": "leave out the answers fetched before this day",
    },
    "--max-revenue": {
        "type": float,
        "help": "most that a site may earn and still alert",
    },
    "--lookback-days": {"type": int, "help": "days searched for a site's domain"},
    "--exclude-site-zero": {"action": argparse.BooleanOptionalAction},
    "--zone": {"help": "time zone of the report days"},
    "--cost-divisor": {"type": float, "help": "cost amounts per currency unit"},
    "--revenue-divisor": {"type": float, "help": "revenue amounts per currency unit"},
    "--destination": {"help": "chat room; without one, no message is written"},
    "--mentions": {"help": "whom the message calls"},
    "--diagnose": {
        **_FLAG_OPTION,
        "help": "also show the lists that explain the alert",
    },
    "--resume": {**_FLAG_OPTION, "help": "keep the days that already have a report"},
    "--rebuild": {**_FLAG_OPTION, "help": "replace the reports that are already there"},
    "--pairs": {
        "type": int,
        "default": DEFAULT_TOP_K,
        "help": "number of busiest pairs",
    },
    "--select": {
        "default": "all",
        "help": "'all' or places like '1,3,5'; in a ranking, 'top10'",
    },
    "--retention-days": {"type": int, "default": archive.RETENTION_DAYS},
    "--url": {"required": True, "help": "base URL of the analytics service"},
    "--account": {
        "type": int,
        "default": 1,
        "help": "id under which the site list is stored",
    },
    "--metrics": {"default": "visitors"},
    "--page": {"help": "ask about this page instead of the whole domain"},
    "--rate": {"type": float, "default": CALLS_PER_SECOND, "help": "calls per second"},
    "--retry-failed": {
        **_FLAG_OPTION,
        "help": "call again where no call has succeeded yet",
    },
    "--expect": {"nargs": "*", "default": [], "help": "tables that should exist"},
    "--rows": {"type": int, "default": profiling.PREVIEW_ROWS},
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--save-to": {"help": "folder in which to save the whole result as CSV"},
    "keyword": {"nargs": "?", "default": profiling.DEFAULT_KEYWORD},
    "table_name": {},
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

PERIOD_OPTIONS = ("--start", "--end")
SERVICE_OPTIONS = ("--url", "--account", "--rate")
RULE_OPTIONS = tuple("--" + field.name.replace("_", "-") for field in fields(AlertRule))

Command = Callable[[Warehouse, Namespace], DataFrame | Report]

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


def _rule(args: Namespace, defaults: AlertRule = DEFAULT_RULE) -> AlertRule:
    overrides = {field.name: getattr(args, field.name) for field in fields(AlertRule)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _period_from_args(args: Namespace) -> Period | None:
    return Period.of(args.start, args.end) if args.start or args.end else None


@_register_command(
    "alert",
    "--out",
    "--day",
    *RULE_OPTIONS,
    "--destination",
    "--mentions",
    "--diagnose",
)
def _cmd_alert(tables: Warehouse, args: Namespace) -> DataFrame:
    """Find sites with ad spend but little or no revenue on a given day."""
    rule = _rule(args)
    if args.diagnose:
        attempt(
            "diagnostics",
            lambda: _show(alerts.run_alert_diagnostics(tables, args.day, rule)),
        )
    return alerts.run_low_revenue_alert(
        tables, args.out, args.day, rule, args.destination, args.mentions
    )


@_register_command("alert-runs", "--out", *RULE_OPTIONS)
def _cmd_alert_runs(tables: Warehouse, args: Namespace) -> DataFrame:
    """Process the scheduled and manual runs in the alert runs table."""
    return alerts.run_requested_alerts(tables, args.out, _rule(args))


@_register_command(
    "alert-backfill", "--out", *PERIOD_OPTIONS, *RULE_OPTIONS, "--resume"
)
def _cmd_alert_backfill(tables: Warehouse, args: Namespace) -> DataFrame:
    """Backfill the alert reports for a period (default: all days)."""
    rule = _rule(args, WEEK_LOOKBACK_RULE)
    return alerts.run_alert_backfill(
        tables, args.out, _period_from_args(args), rule, args.resume
    )


@_register_command(
    "alert-messages",
    "--out",
    *PERIOD_OPTIONS,
    *RULE_OPTIONS,
    "--destination",
    "--mentions",
)
def _cmd_alert_messages(tables: Warehouse, args: Namespace) -> DataFrame:
    """Refresh the alert outbox for a period (default: all days)."""
    outbox_df = alerts.run_alert_outbox(
        tables,
        args.out,
        args.destination,
        args.mentions,
        _period_from_args(args),
        _rule(args),
    )
    return outbox_df.select("report_date", "destination", "n_sites")


@_register_command("all-sites", "--out", *PERIOD_OPTIONS)
def _cmd_all_sites(tables: Warehouse, args: Namespace) -> Report:
    """Report ad requests for all sites (default: yesterday)."""
    return request_reports.run_all_sites_report(
        tables, args.out, _period_from_args(args)
    )


@_register_command("top-sites", "--out", *PERIOD_OPTIONS, "--pairs")
def _cmd_top_sites(tables: Warehouse, args: Namespace) -> Report:
    """Report ad requests for the top sites by request volume (default: yesterday)."""
    return request_reports.run_top_sites_report(
        tables, args.out, _period_from_args(args), args.pairs
    )


@_register_command("selected-sites", "--out", *PERIOD_OPTIONS, "--select")
def _cmd_selected_sites(tables: Warehouse, args: Namespace) -> Report:
    """Report ad requests for the sites at the selected ranks."""
    return request_reports.run_selected_sites_report(
        tables, args.out, args.select, _period_from_args(args)
    )


@_register_command("visitors", "--out", "--day")
def _cmd_visitors(tables: Warehouse, args: Namespace) -> Report:
    """Report a day's visitors for every listed domain."""
    return traffic_reports.run_visitors_report(tables, args.out, args.day)


@_register_command("traffic", "--out", "--day", *PERIOD_OPTIONS)
def _cmd_traffic(tables: Warehouse, args: Namespace) -> Report:
    """Compare ad requests with visitor counts for a day or period."""
    return traffic_reports.run_traffic_report(
        tables, args.out, _period_from_args(args) or args.day
    )


@_register_command("selected-traffic", "--out", "--day", *PERIOD_OPTIONS, "--select")
def _cmd_selected_traffic(tables: Warehouse, args: Namespace) -> Report:
    """Compare ad requests with the selected domains' visitor counts for a day or period."""
    period_or_day = _period_from_args(args) or args.day
    return traffic_reports.run_selected_traffic_report(
        tables, args.out, args.select, period_or_day
    )


@_register_command("traffic-by-day", "--out", *PERIOD_OPTIONS, "--days")
def _cmd_traffic_by_day(tables: Warehouse, args: Namespace) -> Report:
    """Compare a period's ad requests with its visitor time series (default: up to yesterday)."""
    period_or_days = _period_from_args(args) or args.days
    return traffic_reports.run_multi_day_traffic_report(
        tables, args.out, period_or_days
    )


@_register_command("refetch-plan", "--out", *PERIOD_OPTIONS, "--days")
def _cmd_refetch_plan(tables: Warehouse, args: Namespace) -> DataFrame:
    """Queue the API calls needed to backfill a period's missing visitor counts."""
    return traffic_reports.run_refetch_plan(
        tables, args.out, _period_from_args(args) or args.days
    )


@_register_command("review", "--out", "--day", "--started-at", "--days", *RULE_OPTIONS)
def _cmd_review(tables: Warehouse, args: Namespace) -> Report:
    """Report profitability for sites with an alert change or a sharp request drop on a day."""
    day_or_start_time = args.day or args.started_at
    return site_review.run_site_review(
        tables, args.out, day_or_start_time, args.days, _rule(args)
    )


@_register_command("daily", "--out", "--day", "--rebuild")
def _cmd_daily(tables: Warehouse, args: Namespace) -> DataFrame:
    """Write a day's request, visitor and traffic reports. Only the request report must succeed."""
    summary_df = daily_analysis.run_daily_analysis(
        tables, args.out, args.day, not args.rebuild
    )
    statuses = {row.report_name: row.status for row in summary_df.collect()}
    if statuses["all_sites_report"] != daily_analysis.WRITTEN:
        raise RuntimeError(f"the request report was not written: {statuses}")
    return summary_df


@_register_command("archive", "--out", *PERIOD_OPTIONS, "--retention-days")
def _cmd_archive(tables: Warehouse, args: Namespace) -> DataFrame:
    """Archive the daily request reports for a period (default: all days) and expire old ones."""
    return archive.run_report_archive(
        tables, args.out, _period_from_args(args), retention_days=args.retention_days
    )


@_register_command("extract", "--out", *PERIOD_OPTIONS)
def _cmd_extract(tables: Warehouse, args: Namespace) -> DataFrame:
    """Extract the raw feeds for a period (default: yesterday) to files."""
    return loading.run_extract(tables, args.out, Period.of(args.start, args.end))


@_register_command("ingest", "--out", *PERIOD_OPTIONS)
def _cmd_ingest(tables: Warehouse, args: Namespace) -> DataFrame:
    """Load the feeds (default: all rows) into date-partitioned tables, quarantining bad rows."""
    return loading.run_ingest(tables, args.out, _period_from_args(args))


@_register_command("merge-costs", "--out")
def _cmd_merge_costs(tables: Warehouse, args: Namespace) -> DataFrame:
    """Upsert new cost feed rows into the current costs table."""
    return upserts.run_cost_upsert(tables, args.out)


@_register_command("merge-visitors", "--out", "--since")
def _cmd_merge_visitors(tables: Warehouse, args: Namespace) -> DataFrame:
    """Upsert analytics API responses into the daily visitors table."""
    return upserts.run_visitors_upsert(tables, args.out, args.since)


@_register_command("domain-history", "--out")
def _cmd_domain_history(tables: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the effective-dated history of each site's primary domain."""
    return derived_tables.run_domain_history(tables, args.out)


@_register_command("active-counts", "--out", *PERIOD_OPTIONS)
def _cmd_active_counts(tables: Warehouse, args: Namespace) -> DataFrame:
    """Store daily sketches for a period (default: all days) and derive active counts from them."""
    return derived_tables.run_active_counts(tables, args.out, _period_from_args(args))


@_register_command(
    "fetch",
    *PERIOD_OPTIONS,
    *SERVICE_OPTIONS,
    "--select",
    "--metrics",
    "--page",
    "--retry-failed",
)
def _cmd_fetch(tables: Warehouse, args: Namespace) -> DataFrame:
    """Query the analytics API for a period (default: yesterday) and land responses in --data."""
    service = LiveService(args.url, os.environ.get(TOKEN_ENV_VAR, ""), args.rate)
    period = Period.of(args.start, args.end)
    selection = Selection.parse(args.select, allow_top=False)
    site_lists_df = fetch.fetch_site_list(
        tables.spark, service, args.account, args.data
    )
    listed_sites_df = explode_site_lists(get_current_lists(site_lists_df, yesterday()))
    sites_df = select_sites(listed_sites_df, selection.within(listed_sites_df.count()))
    if sites_df.isEmpty():
        raise RuntimeError("the service lists no site; check the URL and the token")
    for call_type in (
        (DAY_CALL, PERIOD_CALL) if period.start == period.end else (PERIOD_CALL,)
    ):
        query = VisitorQuery(period, call_type, args.metrics, args.page)
        responses_df = fetch.fetch_visitors(
            sites_df, service, query, args.data, args.retry_failed
        )
    return responses_df.groupBy("http_status").count()


@_register_command("stream", "job", "--out", "--every", *RULE_OPTIONS)
def _cmd_stream(tables: Warehouse, args: Namespace) -> DataFrame:
    """Run a streaming job on the files added to --data since its last run."""
    job = STREAMING_JOBS[args.job](tables.spark, args.out, _rule(args))
    job.run(args.data, args.every, stored_names=dict(args.table))
    return job.result()


@_register_command(
    "alert-notices",
    "--out",
    "--every",
    *PERIOD_OPTIONS,
    *RULE_OPTIONS,
    "--destination",
    "--mentions",
)
def _cmd_alert_notices(tables: Warehouse, args: Namespace) -> DataFrame:
    """Ingest new snapshots from --data and emit notifications for the morning checks now due."""
    job = AlertNotices(
        tables.spark,
        args.out,
        _rule(args),
        args.start,
        args.end,
        args.destination,
        args.mentions,
    )
    job.run(args.data, args.every, stored_names=dict(args.table))
    return job.result()


@_register_command("tables", "--expect")
def _tables(tables: Warehouse, args: Namespace) -> DataFrame:
    """List the tables with their row counts."""
    return profiling.count_table_rows(tables, args.expect)


@_register_command("columns")
def _cmd_columns(tables: Warehouse, _: Namespace) -> DataFrame:
    """Describe every column of every table."""
    return profiling.build_column_inventory(tables)


@_register_command("search", "keyword")
def _cmd_search(tables: Warehouse, args: Namespace) -> DataFrame:
    """Find the columns whose names match a pattern."""
    matches_df = profiling.search_columns(
        profiling.build_column_inventory(tables), [args.keyword]
    )
    return profiling.group_matches_by_table(matches_df)


@_register_command("preview", "table_name", *PERIOD_OPTIONS, "--rows")
def _cmd_preview(tables: Warehouse, args: Namespace) -> DataFrame:
    """Preview a few rows of a table, or of a feed filtered to a period."""
    name = args.table_name
    period = _period_from_args(args)
    df = tables.read(name, period) if period else tables.scan_table(name)
    return profiling.preview_table(name, df, args.rows)


@_register_command("profile", "table_name")
def _cmd_profile(tables: Warehouse, args: Namespace) -> DataFrame:
    """Profile a table's columns: missing values, distinct values and ranges."""
    return profiling.profile_columns(
        args.table_name, tables.scan_table(args.table_name)
    )


@_register_command("query", "name", "--day", *PERIOD_OPTIONS, "--save-to")
def _cmd_query(tables: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined query on the tables in --data (default: up to yesterday)."""
    query = QUERIES[args.name]
    result_df = query(
        tables.spark,
        args.data,
        **build_date_arguments(query, args.day, _period_from_args(args)),
    )
    if args.save_to:
        write_csv(result_df, StoragePath(tables.spark, args.save_to), args.name)
    return result_df


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder with one <table>.parquet per table"
    )
    source_group.add_argument("--database", help="database in the Spark catalog")
    source_group.add_argument(
        "--jdbc", metavar="URL", help=f"live database; see ${PASSWORD_ENV_VAR}"
    )
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    source_parser.add_argument(
        "--jdbc-option", metavar="NAME=VALUE", **key_value_kwargs
    )
    source_parser.add_argument(
        "--table", metavar="NAME=STORED_NAME", **key_value_kwargs
    )

    parser = argparse.ArgumentParser(prog="siteyield", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[source_parser], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    stored_names = dict(args.table)
    if args.jdbc:
        jdbc_options = dict(args.jdbc_option)
        if PASSWORD_ENV_VAR in os.environ:
            jdbc_options["password"] = os.environ[PASSWORD_ENV_VAR]
        return DatabaseWarehouse(spark, args.jdbc, jdbc_options, stored_names)
    if args.database:
        return CatalogWarehouse(spark, args.database, stored_names)
    return ParquetWarehouse(spark, args.data, stored_names)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, show the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("siteyield").setLevel(logging.INFO)
    try:
        result = args.run(_create_warehouse(spark or build_session(), args), args)
        if isinstance(result, Report) and not result.written:
            return 1
        _show(result.rows if isinstance(result, Report) else result)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0

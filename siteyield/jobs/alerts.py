"""Alert jobs: the daily run, diagnostics, requested runs, backfills and notifications.

Read and aggregation errors are raised before anything is published, so a header-only report
always means that no site triggered an alert.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from siteyield.functions.dates import date_key
from siteyield.operators import diagnostics
from siteyield.operators.alerts import (
    ALERT_COLUMNS,
    low_revenue_alert,
    order_alerts,
    build_alerts_for_runs,
    round_alerts,
    resolve_run_settings,
)
from siteyield.operators.joins import union_all
from siteyield.operators.messages import build_alert_digest
from siteyield.operators.ranking import DEFAULT_TOP_K
from siteyield.session import attempt, materialize, run_concurrently
from siteyield.settings import (
    DEFAULT_RULE,
    WEEK_LOOKBACK_RULE,
    AlertRule,
    Period,
    yesterday,
)
from siteyield.sinks import csv_reports
from siteyield.sinks.outbox import read_outbox, withdraw_message, write_alert_outbox
from siteyield.sources.schemas import ALERT_RUNS
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

ALERT_REPORT = "low_revenue_sites"
OUTBOX_DIR = "outbox"
RUNS_DIR = "runs"

_REPORT_SCHEMA = "site_id bigint, domain string, cost double, revenue double"


def _report_name(day: date) -> str:
    return f"{ALERT_REPORT}_{Period.of(day).key}"


def _report_name_column() -> Column:
    return F.concat(
        F.lit(f"{ALERT_REPORT}_"), date_key(F.col("report_date"), compact=True)
    )


def _find_alerts(
    warehouse: Warehouse, period: Period | None, rule: AlertRule
) -> DataFrame:
    costs = warehouse.costs(period, rule.zone)
    revenue = warehouse.revenue(period and period.with_lookback(rule.lookback_days))
    return materialize(low_revenue_alert(costs, revenue, rule))


def _write_reports(
    alerts: DataFrame, out: StoragePath, report_names: Iterable[str]
) -> None:
    rounded_df = round_alerts(order_alerts(alerts, within=["report_name"]))
    report_df = rounded_df.select("report_name", "site_id", "domain", "cost", "revenue")
    csv_reports.write_csv_per_report(
        csv_reports.format_money_columns(report_df), out, report_names
    )


def _announce(
    alerts: DataFrame,
    outbox: StoragePath,
    days: Iterable[object],
    rule: AlertRule,
    destination: str,
    mentions: str | None,
) -> None:
    enriched_df = alerts.withColumns(
        {
            "destination": F.lit(destination),
            "mentions": F.lit(mentions).cast("string"),
            "max_revenue": F.lit(rule.max_revenue),
            "report_name": _report_name_column(),
        }
    )
    write_alert_outbox(build_alert_digest(enriched_df), outbox, days)


def run_low_revenue_alert(
    warehouse: Warehouse,
    out: str,
    day: date | None = None,
    rule: AlertRule = DEFAULT_RULE,
    destination: str | None = None,
    mentions: str | None = None,
) -> DataFrame:
    """Write a day's alert report (default: yesterday) and queue a message if a destination is set.

    A rerun overwrites the report and removes the previous message. A failure to write the message
    is logged and doesn't fail the job.
    """
    day = day or yesterday(rule.zone)
    output_dir = StoragePath(warehouse.spark, out)
    alerts = _find_alerts(warehouse, Period.of(day), rule)
    report_df = round_alerts(order_alerts(alerts)).drop("report_date")
    csv_reports.write_alert_csv(report_df, output_dir, _report_name(day))
    attempt(
        "withdrawing the earlier message",
        partial(withdraw_message, output_dir / OUTBOX_DIR, day),
    )
    if destination:
        write_message = partial(
            _announce,
            alerts,
            output_dir / OUTBOX_DIR,
            [day],
            rule,
            destination,
            mentions,
        )
        attempt("writing the alert message", write_message)
    return report_df


def run_alert_diagnostics(
    warehouse: Warehouse,
    day: date | None = None,
    rule: AlertRule = DEFAULT_RULE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return three top-k diagnostics for a day's alerts. Any that fail are logged and skipped."""
    period = Period.of(day or yesterday(rule.zone))
    read_costs = partial(warehouse.costs, period, rule.zone)
    read_revenue = partial(warehouse.revenue, period)
    builders = {
        "top_spenders": lambda: diagnostics.top_spenders(read_costs(), rule, k),
        "lowest_earners": lambda: diagnostics.get_lowest_earners(
            read_revenue(), rule, k
        ),
        "spend_without_revenue": lambda: diagnostics.get_top_spend_without_revenue(
            read_costs(), read_revenue(), rule, k
        ),
    }

    def run_diagnostic(name: str, build: Callable[[], DataFrame]) -> DataFrame | None:
        columns = [F.lit(name).alias("list_name"), "place", "site_id", "amount"]
        return attempt(f"the list {name}", lambda: materialize(build().select(columns)))

    results = run_concurrently(
        warehouse.spark, (partial(run_diagnostic, *entry) for entry in builders.items())
    )
    successful_results = [result for result in results if result is not None]
    if not successful_results:
        raise RuntimeError(
            f"none of the diagnostic lists for {period} could be computed"
        )
    return union_all(successful_results)


def run_alert_outbox(
    warehouse: Warehouse,
    out: str,
    destination: str | None,
    mentions: str | None = None,
    period: Period | None = None,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Refresh the alert messages for a period (default: all days) and return the outbox."""
    outbox = StoragePath(warehouse.spark, out) / OUTBOX_DIR
    if destination:
        days = period.days() if period else outbox.partitions("report_date")
        _announce(
            _find_alerts(warehouse, period, rule),
            outbox,
            days,
            rule,
            destination,
            mentions,
        )
    return read_outbox(outbox)


def run_alert_backfill(
    warehouse: Warehouse,
    out: str,
    period: Period | None = None,
    rule: AlertRule = WEEK_LOOKBACK_RULE,
    resume: bool = False,
    days_per_pass: int = 92,
) -> DataFrame:
    """Backfill daily alert reports for a period (default: all days with costs) and read them back.

    Days are processed and published in batches of ``days_per_pass``. With ``resume``, days that
    already have a report are skipped; otherwise they are overwritten. No messages are sent.
    """
    spark = warehouse.spark
    output_dir = StoragePath(spark, out)
    if period:
        days = period.days()
    else:
        cost_dates_df = warehouse.costs(zone=rule.zone).select("report_date").distinct()
        days = sorted(row.report_date for row in cost_dates_df.collect())
    existing_reports = set(output_dir.names()) if resume else set()
    for batch in batched(
        (day for day in days if _report_name(day) not in existing_reports),
        days_per_pass,
    ):
        alerts = _find_alerts(warehouse, Period(batch[0], batch[-1]), rule)
        report_df = alerts.withColumn("report_name", _report_name_column())
        _write_reports(
            report_df.filter(F.col("report_date").isin(*batch)),
            output_dir,
            map(_report_name, batch),
        )
    report_paths = [output_dir / _report_name(day) for day in days]
    saved_df = csv_reports.read_csv(spark, report_paths, _REPORT_SCHEMA)
    report_date = F.to_date(csv_reports.extract_report_day_key(), "yyyyMMdd")
    return saved_df.withColumn("report_date", report_date).select(ALERT_COLUMNS)


def run_requested_alerts(
    warehouse: Warehouse, out: str, defaults: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Process the runs that have no report yet and return the alerts for all runs.

    Each run's message, if any, is written before its report. The runs table grows by only a few
    rows per day regardless of feed size, so its keys are safe to collect to the driver.
    """
    spark = warehouse.spark
    runs_dir = StoragePath(spark, out) / RUNS_DIR
    settings_df = resolve_run_settings(warehouse.read(ALERT_RUNS), defaults).withColumn(
        "report_name", F.format_string("%s_run%d", _report_name_column(), "run_id")
    )
    runs = settings_df.select(
        "run_id", "report_name", "report_date", "lookback_start"
    ).collect()
    existing_reports = {run.report_name for run in runs}.intersection(runs_dir.names())
    saved_df = csv_reports.read_csv(
        spark, [runs_dir / name for name in existing_reports], _REPORT_SCHEMA
    )
    alert_dfs = [saved_df.join(settings_df, "report_name")]
    if pending_runs := [run for run in runs if run.report_name not in existing_reports]:
        alert_dfs.append(
            round_alerts(
                _process_runs(warehouse, runs_dir, settings_df, pending_runs, defaults)
            )
        )
    return union_all(
        alerts.select("run_id", *ALERT_COLUMNS, "notify") for alerts in alert_dfs
    )


def _process_runs(
    warehouse: Warehouse,
    out: StoragePath,
    settings_df: DataFrame,
    runs: list[Row],
    rule: AlertRule,
) -> DataFrame:
    run_ids = [run.run_id for run in runs]
    days = [run.report_date for run in runs]
    costs = warehouse.costs(Period(min(days), max(days)), rule.zone)
    revenue = warehouse.revenue(
        Period(min(days + [run.lookback_start for run in runs]), max(days))
    )
    pending_runs_df = settings_df.filter(F.col("run_id").isin(run_ids))
    alerts = materialize(build_alerts_for_runs(pending_runs_df, costs, revenue, rule))
    digests = build_alert_digest(alerts.filter("notify"), per=["run_id"])
    write_messages = partial(
        write_alert_outbox, digests, out / OUTBOX_DIR, run_ids, by="run_id"
    )
    attempt("writing the alert messages", write_messages)
    _write_reports(alerts, out, [run.report_name for run in runs])
    return alerts

"""Individual report steps run on full tables, for tracing a metric back to its source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.operators import (
    alerts,
    diagnostics,
    filters,
    labels,
    ranking,
    snapshots,
    summaries,
    visitors,
    volume,
)
from siteyield.plans.defaults import LAST_30_DAYS, REPORT_DAY
from siteyield.session import materialize, new_work_dir
from siteyield.settings import WEEK_LOOKBACK_RULE, Period
from siteyield.sinks import csv_reports
from siteyield.sources.feeds import SITE_DAY_KEY
from siteyield.sources.schemas import REQUESTS, VISITOR_RESPONSES
from siteyield.sources.warehouse import ParquetWarehouse
from siteyield.storage import StoragePath

_COST_ROW_COLUMNS = [*SITE_DAY_KEY, "snapshot_ts", "campaign_id", "amount"]

# Top-k results are merged in a single task, so larger selections use the full ranking instead.
_MAX_TOP_K = 10_000


def scan_table(spark: SparkSession, data_dir: str, table: str = REQUESTS) -> DataFrame:
    """Read a table as stored, without transformations."""
    return ParquetWarehouse(spark, data_dir).scan_table(table)


def on_report_date(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the revenue rows used for the alerts on ``day``, including restatements."""
    revenue_df = filters.on_report_date(
        ParquetWarehouse(spark, data_dir).revenue(), day
    )
    return revenue_df.select(
        *SITE_DAY_KEY, "snapshot_ts", "domain", "ad_unit_id", "amount"
    )


def on_local_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the cost rows used for the alerts on ``day``."""
    return filters.filter_by_local_day(
        ParquetWarehouse(spark, data_dir).costs(), day
    ).select(_COST_ROW_COLUMNS)


def in_date_range(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the request rows in ``period``, with no other filters applied."""
    requests_df = ParquetWarehouse(spark, data_dir).read(REQUESTS)
    return filters.in_date_range(requests_df, period.start, period.end)


def positive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request rows used in reports: those with a positive count and a report date."""
    return filters.filter_positive_requests(
        ParquetWarehouse(spark, data_dir).read(REQUESTS)
    )


def for_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request detail for sites present in the cost feed."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return filters.filter_by_sites(
        volume.request_detail(warehouse.read(REQUESTS)), warehouse.costs()
    )


def drop_site_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend, excluding unattributed spend (site 0)."""
    return filters.drop_unattributed_site(
        snapshots.get_latest_cost(ParquetWarehouse(spark, data_dir).costs())
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost rows from the latest snapshot per site and day."""
    return snapshots.get_latest_snapshot(
        ParquetWarehouse(spark, data_dir).costs()
    ).select(_COST_ROW_COLUMNS)


def sites_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct site-days with at least one revenue row."""
    return diagnostics.get_sites_with_revenue(
        ParquetWarehouse(spark, data_dir).revenue()
    )


def cost_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and revenue for each site-day with spend."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return alerts.get_spending_days(warehouse.costs(), warehouse.revenue())


def alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending days at or below the revenue threshold, unrounded and including site 0."""
    return alerts.filter_by_alert_threshold(cost_with_revenue(spark, data_dir))


def attach_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site-day with spend with its domain, using a one-week lookback."""
    spending_days_df = cost_with_revenue(spark, data_dir)
    revenue_df = ParquetWarehouse(spark, data_dir).revenue()
    return labels.attach_domain(
        spending_days_df, revenue_df, WEEK_LOOKBACK_RULE.lookback_days
    )


def order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts sorted by day, most severe first within each day."""
    warehouse = ParquetWarehouse(spark, data_dir)
    alerts_df = alerts.low_revenue_alert(warehouse.costs(), warehouse.revenue())
    return alerts.round_alerts(alerts.order_alerts(alerts_df, within=["report_date"]))


def first_rows(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the ``n`` most severe alerts across all dates."""
    warehouse = ParquetWarehouse(spark, data_dir)
    alerts_df = alerts.low_revenue_alert(warehouse.costs(), warehouse.revenue())
    return alerts.round_alerts(
        ranking.limit_rows(alerts_df, n, [*alerts.severity_order(), "report_date"])
    )


def top_site_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all request detail for sites in the top ten site-domain pairs by total requests."""
    requests_df = ParquetWarehouse(spark, data_dir).read(REQUESTS)
    return volume.get_top_site_detail(volume.request_detail(requests_df))


def select_sites(
    spark: SparkSession, data_dir: str, selection: str = "top10"
) -> DataFrame:
    """Return the rows of the all-time request ranking that match ``selection``."""
    detail_df = volume.request_detail(ParquetWarehouse(spark, data_dir).read(REQUESTS))
    totals_df = volume.aggregate_request_totals(detail_df)
    parsed_selection = ranking.Selection.parse(selection)
    if parsed_selection.places is None or max(parsed_selection.places) > _MAX_TOP_K:
        ranked_df = volume.rank_sites(totals_df)
    else:
        top_df = volume.get_top_site_domains(
            totals_df, max(1, *parsed_selection.places), within=()
        )
        ranked_df = materialize(
            top_df.withColumn("place", F.col("place").cast("bigint"))
        )
    row_count = ranked_df.count()
    return (
        ranking.select_sites(ranked_df, parsed_selection.within(row_count))
        if row_count
        else ranked_df
    )


def extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's request detail rows with the maximum and minimum request counts."""
    detail_df = volume.request_detail(ParquetWarehouse(spark, data_dir).read(REQUESTS))
    return detail_df.groupBy("site_id").agg(
        *summaries.min_max_aggregates("requests", "total_requests")
    )


def order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all request detail sorted by request count, descending."""
    requests_df = ParquetWarehouse(spark, data_dir).read(REQUESTS)
    return volume.order_requests(volume.request_detail(requests_df))


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all request detail to a single CSV report and read it back."""
    detail_df = volume.request_detail(ParquetWarehouse(spark, data_dir).read(REQUESTS))
    output_dir = StoragePath(spark, new_work_dir(spark, "export"))
    written = csv_reports.write_csv_if_not_empty(
        materialize(detail_df), output_dir, "requests"
    )
    report_paths = [output_dir / "requests"] if written else []
    return csv_reports.read_csv(spark, report_paths, volume.DETAIL_SCHEMA).drop(
        "report_name"
    )


def write_alert_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts for all dates to a single CSV report and read it back."""
    output_dir = StoragePath(spark, new_work_dir(spark, "export"))
    csv_reports.write_alert_csv(order_alerts(spark, data_dir), output_dir, "alerts")
    return csv_reports.read_csv(
        spark, [output_dir / "alerts"], alerts.ALERT_SCHEMA
    ).drop("report_name")


def decode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored response, valid or not, into parsed items with its validation status."""
    decoded_df = visitors.decode_responses(
        ParquetWarehouse(spark, data_dir).read(VISITOR_RESPONSES)
    )
    items_df = decoded_df.select("response_id", "verdict", F.inline_outer("items"))
    return items_df.select(
        "response_id", "verdict", F.col("date").alias("item_date"), "visitors"
    )

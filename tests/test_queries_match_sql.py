"""Compare every query that has a SQL equivalent with DuckDB on sample, messy and empty datasets."""

import pytest

from siteyield.plans import (
    alerts,
    alerts_sql,
    money,
    money_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    visitors,
    visitors_sql,
    volume,
    volume_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    alerts.low_revenue_alert: alerts_sql.LOW_REVENUE_ALERT,
    alerts.alert_diagnostics: alerts_sql.ALERT_DIAGNOSTICS,
    alerts.requested_alert_runs: alerts_sql.REQUESTED_ALERT_RUNS,
    alerts.alert_backfill: alerts_sql.ALERT_BACKFILL,
    alerts.spend_without_revenue: alerts_sql.SPEND_WITHOUT_REVENUE,
    alerts.top_spenders: alerts_sql.TOP_SPENDERS,
    alerts.lowest_earners: alerts_sql.LOWEST_EARNERS,
    alerts.alert_streaks: alerts_sql.ALERT_STREAKS,
    alerts.alert_changes: alerts_sql.ALERT_CHANGES,
    alerts.alert_late_data_revisions: alerts_sql.ALERT_LATE_DATA_REVISIONS,
    alerts.alert_threshold_sweep: alerts_sql.ALERT_THRESHOLD_SWEEP,
    alerts.alert_causes: alerts_sql.ALERT_CAUSES,
    alerts.campaign_wasted_spend: alerts_sql.CAMPAIGN_WASTED_SPEND,
    alerts.daily_site_review: alerts_sql.DAILY_SITE_REVIEW,
    money.conform_cost_rows: money_sql.CONFORM_COST_ROWS,
    money.latest_snapshot_rows: money_sql.LATEST_SNAPSHOT_ROWS,
    money.latest_timestamps: money_sql.LATEST_TIMESTAMPS,
    money.latest_revenue: money_sql.LATEST_REVENUE,
    money.latest_cost: money_sql.LATEST_COST,
    money.recent_domain: money_sql.RECENT_DOMAIN,
    money.all_snapshot_totals: money_sql.ALL_SNAPSHOT_TOTALS,
    money.intraday_spend: money_sql.INTRADAY_SPEND,
    money.cost_revenue_as_of: money_sql.COST_REVENUE_AS_OF,
    money.revenue_restatements: money_sql.REVENUE_RESTATEMENTS,
    money.cost_snapshot_upsert: money_sql.COST_SNAPSHOT_UPSERT,
    money.site_profit_daily: money_sql.SITE_PROFIT_DAILY,
    money.profit_dashboard_rollup: money_sql.PROFIT_DASHBOARD_ROLLUP,
    money.site_unit_economics: money_sql.SITE_UNIT_ECONOMICS,
    money.ad_unit_yield: money_sql.AD_UNIT_YIELD,
    volume.all_sites_report: volume_sql.ALL_SITES_REPORT,
    volume.top_sites_report: volume_sql.TOP_SITES_REPORT,
    volume.selected_sites_report: volume_sql.SELECTED_SITES_REPORT,
    volume.request_report_archive: volume_sql.REQUEST_REPORT_ARCHIVE,
    volume.request_detail: volume_sql.REQUEST_DETAIL,
    volume.request_totals: volume_sql.REQUEST_TOTALS,
    volume.ranked_sites: volume_sql.RANKED_SITES,
    volume.site_totals: volume_sql.SITE_TOTALS,
    volume.top_sites: volume_sql.TOP_SITES,
    volume.top_site_domains: volume_sql.TOP_SITE_DOMAINS,
    volume.request_summary: volume_sql.REQUEST_SUMMARY,
    volume.request_bands: volume_sql.REQUEST_BANDS,
    volume.request_concentration: volume_sql.REQUEST_CONCENTRATION,
    volume.request_trends: volume_sql.REQUEST_TRENDS,
    volume.request_drop_alerts: volume_sql.REQUEST_DROP_ALERTS,
    volume.site_domain_history: volume_sql.SITE_DOMAIN_HISTORY,
    volume.site_domain_groups: volume_sql.SITE_DOMAIN_GROUPS,
    volume.approx_heavy_domains: volume_sql.HEAVY_DOMAINS,
    visitors.visitors_report: visitors_sql.VISITORS_REPORT,
    visitors.traffic_report: visitors_sql.TRAFFIC_REPORT,
    visitors.selected_traffic_report: visitors_sql.SELECTED_TRAFFIC_REPORT,
    visitors.multi_day_traffic_report: visitors_sql.MULTI_DAY_TRAFFIC_REPORT,
    visitors.full_daily_analysis: visitors_sql.FULL_DAILY_ANALYSIS,
    visitors.fetch_visitors: visitors_sql.FETCH_VISITORS,
    visitors.visitor_refetch_plan: visitors_sql.VISITOR_REFETCH_PLAN,
    visitors.site_list: visitors_sql.SITE_LIST,
    visitors.site_list_changes: visitors_sql.SITE_LIST_CHANGES,
    visitors.domain_coverage: visitors_sql.DOMAIN_COVERAGE,
    visitors.visitor_series: visitors_sql.VISITOR_SERIES,
    visitors.visitors_in_period: visitors_sql.VISITORS_IN_PERIOD,
    visitors.visitors_on_day: visitors_sql.VISITORS_ON_DAY,
    visitors.visitor_engagement: visitors_sql.VISITOR_ENGAGEMENT,
    visitors.visitors_daily_upsert: visitors_sql.VISITORS_DAILY_UPSERT,
    visitors.visitor_summary: visitors_sql.VISITOR_SUMMARY,
    visitors.visitor_bands: visitors_sql.VISITOR_BANDS,
    visitors.top_visitor_domains: visitors_sql.TOP_VISITOR_DOMAINS,
    visitors.requests_with_visitors: visitors_sql.REQUESTS_WITH_VISITORS,
    visitors.traffic_summary: visitors_sql.TRAFFIC_SUMMARY,
    visitors.period_traffic_report: visitors_sql.PERIOD_TRAFFIC_REPORT,
    visitors.traffic_ratio_outliers: visitors_sql.TRAFFIC_RATIO_OUTLIERS,
    tables.table_row_counts: tables_sql.TABLE_ROW_COUNTS,
    tables.column_inventory: tables_sql.COLUMN_INVENTORY,
    tables.search_columns: tables_sql.SEARCH_COLUMNS,
    tables.column_profile: tables_sql.COLUMN_PROFILE,
    tables.warehouse_ingest: tables_sql.WAREHOUSE_INGEST,
    tables.feed_gaps: tables_sql.FEED_GAPS,
    tables.repeated_row_audit: tables_sql.REPEATED_ROW_AUDIT,
    tables.incomplete_last_snapshots: tables_sql.INCOMPLETE_LAST_SNAPSHOTS,
    streams.stream_refresh_alerts: streams_sql.ALL_ALERTS,
    streams.stream_alert_notices: streams_sql.ALERT_NOTICES,
    streams.stream_intraday_warnings: streams_sql.INTRADAY_WARNINGS,
    streams.stream_latest_revenue: streams_sql.CURRENT_REVENUE,
    streams.stream_cost_feed_silences: streams_sql.COST_FEED_SILENCES,
    streams.stream_request_totals: streams_sql.LATE_REQUEST_TOTALS,
    streams.stream_traffic_ratios: streams_sql.TRAFFIC_RATIOS,
    streams.stream_visitor_decode: streams_sql.RESPONSE_VERDICTS,
    streams.stream_fetch_health: streams_sql.FETCH_HEALTH,
    steps.scan_table: steps_sql.REQUEST_ROWS,
    steps.on_report_date: steps_sql.REVENUE_ROWS_OF_DAY,
    steps.on_local_day: steps_sql.COST_ROWS_OF_DAY,
    steps.in_date_range: steps_sql.REQUEST_ROWS_OF_PERIOD,
    steps.positive_requests: steps_sql.POSITIVE_REQUESTS,
    steps.for_sites: steps_sql.REQUESTS_OF_BUYING_SITES,
    steps.drop_site_zero: steps_sql.ATTRIBUTED_COST,
    steps.latest_snapshot: steps_sql.LATEST_COST_ROWS,
    steps.sites_with_revenue: steps_sql.SITES_WITH_REVENUE,
    steps.cost_with_revenue: steps_sql.COST_WITH_REVENUE,
    steps.alert_threshold: steps_sql.DAYS_WITHIN_THRESHOLD,
    steps.attach_domain: steps_sql.LABELLED_SPENDING_DAYS,
    steps.order_alerts: steps_sql.ORDERED_ALERTS,
    steps.first_rows: steps_sql.WORST_ALERTS,
    steps.top_site_detail: steps_sql.TOP_SITE_DETAIL,
    steps.select_sites: steps_sql.TOP_OF_RANKING,
    steps.extremes: steps_sql.SITE_EXTREMES,
    steps.order_requests: steps_sql.ORDERED_REQUESTS,
    steps.write_report_csv: steps_sql.ORDERED_REQUESTS,
    steps.write_alert_csv: steps_sql.ORDERED_ALERTS,
    steps.decode_series: steps_sql.DECODED_ITEMS,
}


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folders, side_by_side, query, data):
    def check(query, data):
        assert_matches_sql(
            query(spark, folders[data]), SQL_BY_QUERY[query], folders[data]
        )

    side_by_side(check)

"""Profit and yield metrics for sites, visitors and ad units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import enclosing_periods
from siteyield.functions.numbers import (
    coalesce_zero,
    positive_ratio,
    round_money,
    safe_ratio,
    sum_if,
    to_currency,
)
from siteyield.operators.alerts import is_alert
from siteyield.operators.filters import filter_positive_requests
from siteyield.operators.joins import lookup_join, union_all
from siteyield.operators.snapshots import (
    compute_daily_cost,
    compute_daily_revenue,
    get_latest_snapshot,
    build_site_days,
)
from siteyield.operators.visitors import DOMAIN_DAY_KEY
from siteyield.session import materialize
from siteyield.settings import DEFAULT_RULE, REVENUE_DIVISOR, AlertRule
from siteyield.sources.feeds import SITE_DAY_KEY
from siteyield.sources.schemas import MEASURES, REQUESTS


def compute_daily_site_profit(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute profit and return on spend for each site and day present in either feed."""
    return build_site_days(costs, revenue, rule).select(
        *SITE_DAY_KEY,
        F.col("cost_second").isNotNull().alias("has_cost_rows"),
        F.col("revenue_second").isNotNull().alias("has_revenue_rows"),
        "cost",
        "revenue",
        round_money(F.col("revenue") - F.col("cost")).alias("profit"),
        positive_ratio(F.col("revenue"), F.col("cost")).alias("return_on_spend"),
    )


def build_profit_rollup(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Roll up cost, revenue, alerting sites and alerted spend by day, week, month and overall."""
    periods = enclosing_periods(F.col("report_date"), ("day", "week", "month", "all"))
    amount_cols = ("cost", "revenue", "alert_cost")
    return (
        build_site_days(costs, revenue, rule)
        .select(F.inline(periods), "site_id", "cost", "revenue")
        .groupBy("grain", "period_start", "site_id")
        .agg(
            F.bool_or(is_alert(rule)).alias("alerted"),
            F.sum("cost").alias("cost"),
            F.sum("revenue").alias("revenue"),
            sum_if(is_alert(rule), F.col("cost")).alias("alert_cost"),
        )
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if("alerted").alias("n_alerting_sites"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )


def _allocate_visitors(request_detail: DataFrame, visitors: DataFrame) -> DataFrame:
    """Allocate each domain's daily visitors to its sites in proportion to their requests."""
    domain_totals = (
        request_detail.groupBy(DOMAIN_DAY_KEY)
        .agg(F.sum("total_requests").alias("shared_requests"))
        .join(visitors, DOMAIN_DAY_KEY)
    )
    request_share = F.col("total_requests") / F.col("shared_requests")
    return lookup_join(request_detail, domain_totals, DOMAIN_DAY_KEY).select(
        "site_id",
        "total_requests",
        (F.col("visitors") * request_share).alias("visitors"),
    )


def site_unit_economics(
    costs: DataFrame,
    revenue: DataFrame,
    request_detail: DataFrame,
    visitors: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute each site's cost and revenue per visitor, and revenue per thousand requests."""
    measure_dfs = [
        compute_daily_cost(costs, rule.cost_divisor).select("site_id", "cost"),
        compute_daily_revenue(revenue, rule.revenue_divisor).select(
            "site_id", "revenue"
        ),
        _allocate_visitors(
            materialize(request_detail.filter(F.col("site_id").isNotNull())), visitors
        ),
    ]
    measures = ("cost", "revenue", "total_requests", "visitors")
    return (
        union_all(measure_dfs)
        .groupBy("site_id")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures))
        .withColumns(
            {
                "cost_per_visitor": safe_ratio("cost", "visitors"),
                "revenue_per_visitor": safe_ratio("revenue", "visitors"),
                "revenue_per_1000_requests": safe_ratio(
                    F.col("revenue") * 1_000, "total_requests"
                ),
            }
        )
    )


def compute_ad_unit_yield(
    revenue: DataFrame, requests: DataFrame, divisor: float = REVENUE_DIVISOR
) -> DataFrame:
    """Compute each ad unit's fill rate and revenue per thousand impressions (``ecpm``)."""
    unit_key = ["site_id", "ad_unit_id"]
    unit_revenue = get_latest_snapshot(revenue).select(
        *unit_key, "amount", "impressions"
    )
    unit_requests = filter_positive_requests(requests).select(
        *unit_key, MEASURES[REQUESTS]
    )
    return (
        union_all([unit_revenue, unit_requests])
        .filter(F.col("site_id").isNotNull() & F.col("ad_unit_id").isNotNull())
        .groupBy(unit_key)
        .agg(
            to_currency(coalesce_zero(F.sum("amount")), divisor).alias("revenue"),
            coalesce_zero(F.sum("impressions")).alias("impressions"),
            coalesce_zero(F.sum(MEASURES[REQUESTS])).alias("total_requests"),
        )
        .withColumns(
            {
                "fill_rate": positive_ratio(
                    F.col("impressions"), F.col("total_requests")
                ),
                "ecpm": positive_ratio(F.col("revenue") * 1_000, F.col("impressions")),
            }
        )
    )

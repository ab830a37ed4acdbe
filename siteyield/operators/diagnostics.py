"""Diagnostic cross-checks for investigating alerts.

These intentionally sum all of a day's snapshots, so they are independent of any bug in the
latest-snapshot selection. Their amounts are therefore not true daily totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import net_sum, round_money, to_currency
from siteyield.operators.joins import union_all
from siteyield.operators.ranking import DEFAULT_TOP_K, get_top_k
from siteyield.operators.series import site_history_window
from siteyield.settings import DEFAULT_RULE, AlertRule
from siteyield.sources.feeds import SITE_DAY_KEY


def _sum_all_snapshots(df: DataFrame, divisor: float) -> DataFrame:
    total = to_currency(net_sum(F.col("amount")), divisor)
    return df.groupBy(SITE_DAY_KEY).agg(total.alias("amount"))


def _get_positive_cost_totals(costs: DataFrame, rule: AlertRule) -> DataFrame:
    return _sum_all_snapshots(costs, rule.cost_divisor).filter(F.col("amount") > 0)


def _rounded_amount() -> Column:
    return round_money(F.col("amount"))


def _get_daily_top_k(totals: DataFrame, sort_key: Column, k: int) -> DataFrame:
    return get_top_k(totals, [sort_key, "site_id"], k, within=["report_date"])


def get_sites_with_revenue(revenue: DataFrame) -> DataFrame:
    """Return the distinct site-days that have a revenue row, even if its amount is null."""
    return revenue.select(SITE_DAY_KEY).distinct()


def top_spenders(
    costs: DataFrame, rule: AlertRule = DEFAULT_RULE, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` largest cost totals per day."""
    return _get_daily_top_k(
        _get_positive_cost_totals(costs, rule), _rounded_amount().desc(), k
    )


def get_lowest_earners(
    revenue: DataFrame, rule: AlertRule = DEFAULT_RULE, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` smallest revenue totals per day that are at or below the threshold."""
    totals = _sum_all_snapshots(revenue, rule.revenue_divisor)
    return _get_daily_top_k(
        totals.filter(F.col("amount") <= rule.max_revenue), _rounded_amount(), k
    )


def get_top_spend_without_revenue(
    costs: DataFrame,
    revenue: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` largest cost totals per day among sites missing from the revenue feed."""
    unmatched = _get_positive_cost_totals(costs, rule).join(
        get_sites_with_revenue(revenue), SITE_DAY_KEY, "left_anti"
    )
    return _get_daily_top_k(unmatched, _rounded_amount().desc(), k)


def find_spend_without_revenue(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the site-days with spend but no revenue row, with the site's last revenue date."""
    timeline = union_all(
        [
            _get_positive_cost_totals(costs, rule).withColumnRenamed(
                "amount", "total_cost"
            ),
            get_sites_with_revenue(revenue).withColumn(
                "last_revenue_date", F.col("report_date")
            ),
        ]
    )
    return (
        timeline.withColumn(
            "last_revenue_date", F.max("last_revenue_date").over(site_history_window())
        )
        .filter(F.col("total_cost").isNotNull())
        .filter(~F.col("last_revenue_date").eqNullSafe(F.col("report_date")))
    )

"""Intraday analysis of cost and revenue snapshots.

Window functions here operate on snapshot totals, of which a site has at most one per second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.dates import to_local_date, local_instant, seconds_between
from siteyield.functions.numbers import coalesce_zero, round_money, to_currency
from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.joins import union_all
from siteyield.operators.snapshots import snapshot_totals
from siteyield.settings import DEFAULT_RULE, AlertRule
from siteyield.sources.feeds import SITE_DAY_KEY

# Before this local hour, it is too early in the day to expect any revenue.
WARNING_HOUR = 12


def _get_cumulative_totals(df: DataFrame, feed: str, divisor: float) -> DataFrame:
    return snapshot_totals(df).select(
        *SITE_DAY_KEY,
        F.col("snapshot_second").alias(f"{feed}_second"),
        to_currency(F.col("amount"), divisor).alias(f"{feed}_so_far"),
    )


def compute_intraday_spend(
    costs: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute ``spent``, each snapshot's cost delta since the previous one or the start of day."""
    snapshot_window = Window.partitionBy(SITE_DAY_KEY).orderBy("cost_second")
    cost_delta = F.col("cost_so_far") - F.lag("cost_so_far", default=0.0).over(
        snapshot_window
    )
    interval_start = F.coalesce(
        F.lag("cost_second").over(snapshot_window),
        local_instant("report_date", rule.zone),
    )
    return _get_cumulative_totals(costs, "cost", rule.cost_divisor).select(
        *SITE_DAY_KEY,
        F.col("cost_second").alias("snapshot_second"),
        "cost_so_far",
        round_money(cost_delta).alias("spent"),
        seconds_between(interval_start, "cost_second").alias("elapsed_seconds"),
    )


def join_cost_revenue_as_of(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Join each cost snapshot to the site-day's latest revenue snapshot at or before it.

    This as-of join unions the two feeds into one timeline and forward-fills the revenue, which
    avoids a pairwise join of snapshots.
    """
    timeline = union_all(
        [
            _get_cumulative_totals(costs, "cost", rule.cost_divisor),
            _get_cumulative_totals(revenue, "revenue", rule.revenue_divisor),
        ]
    )
    is_cost = F.col("cost_second").isNotNull()
    running_window = (
        Window.partitionBy(SITE_DAY_KEY)
        .orderBy(F.coalesce("cost_second", "revenue_second"), is_cost)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    revenue_snapshot = F.when(~is_cost, F.struct("revenue_second", "revenue_so_far"))
    return (
        timeline.withColumn(
            "reported", F.last(revenue_snapshot, ignorenulls=True).over(running_window)
        )
        .filter(is_cost)
        .select(
            *SITE_DAY_KEY,
            "cost_second",
            "cost_so_far",
            "reported.revenue_second",
            coalesce_zero("reported.revenue_so_far").alias("revenue_so_far"),
        )
    )


def detect_intraday_warnings(
    costs: DataFrame,
    revenue: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    from_hour: int = WARNING_HOUR,
) -> DataFrame:
    """Return each site-day's first snapshot from ``from_hour`` on with spend but low revenue."""
    snapshots = drop_unattributed_site(
        join_cost_revenue_as_of(costs, revenue, rule), rule.exclude_site_zero
    )
    return (
        snapshots.filter(
            F.col("cost_second") >= local_instant("report_date", rule.zone, from_hour)
        )
        .filter(
            (F.col("cost_so_far") > 0) & (F.col("revenue_so_far") <= rule.max_revenue)
        )
        .groupBy(SITE_DAY_KEY)
        .agg(
            F.min("cost_second").alias("warned_at"),
            F.min_by("cost_so_far", "cost_second").alias("cost_so_far"),
            F.min_by("revenue_so_far", "cost_second").alias("revenue_so_far"),
        )
    )


def find_revenue_restatements(
    revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the site-days with revenue snapshots taken after day close, and the net revision."""

    def get_latest_total(condition: Column) -> Column:
        amount = F.max_by("amount", F.when(condition, F.col("snapshot_second")))
        return to_currency(coalesce_zero(amount), rule.revenue_divisor)

    delay_days = F.datediff(to_local_date("snapshot_second", rule.zone), "report_date")
    is_restatement = F.col("days_later") > 0
    closing_revenue = get_latest_total(~is_restatement)
    final_revenue = get_latest_total(is_restatement)
    crossed_threshold = (closing_revenue <= rule.max_revenue) != (
        final_revenue <= rule.max_revenue
    )
    return (
        snapshot_totals(revenue)
        .withColumn("days_later", delay_days)
        .groupBy(SITE_DAY_KEY)
        .agg(
            F.count_if(is_restatement).alias("n_restatements"),
            closing_revenue.alias("closing_revenue"),
            final_revenue.alias("final_revenue"),
            F.max("days_later").alias("days_later"),
            round_money(final_revenue - closing_revenue).alias("revision"),
            crossed_threshold.alias("crossed_threshold"),
        )
        .filter(F.col("n_restatements") > 0)
    )

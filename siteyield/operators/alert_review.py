"""Historical analysis of alerts: duration, root cause and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.dates import daily_run_cutoff
from siteyield.functions.numbers import (
    net_sum,
    coalesce_zero,
    round_money,
    safe_ratio,
    sum_if,
    to_currency,
)
from siteyield.operators.alerts import get_alerting_days, is_alert, get_spending_days
from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.joins import lookup_join
from siteyield.operators.series import fill_missing_days, site_history_window
from siteyield.operators.snapshots import (
    join_cost_with_revenue,
    compute_daily_cost,
    compute_daily_revenue,
    last_snapshots,
    build_site_days,
)
from siteyield.operators.volume import aggregate_site_requests
from siteyield.session import materialize
from siteyield.settings import DEFAULT_RULE, AlertRule
from siteyield.sources.feeds import SITE_DAY_KEY

CANDIDATE_THRESHOLDS = (0.0, 0.5, 1.0, 2.0, 5.0, 10.0, 50.0)

# Below this many daily ad requests, a site is not expected to generate revenue.
LOW_TRAFFIC_REQUESTS = 1_000


def find_alert_streaks(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Group each site's consecutive alert days into incidents, with total cost and revenue."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    streak_id = F.date_sub("report_date", F.row_number().over(site_history_window()))
    return (
        get_alerting_days(costs, revenue, rule)
        .withColumn("streak", streak_id)
        .groupBy("site_id", "streak")
        .agg(
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("cost").alias("cost"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("streak")
    )


def alert_changes(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the days on which a site started or stopped alerting, and why it stopped.

    ``change_kind`` is ``new``, ``revenue_back`` or ``spend_stopped``. Days outside the input
    count as non-alerting, so changes on its first day and the day after its last are unreliable.
    """
    site_days = fill_missing_days(
        build_site_days(costs, revenue, rule).select(*SITE_DAY_KEY, "cost", "revenue"),
        reach=1,
    )
    change_kind = (
        F.when(is_alert(rule), "new")
        .when(F.col("cost") > 0, "revenue_back")
        .otherwise("spend_stopped")
    )
    return (
        site_days.fillna(0.0, ["cost", "revenue"])
        .withColumn(
            "alerted", F.lag(is_alert(rule), default=False).over(site_history_window())
        )
        .filter(is_alert(rule) != F.col("alerted"))
        .select(
            "report_date",
            "site_id",
            change_kind.alias("change_kind"),
            "cost",
            "revenue",
        )
    )


def _compute_initial_and_final_totals(
    df: DataFrame, feed: str, divisor: float, zone: str
) -> DataFrame:
    """Compute daily totals as of the daily run cutoff and from all loaded data, in one pass."""
    is_on_time = F.col("loaded_at") < daily_run_cutoff("report_date", zone)
    initial_amount = F.max_by(
        "seen", F.when(F.col("seen").isNotNull(), F.col("snapshot_second"))
    )
    return (
        df.groupBy(*SITE_DAY_KEY, "snapshot_second")
        .agg(
            net_sum(F.when(is_on_time, F.col("amount"))).alias("seen"),
            net_sum(F.col("amount")).alias("final"),
        )
        .groupBy(SITE_DAY_KEY)
        .agg(
            to_currency(initial_amount, divisor).alias(f"seen_{feed}"),
            to_currency(F.max_by("final", "snapshot_second"), divisor).alias(
                f"final_{feed}"
            ),
        )
    )


def find_late_data_revisions(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compare the daily run's alerts with those recomputed to include late-arriving data.

    ``outcome`` is ``confirmed``, ``withdrawn`` or ``missed``.
    """
    amount_columns = ["seen_cost", "seen_revenue", "final_cost", "final_revenue"]
    is_initial_alert, is_final_alert = (
        (F.col(f"{prefix}_cost") > 0) & (F.col(f"{prefix}_revenue") <= rule.max_revenue)
        for prefix in ("seen", "final")
    )
    outcome = (
        F.when(is_initial_alert & is_final_alert, "confirmed")
        .when(is_initial_alert, "withdrawn")
        .otherwise("missed")
    )
    cost_totals = _compute_initial_and_final_totals(
        costs, "cost", rule.cost_divisor, rule.zone
    )
    revenue_totals = _compute_initial_and_final_totals(
        revenue, "revenue", rule.revenue_divisor, rule.zone
    )
    return (
        drop_unattributed_site(
            cost_totals.join(revenue_totals, SITE_DAY_KEY, "left"),
            rule.exclude_site_zero,
        )
        .fillna(0.0, amount_columns)
        .filter(is_initial_alert | is_final_alert)
        .select("report_date", "site_id", outcome.alias("outcome"), *amount_columns)
    )


def sweep_alert_thresholds(
    costs: DataFrame,
    revenue: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Summarize the alerts each candidate threshold would have raised and the spend they cover."""
    # A day that alerts at one threshold alerts at all higher ones, so only the lowest is needed.
    min_alert_threshold = F.coalesce(
        *(
            F.when(F.col("revenue") <= threshold, float(threshold))
            for threshold in sorted(thresholds)
        )
    )
    is_unprofitable = round_money(F.col("cost")) > round_money(F.col("revenue"))
    site_window = Window.partitionBy("site_id")
    threshold_buckets = (
        drop_unattributed_site(
            get_spending_days(costs, revenue, rule), rule.exclude_site_zero
        )
        .groupBy("site_id", min_alert_threshold.alias("level"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_unprofitable).alias("n_losing"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("is_lowest", F.col("level") == F.min("level").over(site_window))
    )

    def build_metrics(threshold: float) -> Column:
        is_triggered = F.col("level") <= threshold
        alert_cost = sum_if(is_triggered, F.col("cost"))
        return F.struct(
            F.lit(float(threshold)).alias("max_revenue"),
            sum_if(is_triggered, F.col("n_days")).alias("n_alerts"),
            F.count_if(is_triggered & F.col("is_lowest")).alias("n_sites"),
            sum_if(is_triggered, F.col("n_losing")).alias("n_losing"),
            alert_cost.alias("alert_cost"),
            safe_ratio(alert_cost, F.sum("cost")).alias("cost_share"),
        )

    return threshold_buckets.agg(
        F.array(*map(build_metrics, thresholds)).alias("sweep")
    ).select(F.inline("sweep"))


def classify_alert_causes(
    costs: DataFrame,
    revenue: DataFrame,
    requests: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    low_traffic_threshold: int = LOW_TRAFFIC_REQUESTS,
) -> DataFrame:
    """Return each alert with the site's ad requests for that day and the most likely ``cause``."""
    total_requests = coalesce_zero("total_requests")
    cause = (
        F.when(total_requests == 0, "no_requests")
        .when(F.col("revenue_second").isNull(), "no_revenue_rows")
        .when(total_requests < low_traffic_threshold, "low_traffic")
        .otherwise("low_yield")
    )
    return (
        get_alerting_days(costs, revenue, rule)
        .join(aggregate_site_requests(requests), SITE_DAY_KEY, "left")
        .withColumns({"total_requests": total_requests, "cause": cause})
        .select("report_date", "site_id", "cost", "revenue", "total_requests", "cause")
    )


def compute_campaign_wasted_spend(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return wasted and total cost for the campaigns that spent on their site's alert days."""
    snapshot_key = [*SITE_DAY_KEY, "snapshot_second"]
    # A site's latest snapshot can be derived from those of its campaigns, so the feed is read once.
    campaign_snapshots = materialize(
        last_snapshots(costs, by=["campaign_id", "campaign_name"])
    )
    site_days = join_cost_with_revenue(
        compute_daily_cost(campaign_snapshots, rule.cost_divisor),
        compute_daily_revenue(revenue, rule.revenue_divisor),
    )
    latest_site_snapshots = site_days.select(
        *SITE_DAY_KEY, "cost_second", is_alert(rule)
    ).toDF(*snapshot_key, "wasted")
    campaign_days = (
        lookup_join(campaign_snapshots, latest_site_snapshots, snapshot_key, "inner")
        .groupBy(*snapshot_key, "campaign_id", "wasted")
        .agg(F.sum("amount").alias("amount"), F.max("campaign_name").alias("name"))
    )
    name_timestamp = F.when(F.col("name").isNotNull(), F.col("snapshot_second"))
    wasted_amount = sum_if(F.col("wasted"), F.col("amount"))
    return (
        campaign_days.groupBy("site_id", "campaign_id")
        .agg(
            F.max_by("name", name_timestamp).alias("campaign_name"),
            F.count_if("wasted").alias("n_alert_days"),
            to_currency(wasted_amount, rule.cost_divisor).alias("wasted_cost"),
            to_currency(F.sum("amount"), rule.cost_divisor).alias("total_cost"),
        )
        .filter(F.col("n_alert_days") > 0)
    )

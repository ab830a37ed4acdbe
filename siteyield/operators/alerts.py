"""Low-revenue alerts for sites with spend but little or no revenue on a given day."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import report_window
from siteyield.functions.numbers import (
    COST_DIGITS,
    REVENUE_DIGITS,
    coalesce_zero,
    round_money,
)
from siteyield.operators.filters import UNATTRIBUTED_SITE, drop_unattributed_site
from siteyield.operators.labels import (
    MAX_LOOKBACK_DAYS,
    domain_label,
    join_last_seen_domains,
)
from siteyield.operators.snapshots import (
    join_cost_with_revenue,
    compute_daily_revenue,
    get_latest_cost,
    compute_daily_revenue_with_domain,
)
from siteyield.settings import DEFAULT_RULE, MAX_REVENUE, AlertRule

ALERT_COLUMNS = ["report_date", "site_id", "domain", "cost", "revenue"]
ALERT_SCHEMA = (
    "report_date date, site_id bigint, domain string, cost double, revenue double"
)


def _is_low_revenue_spend(max_revenue: Column | float) -> Column:
    return (F.col("cost") > 0) & (F.col("revenue") <= max_revenue)


def is_alert(rule: AlertRule = DEFAULT_RULE) -> Column:
    """Return the alert predicate on ``site_id`` and unrounded daily ``cost`` and ``revenue``."""
    is_excluded = F.lit(rule.exclude_site_zero) & (
        F.col("site_id") == UNATTRIBUTED_SITE
    )
    return _is_low_revenue_spend(rule.max_revenue) & ~is_excluded


def filter_by_alert_threshold(
    site_days: DataFrame, max_revenue: Column | float = MAX_REVENUE
) -> DataFrame:
    """Keep the site-days with positive cost and revenue of at most ``max_revenue``."""
    return site_days.filter(_is_low_revenue_spend(max_revenue))


def get_spending_days(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``cost`` and ``revenue`` for each site-day with spend.

    ``revenue_second`` is null where the revenue feed has no matching row.
    """
    return join_cost_with_revenue(
        get_latest_cost(costs, rule.cost_divisor),
        compute_daily_revenue(revenue, rule.revenue_divisor),
    )


def get_alerting_days(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the site-days that trigger an alert."""
    site_days = drop_unattributed_site(
        get_spending_days(costs, revenue, rule), rule.exclude_site_zero
    )
    return filter_by_alert_threshold(site_days, rule.max_revenue)


def low_revenue_alert(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Build unrounded alerts, labelled with a domain, for every day in ``costs``.

    ``revenue`` must cover the rule's lookback window.
    """
    site_days = _label_spending_days(costs, revenue, rule, [rule.lookback_days])
    alerts = filter_by_alert_threshold(
        drop_unattributed_site(site_days, rule.exclude_site_zero), rule.max_revenue
    )
    return alerts.withColumn("domain", F.col("labels")[rule.lookback_days]).select(
        ALERT_COLUMNS
    )


def _label_spending_days(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule, lookbacks: Collection[int]
) -> DataFrame:
    """Return site-days with spend and a ``labels`` map by lookback, scanning each feed once."""
    daily_cost = get_latest_cost(costs, rule.cost_divisor)
    site_days = join_last_seen_domains(
        daily_cost,
        compute_daily_revenue_with_domain(revenue, rule.revenue_divisor),
        max(lookbacks),
    )
    labels = F.create_map(
        *(expr for n in lookbacks for expr in (F.lit(n), domain_label(n)))
    )
    labelled = site_days.withColumns(
        {"labels": labels, "revenue": coalesce_zero("revenue")}
    )
    return labelled.filter(F.col("cost").isNotNull())


def round_alerts(alerts: DataFrame) -> DataFrame:
    """Round amounts for display. This is applied last, so a cost under half a cent shows as 0."""
    return alerts.withColumns(
        {
            "cost": round_money(F.col("cost"), COST_DIGITS),
            "revenue": round_money(F.col("revenue"), REVENUE_DIGITS),
        }
    )


def severity_order() -> list[Column]:
    """Return the alert sort keys: revenue ascending, cost descending, then site ID.

    Amounts are rounded so that floating-point summation error does not affect the order.
    """
    return [
        round_money(F.col("revenue")),
        round_money(F.col("cost")).desc(),
        F.col("site_id"),
    ]


def order_alerts(alerts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sort unrounded alerts by the columns in ``within``, then by descending severity."""
    return alerts.orderBy(*within, *severity_order())


def resolve_run_settings(
    runs: DataFrame, defaults: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Resolve the settings of each requested run, using ``defaults`` for unset values."""
    max_revenue = F.when(~F.isnan("max_revenue"), F.col("max_revenue"))
    requested_lookback = F.coalesce("lookback_days", F.lit(defaults.lookback_days))
    lookback = F.greatest(
        F.least(requested_lookback, F.lit(MAX_LOOKBACK_DAYS)), F.lit(0)
    )
    should_notify = (F.col("destination") != "") & ~F.col("test_mode").eqNullSafe(True)
    window = report_window("started_at", defaults.zone, lookback)
    return runs.select(
        "run_id",
        window["report_date"].alias("report_date"),
        window["lookback_start"].alias("lookback_start"),
        lookback.alias("lookback_days"),
        F.coalesce(max_revenue, F.lit(defaults.max_revenue)).alias("max_revenue"),
        F.coalesce("exclude_site_zero", F.lit(defaults.exclude_site_zero)).alias(
            "skip_site_zero"
        ),
        should_notify.eqNullSafe(True).alias("notify"),
        "destination",
        F.col("mention_ids").alias("mentions"),
    )


def build_alerts_for_runs(
    settings: DataFrame,
    costs: DataFrame,
    revenue: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Build unrounded alerts for multiple runs, joined to their ``resolve_run_settings`` rows.

    Each day's snapshots are aggregated once, regardless of how many runs request that day.
    """
    lookbacks = [
        row[0] for row in settings.select("lookback_days").distinct().collect()
    ] or [0]
    site_days = _label_spending_days(costs, revenue, rule, lookbacks).join(
        settings, "report_date"
    )
    is_excluded = F.col("skip_site_zero") & (F.col("site_id") == UNATTRIBUTED_SITE)
    alerts = filter_by_alert_threshold(
        site_days.filter(~is_excluded), F.col("max_revenue")
    )
    return alerts.withColumn("domain", F.col("labels")[F.col("lookback_days")]).drop(
        "labels"
    )

"""Evaluate alerts as of each morning check and emit a notice when an alert's state changes.

A check reads the rows loaded before that day's morning run and evaluates all earlier days. The
functions take cost and revenue snapshot rows with three extra columns: ``is_cost``, ``domain``,
and ``notice_date``, the date of the first check that includes the row. A site day is recomputed
only for checks that add rows to it, since no other check can change its state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.dates import date_range, to_local_date, local_instant
from siteyield.functions.numbers import net_total, coalesce_zero, to_currency
from siteyield.functions.text import domain_or_unknown
from siteyield.operators.alerts import is_alert
from siteyield.operators.snapshots import last_snapshots
from siteyield.settings import (
    DEFAULT_RULE,
    DEFAULT_TIMEZONE,
    MORNING_RUN_HOUR,
    AlertRule,
)
from siteyield.sources.feeds import SITE_DAY_KEY

RAISED, WITHDRAWN = "raised", "withdrawn"

NOTICE_COLUMNS = [
    "notice_date",
    "report_date",
    "site_id",
    "notice_kind",
    "cost",
    "revenue",
]
NOTICE_SCHEMA = (
    "notice_date date, report_date date, site_id bigint, notice_kind string, "
    "cost double, revenue double"
)

_FEED_AND_CHECK = ["is_cost", "notice_date"]


def first_check_date(loaded_at: Column, timezone: str = DEFAULT_TIMEZONE) -> Column:
    """Return the date of the first check after both a row's load time and its ``report_date``."""
    load_date = to_local_date(loaded_at, timezone)
    missed_cutoff = loaded_at >= local_instant(load_date, timezone, MORNING_RUN_HOUR)
    return F.greatest(
        F.date_add(load_date, missed_cutoff.cast("int")), F.date_add("report_date", 1)
    )


def _compute_totals_per_check(snapshots: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute each site day's cost and revenue as of every check that adds rows to it.

    A snapshot's rows may arrive across several checks, so each check uses the running total of
    each feed's latest snapshot. The windows hold at most two rows per check, regardless of the
    site's size.
    """
    snapshot_window = Window.partitionBy(
        *SITE_DAY_KEY, "is_cost", "snapshot_second"
    ).orderBy("notice_date")
    running_total = net_total(
        *(
            F.sum(name).over(snapshot_window)
            for name in ("amount", "magnitude", "n_rows")
        )
    )
    check_window = Window.partitionBy(SITE_DAY_KEY).orderBy("notice_date")
    is_cost = F.col("is_cost")
    snapshot = F.struct("snapshot_second", "notice_date", "amount")
    return (
        last_snapshots(snapshots, _FEED_AND_CHECK)
        .withColumn("amount", running_total)
        .select(
            *SITE_DAY_KEY,
            "notice_date",
            F.max(F.when(is_cost, snapshot)).over(check_window).alias("spent"),
            F.max(F.when(~is_cost, snapshot)).over(check_window).alias("earned"),
            F.lag("notice_date").over(check_window).alias("check_of_row_before"),
        )
        .filter(~F.col("notice_date").eqNullSafe(F.col("check_of_row_before")))
        .select(
            *SITE_DAY_KEY,
            "notice_date",
            to_currency(coalesce_zero("spent.amount"), rule.cost_divisor).alias("cost"),
            to_currency(coalesce_zero("earned.amount"), rule.revenue_divisor).alias(
                "revenue"
            ),
            F.col("earned.snapshot_second").alias("revenue_second"),
        )
    )


def build_alert_notices(
    snapshots: DataFrame, prior_notices: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Build a notice for each check at which a site day starts or stops alerting.

    A site day's initial state comes from its latest row in ``prior_notices``, so its notices
    alternate between raised and withdrawn even if the rule has since changed.
    """
    last_kind = F.max_by("notice_kind", "notice_date")
    initial_state = prior_notices.groupBy(SITE_DAY_KEY).agg(
        (last_kind == RAISED).alias("alerted")
    )
    was_alert = F.lag(is_alert(rule)).over(
        Window.partitionBy(SITE_DAY_KEY).orderBy("notice_date")
    )
    return (
        _compute_totals_per_check(snapshots, rule)
        .join(initial_state, SITE_DAY_KEY, "left")
        .withColumn("alerted", F.coalesce(was_alert, "alerted", F.lit(False)))
        .filter(is_alert(rule) != F.col("alerted"))
        .withColumn("notice_kind", F.when(is_alert(rule), RAISED).otherwise(WITHDRAWN))
        .select(*NOTICE_COLUMNS, "revenue_second")
    )


def label_notices(
    notices: DataFrame, snapshots: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the ``domain`` label the daily alert would use, as of each notice's check."""
    last_seen = (
        snapshots.filter(F.col("domain").isNotNull())
        .groupBy(*SITE_DAY_KEY, "notice_date")
        .agg(F.max(F.struct("snapshot_second", "domain")))
        .toDF("site_id", "day", "seen_from", "sighting")
    )
    lookback_dates = date_range(
        F.date_sub("report_date", max(lookback_days - 1, 0)), "report_date"
    )
    seen_as_of_check = F.when(
        F.col("seen_from") <= F.col("notice_date"), F.col("sighting")
    )
    same_day = F.max(F.when(F.col("day") == F.col("report_date"), seen_as_of_check))
    label = F.coalesce(
        F.when(
            same_day["snapshot_second"] == F.col("revenue_second"), same_day["domain"]
        ),
        F.when(F.lit(lookback_days > 0), F.max(seen_as_of_check)["domain"]),
    )
    return (
        notices.withColumn("day", F.explode(lookback_dates))
        .join(last_seen, ["site_id", "day"], "left")
        .groupBy(*NOTICE_COLUMNS, "revenue_second")
        .agg(domain_or_unknown(label).alias("domain"))
        .drop("revenue_second")
    )

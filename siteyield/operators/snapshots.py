"""Daily cost and revenue per site, computed from repeated snapshots.

A day's value is the sum of all rows in the site's latest snapshot of that day. It is computed with
two aggregations, first per snapshot and then per day, rather than by ranking rows. Both aggregate
partially before the shuffle, so no task ever holds the raw rows of a large site.

All functions take the snapshot rows described in ``siteyield.sources.feeds``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import format_local_time, seconds_between
from siteyield.functions.numbers import (
    net_sum,
    coalesce_zero,
    positive_ratio,
    to_currency,
)
from siteyield.operators.joins import lookup_join
from siteyield.settings import (
    COST_DIVISOR,
    DEFAULT_RULE,
    DEFAULT_TIMEZONE,
    REVENUE_DIVISOR,
    AlertRule,
)
from siteyield.sources.feeds import SITE_DAY_KEY


def _total_aggregates() -> list[Column]:
    amount = net_sum(F.col("amount"), F.col("magnitude"), F.col("n_rows"))
    sums = (F.sum(name).alias(name) for name in ("magnitude", "n_rows", "n_superseded"))
    return [amount.alias("amount"), *sums]


def snapshot_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per snapshot, optionally also grouping by the ``by`` columns."""
    return rows.groupBy(*SITE_DAY_KEY, *by, "snapshot_second").agg(*_total_aggregates())


def last_snapshots(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest snapshot's total per site, day and ``by`` columns, as a snapshot row.

    Re-aggregating the output together with new rows gives the same result as processing all rows
    at once. The incremental jobs rely on this property.
    """
    latest_row_count = F.max_by("n_rows", "snapshot_second")
    return (
        snapshot_totals(rows, by)
        .groupBy(*SITE_DAY_KEY, *by)
        .agg(
            F.max("snapshot_second").alias("snapshot_second"),
            *(
                F.max_by(name, "snapshot_second").alias(name)
                for name in ("amount", "magnitude")
            ),
            latest_row_count.alias("n_rows"),
            (F.sum(F.col("n_rows") + F.col("n_superseded")) - latest_row_count).alias(
                "n_superseded"
            ),
        )
    )


def get_latest_snapshot(rows: DataFrame) -> DataFrame:
    """Return all rows of the latest snapshot for each site and day."""
    latest_keys = rows.groupBy(SITE_DAY_KEY).agg(
        F.max("snapshot_second").alias("snapshot_second")
    )
    return lookup_join(rows, latest_keys, latest_keys.columns, "left_semi")


def compute_daily_cost(costs: DataFrame, divisor: float = COST_DIVISOR) -> DataFrame:
    """Compute ``cost`` per site and day, with its snapshot time as ``cost_second``."""
    return last_snapshots(costs).select(
        *SITE_DAY_KEY,
        F.col("snapshot_second").alias("cost_second"),
        to_currency(F.col("amount"), divisor).alias("cost"),
    )


def compute_daily_revenue(
    revenue: DataFrame, divisor: float = REVENUE_DIVISOR
) -> DataFrame:
    """Compute ``revenue`` per site and day, with its snapshot time as ``revenue_second``."""
    return last_snapshots(revenue).select(
        *SITE_DAY_KEY,
        F.col("snapshot_second").alias("revenue_second"),
        to_currency(F.col("amount"), divisor).alias("revenue"),
    )


def compute_daily_revenue_with_domain(
    revenue: DataFrame, divisor: float = REVENUE_DIVISOR
) -> DataFrame:
    """Compute daily revenue, the day's latest ``domain`` and its ``seen_at`` time in one scan."""
    seen_at = F.when(F.col("domain").isNotNull(), F.col("snapshot_second"))
    return (
        snapshot_totals(revenue, by=["domain"])
        .groupBy(*SITE_DAY_KEY, "snapshot_second")
        .agg(*_total_aggregates(), F.max("domain").alias("domain"))
        .groupBy(SITE_DAY_KEY)
        .agg(
            F.max("snapshot_second").alias("revenue_second"),
            to_currency(F.max_by("amount", "snapshot_second"), divisor).alias(
                "revenue"
            ),
            F.max_by("domain", seen_at).alias("domain"),
            F.max(seen_at).alias("seen_at"),
        )
    )


def get_latest_cost(costs: DataFrame, divisor: float = COST_DIVISOR) -> DataFrame:
    """Return the latest ``cost`` per site and day, keeping only positive costs."""
    return (
        compute_daily_cost(costs, divisor).filter(F.col("cost") > 0).drop("cost_second")
    )


def get_latest_revenue(
    revenue: DataFrame, divisor: float = REVENUE_DIVISOR
) -> DataFrame:
    """Return ``revenue`` per site and day, with the maximum ``domain`` in its latest snapshot."""
    domain = F.when(F.col("seen_at") == F.col("revenue_second"), F.col("domain"))
    return compute_daily_revenue_with_domain(revenue, divisor).select(
        *SITE_DAY_KEY, domain.alias("domain"), "revenue"
    )


def join_cost_with_revenue(
    daily_cost: DataFrame, daily_revenue: DataFrame
) -> DataFrame:
    """Left join daily cost with daily revenue, filling missing revenue with 0."""
    return daily_cost.join(daily_revenue, SITE_DAY_KEY, "left").withColumn(
        "revenue", coalesce_zero("revenue")
    )


def build_site_days(
    costs: DataFrame, revenue: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return daily cost and revenue for each site and day present in either feed.

    Where a feed has no rows, its amount is 0 and its snapshot time is null.
    """
    return (
        compute_daily_cost(costs, rule.cost_divisor)
        .join(
            compute_daily_revenue(revenue, rule.revenue_divisor), SITE_DAY_KEY, "full"
        )
        .withColumns(
            {"cost": coalesce_zero("cost"), "revenue": coalesce_zero("revenue")}
        )
    )


def get_latest_timestamps(
    costs: DataFrame, revenue: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return freshness per site and day: each feed's latest local snapshot time, and their gap."""
    snapshot_times = costs.select(
        *SITE_DAY_KEY, F.col("snapshot_second").alias("cost")
    ).unionByName(
        revenue.select(*SITE_DAY_KEY, F.col("snapshot_second").alias("revenue")),
        allowMissingColumns=True,
    )
    last_cost_second = F.max("cost")
    last_revenue_second = F.max("revenue")
    return snapshot_times.groupBy(SITE_DAY_KEY).agg(
        format_local_time(last_cost_second, timezone).alias("last_cost_time"),
        format_local_time(last_revenue_second, timezone).alias("last_revenue_time"),
        seconds_between(last_cost_second, last_revenue_second).alias("gap_seconds"),
    )


def compare_snapshot_totals(rows: DataFrame, divisor: float) -> DataFrame:
    """Return the sum of all snapshots, the latest total, and their ratio per site and day."""
    all_snapshots_total = to_currency(F.sum("amount"), divisor)
    latest_total = to_currency(F.max_by("amount", "snapshot_second"), divisor)
    return (
        snapshot_totals(rows)
        .groupBy(SITE_DAY_KEY)
        .agg(
            F.count("*").alias("n_snapshots"),
            all_snapshots_total.alias("all_total"),
            latest_total.alias("last_total"),
            positive_ratio(all_snapshots_total, latest_total).alias("overcount"),
        )
    )

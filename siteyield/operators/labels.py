"""Resolve the domain label for each site and day from the revenue feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.text import domain_or_unknown
from siteyield.operators.series import fill_missing_days, site_history_window
from siteyield.settings import LOOKBACK_DAYS
from siteyield.sources.feeds import SITE_DAY_KEY

# About 1,900 years. A longer lookback would start before the earliest supported date.
MAX_LOOKBACK_DAYS = 700_000


def get_last_seen_domains(revenue: DataFrame) -> DataFrame:
    """Return the latest ``domain`` per site and day, with its snapshot second as ``seen_at``.

    Ties within a second go to the greatest domain. The raw rows are pre-aggregated by domain
    because Spark needs a sort-based aggregation to take a maximum over strings.
    """
    return (
        revenue.filter(F.col("domain").isNotNull())
        .groupBy(*SITE_DAY_KEY, "domain")
        .agg(F.max("snapshot_second").alias("seen_at"))
        .groupBy(SITE_DAY_KEY)
        .agg(F.max(F.struct("seen_at", "domain")).alias("last"))
        .select(*SITE_DAY_KEY, "last.domain", "last.seen_at")
    )


def get_recent_domain(
    revenue: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the latest domain per site and day over a trailing window of ``lookback_days``."""
    if lookback_days < 1:
        raise ValueError("the lookback must cover at least one day")
    window = site_history_window().rangeBetween(1 - lookback_days, 0)
    return (
        fill_missing_days(get_last_seen_domains(revenue), reach=lookback_days - 1)
        .withColumn("last", F.max(F.struct("seen_at", "domain")).over(window))
        .select(*SITE_DAY_KEY, "last.domain", "last.seen_at")
    )


def domain_label(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Build the label expression for site days with ``revenue_second``, ``domain`` and ``seen_at``.

    Uses the domain of the day's last revenue snapshot, falling back to the latest domain in the
    lookback window and then to ``unknown``.
    """
    candidates = [F.when(F.col("seen_at") == F.col("revenue_second"), F.col("domain"))]
    if lookback_days == 1:
        candidates.append(F.col("domain"))
    elif lookback_days > 1:
        window = site_history_window().rangeBetween(
            1 - min(lookback_days, MAX_LOOKBACK_DAYS), 0
        )
        candidates.append(F.max(F.struct("seen_at", "domain")).over(window)["domain"])
    return domain_or_unknown(F.coalesce(*candidates))


def join_last_seen_domains(
    site_days: DataFrame, last_seen: DataFrame, lookback_days: int
) -> DataFrame:
    """Join site days to last-seen domains, keeping unmatched domains if the lookback needs them."""
    return site_days.join(
        last_seen, SITE_DAY_KEY, "full" if lookback_days > 1 else "left"
    )


def attach_domain(
    site_days: DataFrame, revenue: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add a ``domain`` label to site days, which must be distinct and have ``revenue_second``."""
    flagged = site_days.withColumn("_asked", F.lit(True))
    joined = join_last_seen_domains(
        flagged, get_last_seen_domains(revenue), lookback_days
    )
    labelled = joined.withColumn("domain", domain_label(lookback_days))
    return labelled.filter("_asked").select(*site_days.columns, "domain")

"""Time series helpers for tables with one row per site and day.

At this grain, a per-site window partition is bounded by the number of days, regardless of the
site's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siteyield.sources.feeds import SITE_DAY_KEY


def site_history_window() -> WindowSpec:
    """Return a per-site window ordered by date, with ``rangeBetween`` bounds in calendar days."""
    return Window.partitionBy("site_id").orderBy(F.unix_date("report_date"))


def fill_missing_days(site_days: DataFrame, reach: int | None = None) -> DataFrame:
    """Add null-valued rows for each site's missing dates.

    By default, fills every gap between a site's first and last date. If ``reach`` is given,
    fills up to that many days after each existing date instead, including the last one.
    """
    report_date = F.col("report_date")
    gap_end = F.date_sub(F.lead(report_date).over(site_history_window()), 1)
    if reach is None:
        fill_end = F.coalesce(gap_end, report_date)
    else:
        fill_end = F.least(gap_end, F.date_add(report_date, reach))
    value_cols = [name for name in site_days.columns if name not in SITE_DAY_KEY]
    is_original_row = F.col("_day") == F.unix_date(report_date)
    return (
        site_days.withColumn("_until", fill_end)
        .withColumn(
            "_day",
            F.explode(F.sequence(F.unix_date(report_date), F.unix_date("_until"))),
        )
        .select(
            "site_id",
            F.date_from_unix_date("_day").alias("report_date"),
            *(F.when(is_original_row, F.col(name)).alias(name) for name in value_cols),
        )
    )

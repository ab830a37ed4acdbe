"""Data quality checks for feed issues that silently distort the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.numbers import finite, coalesce_zero, sum_if, to_currency
from siteyield.operators.joins import union_all
from siteyield.operators.series import site_history_window
from siteyield.operators.snapshots import last_snapshots
from siteyield.settings import DEFAULT_TIMEZONE, REVENUE_DIVISOR
from siteyield.sources.feeds import SITE_DAY_KEY, with_report_date
from siteyield.sources.schemas import MEASURES

# Statuses of rows with a null site_id or report_date.
MISSING_KEY_STATUSES = ("no_site", "no_day")


def row_quality_status(table_name: str) -> Column:
    """Classify a dated feed row as ``no_site``, ``no_day``, ``no_measure`` or ``ok``."""
    return (
        F.when(F.col("site_id").isNull(), "no_site")
        .when(F.col("report_date").isNull(), "no_day")
        .when(finite(F.col(MEASURES[table_name]).cast("double")).isNull(), "no_measure")
        .otherwise("ok")
    )


def find_feed_gaps(
    feeds: Mapping[str, DataFrame], timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Find date gaps per feed and site, counting the gap days that appear in another feed."""
    feed_site_days = union_all(
        with_report_date(table_name, df, timezone).select(
            F.lit(table_name).alias("table_name"), *SITE_DAY_KEY
        )
        for table_name, df in feeds.items()
    )
    valid_days = feed_site_days.filter(
        F.col("site_id").isNotNull() & F.col("report_date").isNotNull()
    )
    # Dense-rank each site's dates across all feeds. Any rank that a feed skips is a day
    # on which the site appears only in other feeds.
    ranked_days = valid_days.distinct().withColumn(
        "day_no", F.dense_rank().over(site_history_window())
    )
    feed_window = Window.partitionBy("site_id", "table_name").orderBy("report_date")
    previous_date = F.lag("report_date").over(feed_window)
    n_skipped_ranks = F.col("day_no") - F.lag("day_no").over(feed_window) - 1
    return ranked_days.select(
        "table_name",
        "site_id",
        F.date_add(previous_date, 1).alias("first_day"),
        F.date_sub("report_date", 1).alias("last_day"),
        (F.datediff("report_date", previous_date) - 1).cast("bigint").alias("n_days"),
        n_skipped_ranks.cast("bigint").alias("n_days_seen_elsewhere"),
    ).filter(F.col("n_days") > 0)


def _count_duplicates(table_name: str, df: DataFrame, timezone: str) -> DataFrame:
    dedup_cols = [name for name in df.columns if name != "loaded_at"]
    distinct_rows = df.groupBy(dedup_cols).agg(F.count("*").alias("copies"))
    n_duplicates = F.col("copies") - 1
    amount = coalesce_zero(finite(F.col(MEASURES[table_name]).cast("double")))
    return (
        with_report_date(table_name, distinct_rows, timezone)
        .groupBy(F.lit(table_name).alias("table_name"), *SITE_DAY_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(n_duplicates).alias("n_extra"),
            F.sum(n_duplicates * amount).alias("extra_amount"),
        )
        .filter(F.col("n_extra") > 0)
    )


def audit_duplicate_rows(
    feeds: Mapping[str, DataFrame], timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Report each feed's site days that have duplicate rows, with the excess count and amount."""
    return union_all(
        _count_duplicates(table_name, df, timezone) for table_name, df in feeds.items()
    )


def find_incomplete_last_snapshots(
    revenue: DataFrame, divisor: float = REVENUE_DIVISOR
) -> DataFrame:
    """Find site days whose last snapshot omits ad units seen earlier, and the missing revenue."""
    last_seen = (
        last_snapshots(revenue, by=["ad_unit_id"])
        .groupBy(*SITE_DAY_KEY, "snapshot_second")
        .agg(
            F.sum("amount").alias("amount"),
            F.count("ad_unit_id").alias("n_units"),
            sum_if(F.col("ad_unit_id").isNotNull(), F.col("amount")).alias(
                "unit_amount"
            ),
        )
    )
    last_second = F.max("snapshot_second").over(Window.partitionBy(SITE_DAY_KEY))
    is_last = F.col("is_last")
    return (
        last_seen.withColumn("is_last", F.col("snapshot_second") == last_second)
        .groupBy(SITE_DAY_KEY)
        .agg(
            sum_if(~is_last, F.col("n_units")).alias("n_missing_units"),
            to_currency(sum_if(is_last, F.col("amount")), divisor).alias(
                "reported_revenue"
            ),
            to_currency(sum_if(~is_last, F.col("unit_amount")), divisor).alias(
                "missing_revenue"
            ),
        )
        .filter(F.col("n_missing_units") > 0)
    )

"""Estimate each site's expected revenue from its ad requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.operators.filters import drop_unattributed_site
from siteyield.session import materialize
from siteyield.sources.feeds import SITE_DAY_KEY


def expected_revenue(
    revenue: DataFrame, site_requests: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return ``expected_revenue`` and actual revenue for each site-day after ``cutoff_date``.

    Takes the outputs of ``compute_daily_revenue`` and ``aggregate_site_requests``. The estimate
    uses the site's median revenue per request through the cutoff, which is robust to outages and
    incomplete pulls. New sites fall back to the market-wide median. This surfaces large sites that
    underperform while staying far above the fixed alert threshold.
    """
    site_days = materialize(
        drop_unattributed_site(site_requests)
        .join(revenue, SITE_DAY_KEY)
        .select(
            *SITE_DAY_KEY,
            "total_requests",
            F.greatest("revenue", F.lit(0.0)).alias("revenue"),
        )
    )
    is_train = F.col("report_date") <= cutoff_date
    revenue_per_request = F.when(is_train, F.col("revenue") / F.col("total_requests"))
    site_rate = F.median(revenue_per_request).over(Window.partitionBy("site_id"))
    market_rate = site_days.agg(
        coalesce_zero(F.percentile_approx(revenue_per_request, 0.5))
    ).scalar()
    expected = F.col("total_requests") * F.coalesce("site_rate", market_rate)
    return (
        site_days.withColumn("site_rate", site_rate)
        .filter(~is_train)
        .withColumn("expected_revenue", expected)
        .drop("site_rate")
    )

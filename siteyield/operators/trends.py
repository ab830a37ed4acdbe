"""Ad request trends per site. Both functions take ``volume.aggregate_site_requests`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero, safe_ratio
from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.series import fill_missing_days, site_history_window

DAYS_PER_WEEK = 7


def compute_request_trends(site_requests: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per site with a 7-day mean and a week-over-week ratio."""
    total = F.col("total_requests")
    return (
        fill_missing_days(site_requests)
        .withColumn("total_requests", coalesce_zero(total))
        .withColumns(
            {
                "mean_7d": F.avg(total).over(
                    site_history_window().rowsBetween(1 - DAYS_PER_WEEK, 0)
                ),
                "week_ratio": safe_ratio(
                    total, F.lag(total, DAYS_PER_WEEK).over(site_history_window())
                ),
            }
        )
    )


def request_drop_alerts(
    site_requests: DataFrame, min_baseline: int = 1_000, max_share: float = 0.5
) -> DataFrame:
    """Find days when a site's requests fell below ``max_share`` of its prior 7-day median.

    Missing days count as 0, so sites that stop reporting are detected. This also flags every site
    on the days just after the input ends; filter the result to days that have been loaded.
    """
    total = F.col("total_requests")
    baseline = F.col("usual_requests")
    prior_week_totals = F.collect_list(total).over(
        site_history_window().rangeBetween(-DAYS_PER_WEEK, -1)
    )
    # Missing days count as 0 and would sort last, so index the median in descending order.
    median = coalesce_zero(
        F.get(F.sort_array(prior_week_totals, asc=False), DAYS_PER_WEEK // 2)
    )
    return (
        fill_missing_days(
            drop_unattributed_site(site_requests), reach=DAYS_PER_WEEK // 2 + 1
        )
        .withColumns({"total_requests": coalesce_zero(total), "usual_requests": median})
        .filter((baseline >= min_baseline) & (total < baseline * max_share))
        .withColumn("share_left", total / baseline)
    )

"""Per-site forecast of daily ad requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.trends import DAYS_PER_WEEK

MIN_HISTORY_DAYS = 14

# Fraction of the last week's deviation from a site's baseline that is expected to persist.
_DAMPING_FACTOR = 0.5

_SATURDAY = 5


def _baseline_level(day: Column) -> Column:
    return F.when(
        F.weekday(day) >= _SATURDAY, F.coalesce("weekend", "workday")
    ).otherwise(F.coalesce("workday", "weekend"))


def request_forecast(
    site_requests: DataFrame, cutoff_date: date, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each site's requests for the ``horizon`` days after ``cutoff_date``.

    The model is fitted on the output of ``aggregate_site_requests`` up to the cutoff. Each site
    has a workday and a weekend baseline: the median of its log requests, which is robust to
    outliers. Actual and prior-week requests are included so the forecast can be backtested.
    """
    day = F.col("report_date")
    site_window = Window.partitionBy("site_id")
    days_ahead = F.datediff(day, F.lit(cutoff_date))
    log_requests = F.when(days_ahead <= 0, F.log1p("total_requests"))
    is_weekend = F.weekday(day) >= _SATURDAY
    backtest_entry = F.when(
        days_ahead.between(1 - DAYS_PER_WEEK, horizon), F.struct(day, "total_requests")
    )
    fitted = (
        drop_unattributed_site(site_requests)
        .withColumns(
            {
                "workday": F.median(F.when(~is_weekend, log_requests)).over(
                    site_window
                ),
                "weekend": F.median(F.when(is_weekend, log_requests)).over(site_window),
            }
        )
        .groupBy("site_id", "workday", "weekend")
        .agg(
            F.count(log_requests).alias("n_days"),
            coalesce_zero(
                F.median(
                    F.when(
                        days_ahead > -DAYS_PER_WEEK, log_requests - _baseline_level(day)
                    )
                )
            ).alias("departure"),
            F.map_from_entries(F.collect_list(backtest_entry)).alias("requests"),
        )
        .filter(F.col("n_days") >= MIN_HISTORY_DAYS)
    )
    forecast_dates = F.array(
        *(F.date_add(F.lit(cutoff_date), n + 1) for n in range(horizon))
    )
    forecast = F.expm1(_baseline_level(day) + _DAMPING_FACTOR * F.col("departure"))
    return fitted.withColumn("report_date", F.explode(forecast_dates)).select(
        "site_id",
        "report_date",
        coalesce_zero(F.col("requests")[day]).alias("actual_requests"),
        coalesce_zero(F.col("requests")[F.date_sub(day, DAYS_PER_WEEK)]).alias(
            "week_before_requests"
        ),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_requests"),
    )

"""Plan refetches for days when a listed domain shows 0 visitors because it has no valid response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.operators.joins import union_all
from siteyield.operators.responses import CALL_ORDER
from siteyield.operators.visitors import (
    DOMAIN_DAY_KEY,
    filter_overlapping_calls,
    explode_covered_days,
    decode_responses,
    is_valid_response,
)
from siteyield.settings import Period


def _find_uncovered_days(
    listed_days: DataFrame, responses: DataFrame, period: Period
) -> DataFrame:
    """Find listed days with no valid response, counting calls that start or continue on each."""
    calls = decode_responses(
        filter_overlapping_calls(responses, period).filter(
            F.col("page_filter").isNull()
        )
    )
    outcomes = calls.select(
        "domain",
        "start_date",
        "end_date",
        *CALL_ORDER,
        "http_status",
        is_valid_response().alias("good"),
    )
    daily_dfs = [
        listed_days.withColumn("listed", F.lit(True)),
        explode_covered_days(outcomes.distinct(), period),
    ]
    is_start_date = F.col("start_date") == F.col("report_date")
    return (
        union_all(daily_dfs)
        .groupBy(DOMAIN_DAY_KEY)
        .agg(
            (F.bool_or("listed") & (F.count_if("good") == 0)).alias("is_open"),
            F.count_if(is_start_date).alias("n_begun"),
            F.count_if(~is_start_date).alias("n_continued"),
            F.max(F.struct(*CALL_ORDER, "http_status")).alias("last_call"),
        )
        .filter("is_open")
    )


def build_refetch_plan(
    listed_days: DataFrame, responses: DataFrame, period: Period
) -> DataFrame:
    """Return each domain's ranges of consecutive listed days with no valid whole-domain response.

    ``listed_days`` has ``domain`` and ``report_date`` columns. ``n_failed_calls`` counts the calls
    that overlap a range, and ``last_http_status`` is the status of the latest one. An overlapping
    call either starts within the range or continues into its first day, so no range join is needed.
    """
    domain_window = Window.partitionBy("domain").orderBy("report_date")
    n_calls = F.sum("n_begun") + F.min_by("n_continued", "report_date")
    return (
        _find_uncovered_days(listed_days, responses, period)
        .withColumn(
            "run", F.unix_date("report_date") - F.row_number().over(domain_window)
        )
        .groupBy("domain", "run")
        .agg(
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
            F.count("*").alias("n_days"),
            coalesce_zero(n_calls).alias("n_failed_calls"),
            F.max("last_call")["http_status"].alias("last_http_status"),
        )
        .drop("run")
    )

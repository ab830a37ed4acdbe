"""Ad requests compared with visitors. The only join keys are the exact domain and the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.numbers import (
    coalesce_zero,
    safe_ratio,
    sum_if,
    to_decimal_count,
)
from siteyield.operators.joins import lookup_join
from siteyield.operators.summaries import PER_DAY, aggregate_by_site_and_domain
from siteyield.operators.visitors import DOMAIN_DAY_KEY
from siteyield.operators.volume import DETAIL_SCHEMA

TRAFFIC_SCHEMA = f"{DETAIL_SCHEMA}, visitors bigint, requests_per_visitor double, visitors_per_request double"


def traffic_ratios(requests_col: str = "total_requests") -> dict[str, Column]:
    """Build the requests-per-visitor and visitors-per-request column expressions."""
    return {
        "requests_per_visitor": safe_ratio(requests_col, "visitors"),
        "visitors_per_request": safe_ratio("visitors", requests_col),
    }


def join_requests_with_visitors(detail: DataFrame, visitors: DataFrame) -> DataFrame:
    """Left join request detail with each domain's daily visitors and add both traffic ratios.

    Sites that share a domain each get the domain's full visitor count.
    """
    return lookup_join(detail, visitors, DOMAIN_DAY_KEY).withColumns(traffic_ratios())


def summarize_traffic(traffic: DataFrame, per_day: bool = True) -> DataFrame:
    """Summarize the output of ``join_requests_with_visitors``, per day or across all days.

    ``total_visitors`` counts a shared domain once per site; ``visitors_once`` counts it only once.
    """
    aggregates = {
        "n_unmatched": F.count_if(F.col("visitors").isNull()),
        "total_requests": F.sum("total_requests"),
        "total_visitors": F.sum(to_decimal_count(F.col("visitors"))),
        "visitors_once": to_decimal_count(F.max("visitors")),
    }
    group_cols, count_fn = (PER_DAY, F.count) if per_day else ((), F.count_distinct)
    return (
        aggregate_by_site_and_domain(traffic, PER_DAY, **aggregates)
        .groupBy(*group_cols)
        .agg(
            count_fn("site_id").alias("n_sites"),
            count_fn("domain").alias("n_domains"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in aggregates),
        )
    )


def aggregate_period_traffic(traffic: DataFrame) -> DataFrame:
    """Sum ``join_requests_with_visitors`` output across days. Ratios use only matched days."""
    is_matched = F.col("visitors").isNotNull()
    return (
        traffic.groupBy("site_id", "domain")
        .agg(
            F.count("*").alias("days_with_data"),
            F.sum("total_requests").alias("total_requests"),
            F.count_if(is_matched).alias("matched_days"),
            sum_if(is_matched, F.col("total_requests")).alias("matched_requests"),
            coalesce_zero(F.sum("visitors")).alias("visitors"),
        )
        .withColumns(traffic_ratios("matched_requests"))
    )


def find_traffic_ratio_outliers(
    domain_requests: DataFrame,
    visitors: DataFrame,
    min_visitors: int = 100,
    min_days: int = 7,
    factor: float = 5.0,
) -> DataFrame:
    """Find days when a domain's requests per visitor are over ``factor`` times off its median.

    ``domain_requests`` is the output of ``volume.aggregate_domain_requests``. A high ratio suggests
    bots, a low one broken ad tags. Days with few visitors and domains with few days are excluded
    as too noisy.
    """
    ratio = F.col("requests_per_visitor")
    baseline = F.col("usual_ratio")
    domain_window = Window.partitionBy("domain")
    median = F.when(
        F.count("*").over(domain_window) >= min_days,
        F.median(ratio).over(domain_window),
    )
    direction = F.when(ratio > baseline * factor, "high").when(
        ratio < baseline / factor, "low"
    )
    return (
        domain_requests.join(
            visitors.filter(F.col("visitors") >= min_visitors), DOMAIN_DAY_KEY
        )
        .withColumn("requests_per_visitor", safe_ratio("total_requests", "visitors"))
        .withColumn("usual_ratio", median)
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )

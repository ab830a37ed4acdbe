"""Approximate aggregations: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import enclosing_periods
from siteyield.functions.numbers import finite
from siteyield.operators.volume import aggregate_domain_requests
from siteyield.sources.schemas import MEASURES, REVENUE

SKETCH_SCHEMA = (
    "report_date date, n_rows bigint, sites binary, domains binary, ad_units binary"
)

_SKETCH_COLUMNS = {"sites": "site_id", "domains": "domain", "ad_units": "ad_unit_id"}

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_PRECISION = 14

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_daily_sketches(revenue: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of the sites, domains and ad units with positive revenue."""

    def build_sketch(name: str) -> Column:
        # Hash first: sketches ignore empty strings, but an empty domain must be counted too.
        hashed_value = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed_value, _SKETCH_PRECISION)

    return (
        revenue.filter(finite(F.col(MEASURES[REVENUE])) > 0)
        .groupBy("report_date")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                build_sketch(column).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            ),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct counts by merging the daily sketches."""
    periods = enclosing_periods(F.col("report_date"), ("day", "week", "all"))
    return (
        sketches.select(F.inline(periods), "n_rows", *_SKETCH_COLUMNS)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def estimate_request_quantiles(request_detail: DataFrame) -> DataFrame:
    """Estimate the daily p10, p50, p90 and p99 of requests per site and domain."""
    percentiles = F.percentile_approx(
        "total_requests", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return request_detail.groupBy("report_date").agg(
        F.count("*").alias("n_pairs"),
        *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitter_domains(
    requests: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the domains that account for at least ``min_share`` of all requests.

    The counts are exact: Spark's frequent-item sketches count rows and do not support weights,
    and partial aggregation already reduces the shuffle to one row per domain and task.
    """
    totals = aggregate_domain_requests(requests, within=())
    return totals.select(
        "domain",
        F.col("total_requests").alias("approx_requests"),
        totals.agg(F.sum("total_requests")).scalar().alias("all_requests"),
    ).filter(F.col("approx_requests") / F.col("all_requests") >= min_share)

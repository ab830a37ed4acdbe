"""Distribution of ad requests across sites and domains.

Requests are additive counts. ``request_detail`` and ``aggregate_site_requests`` take the
feed, and downstream functions take their output. A null site or domain forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siteyield.operators.filters import filter_by_sites, filter_positive_requests
from siteyield.operators.ranking import DEFAULT_TOP_K, add_row_numbers, get_top_k
from siteyield.operators.summaries import (
    PER_DAY,
    count_by_band,
    min_max_aggregates,
    aggregate_by_site_and_domain,
)
from siteyield.sources.feeds import SITE_DAY_KEY
from siteyield.sources.schemas import MEASURES, REQUESTS

DETAIL_KEY = ["site_id", "report_date", "domain"]
DETAIL_SCHEMA = "site_id bigint, report_date date, domain string, total_requests bigint"

# Request volume bands, mapping each label to its inclusive lower bound.
REQUEST_BANDS = {
    "0 - 1K": 0,
    "1K - 10K": 1_000,
    "10K - 100K": 10_000,
    "100K - 1M": 100_000,
    "1M+": 1_000_000,
}

# A bigint doubles at most 63 times, so a day has at most about a thousand size buckets.
_SIZE_BUCKETS_PER_DOUBLING = 16


def sum_requests(requests: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum positive request counts into ``total_requests``, grouped by the ``by`` columns."""
    total = F.sum(MEASURES[REQUESTS]).alias("total_requests")
    return filter_positive_requests(requests).groupBy(*by).agg(total)


def request_detail(requests: DataFrame) -> DataFrame:
    """Compute ``total_requests`` per site, day and domain."""
    return sum_requests(requests, DETAIL_KEY)


def aggregate_site_requests(requests: DataFrame) -> DataFrame:
    """Compute ``total_requests`` per non-null site and day, across all its domains."""
    return sum_requests(requests.filter(F.col("site_id").isNotNull()), SITE_DAY_KEY)


def aggregate_domain_requests(
    requests: DataFrame, within: Sequence[str] = PER_DAY
) -> DataFrame:
    """Compute ``total_requests`` per non-null domain and day, across all its sites."""
    return sum_requests(
        requests.filter(F.col("domain").isNotNull()), ["domain", *within]
    )


def aggregate_request_totals(detail: DataFrame) -> DataFrame:
    """Compute ``total_requests`` and ``days_with_data`` per site-domain pair."""
    return detail.groupBy("site_id", "domain").agg(
        F.sum("total_requests").alias("total_requests"),
        F.count("*").alias("days_with_data"),
    )


def request_volume_order() -> list[Column]:
    """Return the ranking sort order: requests descending, then site and domain ascending."""
    return [
        F.desc("total_requests"),
        F.asc_nulls_last("site_id"),
        F.asc_nulls_last("domain"),
    ]


def order_requests(
    detail: DataFrame, by: str = "volume", within: Sequence[str] = ()
) -> DataFrame:
    """Sort request detail by ``within``, then by either ``volume`` (descending) or ``site``."""
    sort_orders = {
        "volume": [*request_volume_order(), "report_date"],
        "site": [F.asc_nulls_last(name) for name in DETAIL_KEY],
    }
    return detail.orderBy(*within, *sort_orders[by])


def rank_sites(totals: DataFrame) -> DataFrame:
    """Rank all site-domain pairs by requests, adding the rank as ``place``."""
    return add_row_numbers(totals, request_volume_order())


def get_top_site_domains(
    site_domains: DataFrame, k: int = DEFAULT_TOP_K, within: Sequence[str] = PER_DAY
) -> DataFrame:
    """Return the top ``k`` site-domain pairs by requests, per day or per ``within`` group."""
    return get_top_k(site_domains, request_volume_order(), k, within)


def get_top_site_detail(detail: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return all detail rows for the sites in the top ``k`` site-domain pairs by requests."""
    return filter_by_sites(
        detail, get_top_site_domains(aggregate_request_totals(detail), k, within=())
    )


def site_totals(detail: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum requests per non-null site, labelling each site with the domain of its largest row."""
    return (
        detail.filter(F.col("site_id").isNotNull())
        .groupBy(*within, "site_id", "domain")
        .agg(
            F.sum("total_requests").alias("total"),
            F.max("total_requests").alias("largest"),
        )
        .groupBy(*within, "site_id")
        .agg(
            F.max(F.struct("largest", "domain"))["domain"].alias("domain"),
            F.sum("total").alias("total_requests"),
            F.count("domain").alias("n_domains"),
        )
    )


def get_top_sites(
    detail: DataFrame, k: int = DEFAULT_TOP_K, within: Sequence[str] = PER_DAY
) -> DataFrame:
    """Return the top ``k`` sites by requests, per day or per ``within`` group."""
    return get_top_k(
        site_totals(detail, within).drop("n_domains"), request_volume_order(), k, within
    )


def summarize_requests(detail: DataFrame, within: Sequence[str] = PER_DAY) -> DataFrame:
    """Compute summary statistics of request detail per day, or overall if ``within`` is empty."""
    total = F.col("total_requests")
    subtotals = aggregate_by_site_and_domain(
        detail,
        within,
        n=F.count("*"),
        total=F.sum(total),
        high=F.max(total),
        low=F.min(total),
    )
    return subtotals.groupBy(*within).agg(
        F.sum("n").alias("n_rows"),
        F.count("site_id").alias("n_sites"),
        F.count("domain").alias("n_domains"),
        F.sum("total").alias("total_requests"),
        (F.sum("total") / F.sum("n")).alias("mean_per_row"),
        *min_max_aggregates("requests", "high", "low"),
    )


def count_request_bands(
    site_domains: DataFrame, within: Sequence[str] = PER_DAY
) -> DataFrame:
    """Count the site-domain pairs in each request volume band."""
    return count_by_band(
        site_domains, "total_requests", REQUEST_BANDS, "n_pairs", within
    )


def _compute_cumulative_size_distribution(site_requests: DataFrame) -> DataFrame:
    """Compute ``sites`` and ``requests`` per day and site ``size``, with running and daily totals.

    ``*_above`` sums over larger sites and ``all_*`` over the whole day. Running sums are computed
    across coarse size buckets first and then within each bucket, so no task sorts a whole day.
    """
    measures = ("sites", "requests")

    def exclusive_running_sum(window: WindowSpec, name: str) -> Column:
        return F.sum(name).over(window) - F.col(name)

    size = F.col("size")
    size_counts = (
        site_requests.groupBy("report_date", F.col("total_requests").alias("size"))
        .agg(F.count("*").alias("sites"))
        .withColumn("requests", size * F.col("sites"))
        .withColumn("size_class", F.floor(F.log2(size) * _SIZE_BUCKETS_PER_DOUBLING))
    )
    bucket_key = ["report_date", "size_class"]
    day_window = Window.partitionBy("report_date")
    bucket_offsets = (
        size_counts.groupBy(bucket_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *bucket_key,
            *(
                exclusive_running_sum(
                    day_window.orderBy(F.desc("size_class")), n
                ).alias(f"{n}_above")
                for n in measures
            ),
            *(F.sum(name).over(day_window).alias(f"all_{name}") for name in measures),
        )
    )
    bucket_window = Window.partitionBy(bucket_key).orderBy(size.desc())
    return size_counts.join(bucket_offsets, bucket_key).withColumns(
        {
            f"{name}_above": F.col(f"{name}_above")
            + exclusive_running_sum(bucket_window, name)
            for name in measures
        }
    )


def compute_request_concentration(site_requests: DataFrame) -> DataFrame:
    """Measure daily request concentration from the output of ``aggregate_site_requests``.

    Returns the top ten sites' share, the fewest sites covering 80% of requests, and the Gini index.
    """

    def clamp_to_site_count(count: Column) -> Column:
        return F.greatest(F.least(count, F.col("sites")), F.lit(0))

    n_sites, total = F.sum("sites"), F.sum("requests")
    sites_in_top_k = clamp_to_site_count(DEFAULT_TOP_K - F.col("sites_above"))
    remaining_to_80_sql = "all_requests - all_requests DIV 5 - requests_above"
    sites_for_80 = clamp_to_site_count(
        F.expr(f"({remaining_to_80_sql} + size - 1) DIV size")
    )
    # A site's size is added once for each smaller site and subtracted once for each larger one.
    sites_below = F.col("all_sites") - F.col("sites_above") - F.col("sites")
    pairwise_diffs = F.col("requests").cast("double") * (
        sites_below - F.col("sites_above")
    )
    return (
        _compute_cumulative_size_distribution(site_requests)
        .groupBy("report_date")
        .agg(
            n_sites.alias("n_sites"),
            total.alias("total_requests"),
            (F.sum(sites_in_top_k * F.col("size")) / total).alias("top_ten_share"),
            F.sum(sites_for_80).alias("sites_for_80"),
            (F.sum(pairwise_diffs) / n_sites / total).alias("gini"),
        )
    )

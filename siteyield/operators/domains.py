"""Site-to-domain relationships derived from the request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.functions.text import fold_domain
from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.graph import connected_components
from siteyield.operators.joins import lookup_join
from siteyield.operators.series import site_history_window
from siteyield.operators.volume import aggregate_domain_requests
from siteyield.session import materialize
from siteyield.sources.feeds import SITE_DAY_KEY


def build_site_domain_history(request_detail: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each site's top domain by daily requests.

    ``valid_to`` is the first day of the next interval, or null for the current one. Days
    without requests do not close an interval.
    """
    top_domains = (
        request_detail.filter(F.col("site_id").isNotNull() & (F.col("domain") != ""))
        .groupBy(SITE_DAY_KEY)
        .agg(F.max(F.struct("total_requests", "domain"))["domain"].alias("domain"))
    )
    interval_starts = top_domains.withColumns(
        {
            "previous": F.lag("domain").over(site_history_window()),
            "day_no": F.row_number().over(site_history_window()),
            "n_days": F.count("*").over(Window.partitionBy("site_id")),
        }
    ).filter(~F.col("domain").eqNullSafe(F.col("previous")))
    next_start = F.coalesce(
        F.lead("day_no").over(site_history_window()), F.col("n_days") + 1
    )
    return interval_starts.select(
        "site_id",
        "domain",
        F.col("report_date").alias("valid_from"),
        F.lead("report_date").over(site_history_window()).alias("valid_to"),
        (next_start - F.col("day_no")).alias("days_with_data"),
    )


def compute_domain_coverage(
    requests: DataFrame, listed_domains: DataFrame
) -> DataFrame:
    """Reconcile the domains that have requests with ``listed_domains``, in both directions.

    ``match_kind`` is ``exact``, ``spelling`` if only the normalized domains match, or ``none``.
    The traffic reports join on the exact domain, so they miss ``spelling`` matches.
    """
    in_warehouse = F.col("in_warehouse")
    is_listed = F.col("listed")
    domain = F.col("domain")
    distinct_listed = (
        listed_domains.select("domain").distinct().withColumn("listed", F.lit(True))
    )
    domains = materialize(
        aggregate_domain_requests(requests, within=())
        .join(distinct_listed, "domain", "full")
        .select(
            "domain",
            F.col("total_requests").isNotNull().alias("in_warehouse"),
            is_listed.isNotNull().alias("listed"),
            coalesce_zero("total_requests").alias("total_requests"),
            fold_domain(domain).alias("folded"),
        )
    )
    spellings = domains.groupBy("folded").agg(
        F.min(F.when(in_warehouse, domain)).alias("warehouse_spelling"),
        F.min(F.when(is_listed, domain)).alias("listed_spelling"),
    )
    is_exact_match = in_warehouse & is_listed
    spelling_match = F.when(is_listed, F.col("warehouse_spelling")).otherwise(
        F.col("listed_spelling")
    )
    match_kind = (
        F.when(is_exact_match, "exact")
        .when(spelling_match.isNotNull(), "spelling")
        .otherwise("none")
    )
    return lookup_join(domains, spellings, ["folded"]).select(
        *domains.columns,
        match_kind.alias("match_kind"),
        F.when(is_exact_match, domain)
        .otherwise(spelling_match)
        .alias("matched_domain"),
    )


def group_sites_by_shared_domain(requests: DataFrame) -> DataFrame:
    """Return each site's connected component over shared domains, and the component's size.

    Each site is linked only to the minimum site ID of each of its domains, so a domain with n
    sites produces n edges rather than n squared.
    """
    site_domains = materialize(
        drop_unattributed_site(requests)
        .filter(F.col("domain") != "")
        .select("site_id", "domain")
        .distinct()
    )
    min_site_by_domain = site_domains.groupBy("domain").agg(
        F.min("site_id").alias("anchor")
    )
    edges = materialize(
        lookup_join(site_domains, min_site_by_domain, ["domain"]).select(
            "site_id", "anchor"
        )
    )
    components = connected_components(edges).toDF("site_id", "group_id")
    sites = (
        edges.groupBy("site_id")
        .agg(F.count_if(F.col("site_id") == F.col("anchor")).alias("n_anchored"))
        .join(components, "site_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "site_id"))
    )
    group_sizes = sites.groupBy("group_id").agg(
        F.count("*").alias("n_sites"), F.sum("n_anchored").alias("n_domains")
    )
    return lookup_join(sites.drop("n_anchored"), group_sizes, ["group_id"])

"""Ad request reports for all sites, the top sites and user-selected sites.

Each report scans the feed once and derives its side tables from the materialized detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siteyield.jobs.report import Report
from siteyield.operators import volume
from siteyield.operators.filters import filter_by_sites
from siteyield.operators.ranking import DEFAULT_TOP_K, Selection, select_sites
from siteyield.session import materialize
from siteyield.settings import Period
from siteyield.sinks.csv_reports import write_csv_if_not_empty
from siteyield.sources.schemas import REQUESTS
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

ALL_SITES_REPORT = "all_sites_requests"
SELECTED_SITES_REPORT = "selected_sites_requests"


def stored_detail(warehouse: Warehouse, period: Period | None) -> DataFrame:
    """Aggregate and materialize the request detail for a period."""
    return materialize(volume.request_detail(warehouse.read(REQUESTS, period)))


def run_all_sites_report(
    warehouse: Warehouse, output_path: str, period: Period | None = None
) -> Report:
    """Write request counts for every site and domain in a period (default: yesterday)."""
    period = period or Period.of()
    detail_df = stored_detail(warehouse, period)
    return publish_all_sites(
        detail_df, StoragePath(warehouse.spark, output_path), period
    )


def publish_all_sites(
    detail_df: DataFrame, output_dir: StoragePath, period: Period
) -> Report:
    """Write a period's materialized request detail as the all-sites report."""
    name = f"{ALL_SITES_REPORT}_{period.key}"
    totals_df = volume.aggregate_request_totals(detail_df)
    side_tables = {
        "totals": totals_df.orderBy(volume.request_volume_order()),
        "top_pairs": volume.get_top_site_domains(totals_df, within=()),
        "summary": volume.summarize_requests(detail_df, within=()),
        "bands": volume.count_request_bands(totals_df, within=()),
    }
    sorted_df = volume.order_requests(detail_df)
    return Report(
        name,
        sorted_df,
        write_csv_if_not_empty(sorted_df, output_dir, name, side_tables),
    )


def run_top_sites_report(
    warehouse: Warehouse,
    output_path: str,
    period: Period | None = None,
    k: int = DEFAULT_TOP_K,
) -> Report:
    """Write all requests for the sites in the top ``k`` (site, domain) pairs by request count."""
    period = period or Period.of()
    name = f"top{k}_sites_requests_{period.key}"
    output_dir = StoragePath(warehouse.spark, output_path)
    all_sites_df = stored_detail(warehouse, period)
    detail_df = materialize(volume.get_top_site_detail(all_sites_df, k))
    side_tables = {
        "top_pairs": volume.get_top_site_domains(
            volume.aggregate_request_totals(all_sites_df), k, within=()
        ),
        "site_totals": volume.get_top_sites(detail_df, k, within=()),
        "summary": volume.summarize_requests(detail_df, within=()),
    }
    sorted_df = volume.order_requests(detail_df)
    return Report(
        name,
        sorted_df,
        write_csv_if_not_empty(sorted_df, output_dir, name, side_tables),
    )


def run_selected_sites_report(
    warehouse: Warehouse, output_path: str, selection: str, period: Period | None = None
) -> Report:
    """Write all requests for the sites at the selected ranks.

    ``selection`` is ``all``, ``top10`` or a list of ranks such as ``1,3,5``.
    """
    parsed_selection = Selection.parse(selection)
    period = period or Period.of()
    name = f"{SELECTED_SITES_REPORT}_{period.key}"
    output_dir = StoragePath(warehouse.spark, output_path)
    all_sites_df = stored_detail(warehouse, period)
    ranking_df = volume.rank_sites(volume.aggregate_request_totals(all_sites_df))
    n_ranks = ranking_df.count()
    if n_ranks == 0:
        return Report(name, all_sites_df, written=False)
    detail_df = materialize(
        filter_by_sites(
            all_sites_df, select_sites(ranking_df, parsed_selection.within(n_ranks))
        )
    )
    side_tables = {
        "ranking": ranking_df,
        "summary": volume.summarize_requests(detail_df, within=()),
        "top_sites": volume.get_top_sites(detail_df, within=()),
    }
    sorted_df = volume.order_requests(detail_df, by="site")
    return Report(
        name,
        sorted_df,
        write_csv_if_not_empty(sorted_df, output_dir, name, side_tables),
    )

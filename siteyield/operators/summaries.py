"""Summary aggregations shared by the request and visitor reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_DAY = ("report_date",)


def aggregate_by_site_and_domain(
    rows: DataFrame, within: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate each group to one row per distinct site and one per domain, in a single pass.

    The ``aggregates`` are populated only on the domain rows. Rolling up this result is cheaper
    than computing two distinct counts alongside other aggregates.
    """
    is_domain_row = F.grouping("site_id") == 1
    grouping_sets = [[*within, "site_id"], [*within, "domain"]]
    return rows.groupingSets(grouping_sets, *within, "site_id", "domain").agg(
        *(
            F.when(is_domain_row, aggregate).alias(name)
            for name, aggregate in aggregates.items()
        )
    )


def min_max_aggregates(
    metric: str, max_col: str, min_col: str | None = None
) -> list[Column]:
    """Build the ``max_domain``, ``max_<metric>``, ``min_domain`` and ``min_<metric>`` aggregates.

    Both columns hold counts, and ``min_col`` defaults to ``max_col``. Ties are broken by domain
    in ascending order, nulls last.
    """
    min_col = min_col or max_col

    def argmin_domain(value: Column) -> Column:
        sort_key = F.when(
            value.isNotNull(), F.struct(value, F.isnull("domain"), "domain")
        )
        return F.min(sort_key)["domain"]

    return [
        # Bitwise NOT reverses integer ordering and, unlike negation, can't overflow.
        argmin_domain(F.bitwise_not(max_col)).alias("max_domain"),
        F.max(max_col).alias(f"max_{metric}"),
        argmin_domain(F.col(min_col)).alias("min_domain"),
        F.min(min_col).alias(f"min_{metric}"),
    ]


def count_by_band(
    rows: DataFrame,
    value_col: str,
    bands: Mapping[str, int],
    output_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Count the rows in each band per group, including empty bands.

    ``bands`` maps each label to its inclusive lower bound, in ascending order.
    """
    cumulative_counts = [
        F.count_if(F.col(value_col) >= lower_bound) for lower_bound in bands.values()
    ]
    band_counts = [
        current - next_count
        for current, next_count in pairwise([*cumulative_counts, 0])
    ]
    band_structs = [
        F.struct(
            F.lit(band_no).alias("band_no"),
            F.lit(label).alias("band"),
            count.alias(output_col),
        )
        for band_no, (label, count) in enumerate(
            zip(bands, band_counts, strict=True), start=1
        )
    ]
    per_group = rows.groupBy(*within).agg(F.array(*band_structs).alias("bands"))
    return per_group.select(*within, F.inline("bands"))

"""Row filters written to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import local_instant
from siteyield.operators.joins import lookup_join
from siteyield.settings import DEFAULT_TIMEZONE, Period
from siteyield.sources.schemas import MEASURES, REQUESTS

# Placeholder site ID for records that could not be attributed to a real site.
UNATTRIBUTED_SITE = 0


def on_report_date(rows: DataFrame, day: date) -> DataFrame:
    """Keep the rows whose ``report_date`` is ``day``, regardless of snapshot time."""
    return rows.filter(F.col("report_date") == day)


def in_date_range(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Keep the rows whose ``report_date`` is between ``start`` and ``end``, inclusive."""
    return rows.filter(F.col("report_date").between(start.isoformat(), end.isoformat()))


def filter_by_local_day(
    rows: DataFrame,
    day: date,
    zone: str = DEFAULT_TIMEZONE,
    end_day: date | None = None,
) -> DataFrame:
    """Keep the rows whose snapshot was taken on a local ``day``, or from it through ``end_day``."""
    return filter_by_local_period(rows, "snapshot_ts", Period.of(day, end_day), zone)


def filter_by_local_period(
    rows: DataFrame, timestamp_column: str, period: Period, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Keep the rows whose ``timestamp_column`` falls within ``period`` in local time.

    The predicate is a range between two local midnights, because applying a function to the
    timestamp would prevent data skipping.
    """
    start_ts = local_instant(F.lit(period.start), zone)
    end_ts = local_instant(F.date_add(F.lit(period.end), 1), zone)
    return rows.filter(
        (F.col(timestamp_column) >= start_ts) & (F.col(timestamp_column) < end_ts)
    )


def filter_positive_requests(requests: DataFrame) -> DataFrame:
    """Keep the rows with a positive request count and a non-null ``report_date``."""
    return requests.filter(
        (F.col(MEASURES[REQUESTS]) > 0) & F.col("report_date").isNotNull()
    )


def filter_by_sites(
    rows: DataFrame, sites: DataFrame | Collection[int] | None = None
) -> DataFrame:
    """Keep the rows of the given sites, without duplicating any.

    ``None`` or an empty collection of IDs selects all sites.
    """
    if isinstance(sites, DataFrame):
        return lookup_join(
            rows, sites.select("site_id").distinct(), ["site_id"], "left_semi"
        )
    return rows.filter(F.col("site_id").isin(list(sites))) if sites else rows


def drop_unattributed_site(rows: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep the rows attributed to a real site, or all rows if ``enabled`` is false."""
    return rows.filter(F.col("site_id") != UNATTRIBUTED_SITE) if enabled else rows

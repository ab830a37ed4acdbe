"""The domains covered by a day's reports, cached between daily runs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from siteyield.operators.site_lists import (
    get_current_lists,
    get_latest_lists,
    listing_period,
    explode_site_lists,
)
from siteyield.session import materialize, memoize
from siteyield.settings import Period
from siteyield.sinks.parquet import write_table
from siteyield.sources.schemas import SITE_LISTS
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

SITE_LIST_CACHE_DIR = "_site_lists"


class ListedSites:
    """Each account's latest valid site list for a report on ``day``.

    ``remember`` caches the lists under ``out``. A run for a later day starts from that cache and
    reads responses incrementally, with a few days of overlap to pick up late arrivals. The full
    history is scanned only if there is no cache from an earlier day.
    """

    def __init__(self, warehouse: Warehouse, out: StoragePath, day: date):
        cache_dir = out / SITE_LIST_CACHE_DIR
        last_cached_day = max(
            (name for name in cache_dir.names() if name < str(day)), default=None
        )
        if last_cached_day:
            overlap_period = listing_period(date.fromisoformat(last_cached_day))
            incremental_period = Period(overlap_period.start, listing_period(day).end)
            cached_df = out.spark.read.parquet(str(cache_dir / last_cached_day))
            lists_df = get_latest_lists(
                warehouse.read(SITE_LISTS, incremental_period), cached_df
            )
        else:
            lists_df = get_current_lists(warehouse.read(SITE_LISTS), day)
        self._lists = materialize(lists_df)
        self.remember = memoize(partial(write_table, self._lists, cache_dir, str(day)))

    @property
    def domains(self) -> DataFrame:
        """Each ``account_id`` and ``domain``, with its position (``place``) in the site list."""
        return explode_site_lists(self._lists).select("account_id", "place", "domain")

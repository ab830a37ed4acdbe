"""Tables maintained by incremental batch upserts, without rescanning history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.functions.dates import local_instant
from siteyield.functions.numbers import to_currency
from siteyield.operators.batches import (
    arrival_week,
    compute_balanced_ranges,
    split_into_batches,
)
from siteyield.operators.joins import union_all
from siteyield.operators.responses import CALL_ORDER, get_latest_responses
from siteyield.operators.snapshots import last_snapshots
from siteyield.operators.visitors import DOMAIN_DAY_KEY, get_latest_day_items
from siteyield.settings import DEFAULT_RULE, AlertRule
from siteyield.sinks.stored_table import BatchId, StoredTable
from siteyield.sources.feeds import SITE_DAY_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from siteyield.sources.schemas import VISITOR_RESPONSES
from siteyield.sources.warehouse import Warehouse
from siteyield.storage import StoragePath

# An incremental batch ID encodes the batch's latest load time, then the row count of that load.
_MAX_ROWS_PER_LOAD = 10**15


class CurrentCosts:
    """The latest cost snapshot per site and day."""

    def __init__(self, spark: SparkSession, out: str, rule: AlertRule = DEFAULT_RULE):
        table_dir = StoragePath(spark, out) / "current_costs"
        self.table = StoredTable(table_dir, f"{SNAPSHOT_SCHEMA}, open_load bigint")
        self._rule = rule

    def merge(self, batch_id: BatchId, costs_df: DataFrame) -> None:
        """Upsert snapshot rows: newer snapshots replace older ones; rows of the same one are summed.

        Batches with string IDs may be merged in any order.
        """
        updates_df = costs_df.select(
            *SNAPSHOT_COLUMNS, F.lit(None).cast("bigint").alias("open_load")
        )
        self.table.merge(
            batch_id, updates_df, lambda df: last_snapshots(df, by=["open_load"])
        )

    def loaded_until(self) -> int | None:
        """Return the ``loaded_at`` high-water mark of :meth:`merge_arrivals`, in microseconds."""
        last_batch_id = self.table.last_number()
        return last_batch_id // _MAX_ROWS_PER_LOAD if last_batch_id >= 0 else None

    def merge_arrivals(self, costs_df: DataFrame) -> None:
        """Upsert the next snapshot rows, whose ``load`` time is at or after ``loaded_until``.

        More rows with the latest load time may still arrive, so that load is stored separately and
        replaced when the next batch includes it again.
        """
        load_counts_df = costs_df.groupBy("load").agg(
            F.sum(F.col("n_rows") + F.col("n_superseded")).alias("n")
        )
        min_load, max_load, n_latest_rows = load_counts_df.agg(
            F.min("load"), F.max("load"), F.max_by("n", "load")
        ).first()
        partitions = self.table.partitions_of(costs_df)
        existing_df = self.table.read(partitions).filter(
            ~F.col("open_load").eqNullSafe(min_load)
        )
        open_load = F.when(F.col("load") == max_load, F.col("load"))
        combined_df = union_all([existing_df, costs_df]).withColumn(
            "open_load", open_load
        )
        batch_id = max_load * _MAX_ROWS_PER_LOAD + n_latest_rows
        self.table.replace(
            batch_id, last_snapshots(combined_df, by=["open_load"]), partitions
        )

    def read(self) -> DataFrame:
        cost = to_currency(F.col("amount"), self._rule.cost_divisor).alias("cost")
        latest_df = last_snapshots(self.table.read())
        return latest_df.select(*SITE_DAY_KEY, "snapshot_second", "n_rows", cost)


class DailyVisitors:
    """One visitor count per domain and day, from the latest valid response that contains one."""

    _SCHEMA = "domain string, report_date date, visitors bigint, response_id bigint, fetched_at timestamp"

    def __init__(self, spark: SparkSession, out: str):
        self.table = StoredTable(
            StoragePath(spark, out) / "daily_visitors", self._SCHEMA
        )

    def merge(self, batch_id: BatchId, items_df: DataFrame) -> None:
        """Upsert the output of ``get_latest_day_items``. Older responses never replace a count."""
        updates_df = items_df.select(*DOMAIN_DAY_KEY, "visitors", *CALL_ORDER)
        self.table.merge(
            batch_id, updates_df, lambda df: get_latest_responses(df, DOMAIN_DAY_KEY)
        )

    def read(self) -> DataFrame:
        return self.table.read()


def run_cost_upsert(
    warehouse: Warehouse, out: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Upsert rows loaded since the last run, one UTC week at a time, and return the table.

    The scan skips rows before the high-water mark, so rows must arrive in ``loaded_at`` order.
    """
    costs_df = warehouse.costs(zone=rule.zone)
    current_costs = CurrentCosts(warehouse.spark, out, rule)
    if (high_water_mark := current_costs.loaded_until()) is not None:
        costs_df = costs_df.filter(
            F.col("loaded_at") >= F.timestamp_micros(F.lit(high_water_mark))
        )
    updates_df = costs_df.withColumns(
        {"week": arrival_week(), "load": F.unix_micros("loaded_at")}
    )
    batches = split_into_batches(
        last_snapshots(updates_df, by=["week", "load"]), "week"
    )
    for week_start in sorted(batches):
        current_costs.merge_arrivals(batches[week_start])
    return current_costs.read()


def run_visitors_upsert(
    warehouse: Warehouse, out: str, since: date | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert responses fetched on or after ``since`` (default: all), in batches by ascending ID.

    Merging a response is idempotent, so runs may cover overlapping dates. Returns the table.
    """
    responses_df = warehouse.read(VISITOR_RESPONSES)
    daily_visitors = DailyVisitors(warehouse.spark, out)
    if since:
        responses_df = responses_df.filter(
            F.col("fetched_at") >= local_instant(F.lit(since))
        )
    n_rows = responses_df.count()
    id_ranges = compute_balanced_ranges(responses_df.select("response_id"), n_batches)
    lower_bound_flags = (
        (F.col("response_id") >= min_id).cast("int") for min_id, _ in id_ranges
    )
    batched_df = responses_df.withColumn("batch", sum(lower_bound_flags, F.lit(0)))
    batches = split_into_batches(
        get_latest_day_items(batched_df, by=["batch"]), "batch"
    )
    for batch_number in sorted(batches, key=int):
        min_id, max_id = id_ranges[int(batch_number) - 1]
        # Response IDs are not chronological, so an already merged range can gain responses.
        # Including the total row count in the batch ID makes it a new batch in that case.
        daily_visitors.merge(
            f"ids {min_id} to {max_id} of {n_rows}", batches[batch_number]
        )
    return daily_visitors.read()

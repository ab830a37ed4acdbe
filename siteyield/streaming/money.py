"""Streaming jobs over the cost and revenue snapshots."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteyield.functions.dates import SECONDS_PER_DAY, to_local_date, seconds_between
from siteyield.functions.numbers import to_currency
from siteyield.operators.alerts import ALERT_SCHEMA, low_revenue_alert, round_alerts
from siteyield.operators.batches import repartition_by_row_count
from siteyield.operators.intraday import detect_intraday_warnings
from siteyield.operators.joins import union_all, semi_join_on_keys, anti_join_on_keys
from siteyield.operators.snapshots import last_snapshots, snapshot_totals
from siteyield.settings import DEFAULT_RULE, AlertRule
from siteyield.sinks.parquet import write_table
from siteyield.sinks.stored_table import StoredTable
from siteyield.sources.feeds import (
    SITE_DAY_KEY,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    to_cost_snapshots,
    to_revenue_snapshots,
)
from siteyield.sources.schemas import COSTS, REVENUE
from siteyield.streaming.job import StreamJob

_SNAPSHOT_KEY = [*SITE_DAY_KEY, "snapshot_second"]


def union_snapshot_feeds(costs: DataFrame, revenue: DataFrame, zone: str) -> DataFrame:
    """Union the cost and revenue snapshots, with an ``is_cost`` flag to identify the feed."""
    return union_all(
        [
            to_cost_snapshots(costs, zone).withColumn("is_cost", F.lit(True)),
            to_revenue_snapshots(revenue).withColumn("is_cost", F.lit(False)),
        ]
    )


def _split_by_feed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("is_cost")), rows.filter(~F.col("is_cost"))


def _shift_days(days: set[str], offsets: range) -> set[str]:
    return {
        str(date.fromisoformat(day) + timedelta(days=n))
        for day in days
        for n in offsets
    }


def _replace_site_day_results(
    table: StoredTable,
    batch_id: int,
    new_results: DataFrame,
    days: set[str],
    site_days: DataFrame,
) -> None:
    """Overwrite the results for the given site days, clearing any that have no new results."""
    unaffected = anti_join_on_keys(table.read(days), site_days)
    table.replace(batch_id, new_results.unionByName(unaffected), days)


class RefreshAlerts(StreamJob):
    """Maintains each day's low-revenue alerts, and retracts those that late data clears."""

    sources = (COSTS, REVENUE)

    def __init__(self, spark: SparkSession, out: str, rule: AlertRule = DEFAULT_RULE):
        super().__init__(spark, out)
        self._rule = rule
        # Alerts only need the latest snapshot per domain, for both totals and labels.
        self.snapshots = StoredTable(
            self.out / "last_snapshots",
            f"{SNAPSHOT_SCHEMA}, is_cost boolean, domain string",
            combine=partial(last_snapshots, by=["is_cost", "domain"]),
            key=[*SITE_DAY_KEY, "is_cost", "domain"],
            sort_by=["is_cost"],
        )
        self.alerts = StoredTable(self.out / "alerts", ALERT_SCHEMA)

    def prepare(self, costs: DataFrame, revenue: DataFrame) -> DataFrame:
        rows = union_snapshot_feeds(costs, revenue, self._rule.zone)
        return rows.select(*SNAPSHOT_COLUMNS, "is_cost", "domain")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        lookback = max(self._rule.lookback_days, 1)
        days = _shift_days(self.snapshots.append(batch_id, rows), range(lookback))
        affected_date = F.explode(
            F.sequence("report_date", F.date_add("report_date", lookback - 1))
        )
        site_days = self.snapshots.last_written().select(
            "site_id", affected_date.alias("report_date")
        )
        days_to_scan = _shift_days(days, range(1 - lookback, 1))
        costs, revenue = _split_by_feed(self.snapshots.uncombined(days_to_scan))
        costs = semi_join_on_keys(costs, site_days)
        # A site's other days are only needed to look up its label when there is a lookback.
        revenue = semi_join_on_keys(
            revenue, site_days[["site_id"]] if lookback > 1 else site_days
        )
        # The alert query merges partial sums itself, so partition each feed by its first grouping key.
        n_rows = self.snapshots.count_stored(days_to_scan)
        costs = repartition_by_row_count(costs, _SNAPSHOT_KEY, n_rows)
        revenue = repartition_by_row_count(revenue, [*_SNAPSHOT_KEY, "domain"], n_rows)
        alerts = low_revenue_alert(costs, revenue, self._rule)
        _replace_site_day_results(
            self.alerts, batch_id, round_alerts(alerts), days, site_days
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class IntradayWarnings(StreamJob):
    """Raises same-day warnings. A late snapshot can change a warning's time or retract it."""

    sources = (COSTS, REVENUE)

    def __init__(self, spark: SparkSession, out: str, rule: AlertRule = DEFAULT_RULE):
        super().__init__(spark, out)
        self._rule = rule
        self.snapshots = StoredTable(
            self.out / "snapshots",
            f"{SNAPSHOT_SCHEMA}, is_cost boolean",
            combine=partial(snapshot_totals, by=["is_cost"]),
            key=[*SITE_DAY_KEY, "is_cost", "snapshot_second"],
            sort_by=["is_cost"],
        )
        self.warnings = StoredTable(
            self.out / "warnings",
            "site_id bigint, report_date date, warned_at timestamp, "
            "cost_so_far double, revenue_so_far double",
        )

    def prepare(self, costs: DataFrame, revenue: DataFrame) -> DataFrame:
        return union_snapshot_feeds(costs, revenue, self._rule.zone).select(
            *SNAPSHOT_COLUMNS, "is_cost"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        days = self.snapshots.append(batch_id, rows)
        site_days = self.snapshots.last_written().select(SITE_DAY_KEY)
        # The warning query merges each snapshot's partial sums itself, within these partitions.
        n_rows = self.snapshots.count_stored(days)
        stored = repartition_by_row_count(
            self.snapshots.uncombined(days, site_days), _SNAPSHOT_KEY, n_rows
        )
        warnings = detect_intraday_warnings(*_split_by_feed(stored), self._rule)
        _replace_site_day_results(self.warnings, batch_id, warnings, days, site_days)

    def result(self) -> DataFrame:
        return self.warnings.read()


class LatestRevenue(StreamJob):
    """Maintains the latest revenue per site and day.

    The site days that a micro-batch changed are published as Parquet in ``changes/batch=<n>``.
    """

    sources = (REVENUE,)

    def __init__(self, spark: SparkSession, out: str, rule: AlertRule = DEFAULT_RULE):
        super().__init__(spark, out)
        self._rule = rule
        self.snapshots = StoredTable(
            self.out / "last_snapshots",
            SNAPSHOT_SCHEMA,
            combine=last_snapshots,
            key=SITE_DAY_KEY,
        )
        self.changes = self.out / "changes"

    def prepare(self, revenue: DataFrame) -> DataFrame:
        return to_revenue_snapshots(revenue).select(SNAPSHOT_COLUMNS)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        days = self.snapshots.append(batch_id, rows)
        changed = self.snapshots.read(
            days, self.snapshots.last_written().select(SITE_DAY_KEY)
        )
        write_table(self._in_currency(changed), self.changes, f"batch={batch_id}")

    def result(self) -> DataFrame:
        return self._in_currency(self.snapshots.read())

    def _in_currency(self, snapshots: DataFrame) -> DataFrame:
        revenue = to_currency(F.col("amount"), self._rule.revenue_divisor).alias(
            "revenue"
        )
        return snapshots.select(
            *SITE_DAY_KEY, "snapshot_second", "n_rows", revenue, "n_superseded"
        )


class CostFeedSilences(StreamJob):
    """Detects gaps of more than a day between a site's cost snapshots.

    Such a gap cannot fit within one UTC day, so only the first and last snapshot times per site and
    day are stored. Gaps occur between those days, or after the last snapshot if it is more than a
    day before ``as_of``, which defaults to the time the result is read.
    """

    sources = (COSTS,)

    def __init__(self, spark: SparkSession, out: str, as_of: datetime | None = None):
        super().__init__(spark, out)
        self._as_of = as_of
        self.active_days = StoredTable(
            self.out / "active_days",
            "site_id bigint, day date, first_seen timestamp, last_seen timestamp",
            partition_by="day",
            combine=_aggregate_first_last_seen,
        )

    def prepare(self, costs: DataFrame) -> DataFrame:
        snapshot_ts = F.col("snapshot_second")
        seen = to_cost_snapshots(costs).select(
            "site_id", to_local_date(snapshot_ts, "UTC"), snapshot_ts, snapshot_ts
        )
        return seen.toDF("site_id", "day", "first_seen", "last_seen")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.active_days.append(batch_id, rows)

    def result(self) -> DataFrame:
        now = F.lit(self._as_of) if self._as_of else F.current_timestamp()
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy("site_id").orderBy("day")
        )
        gap_seconds = seconds_between("last_seen", F.coalesce("resumed_at", now))
        return (
            self.active_days.read()
            .select("site_id", "last_seen", resumed_at.alias("resumed_at"))
            .withColumn("silent_seconds", gap_seconds)
            .filter(F.col("silent_seconds") > SECONDS_PER_DAY)
        )


def _aggregate_first_last_seen(seen: DataFrame) -> DataFrame:
    return seen.groupBy("site_id", "day").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )

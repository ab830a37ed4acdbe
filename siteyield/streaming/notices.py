"""Scheduled streaming job that sends each morning's alerts once, plus corrections for late data."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.operators.batches import repartition_by_row_count
from siteyield.operators.joins import semi_join_on_keys
from siteyield.operators.messages import notice_digest
from siteyield.operators.notices import (
    NOTICE_COLUMNS,
    NOTICE_SCHEMA,
    build_alert_notices,
    first_check_date,
    label_notices,
)
from siteyield.operators.snapshots import last_snapshots
from siteyield.session import materialize
from siteyield.settings import DEFAULT_RULE, MORNING_RUN_HOUR, AlertRule, Period
from siteyield.sinks.stored_table import StoredTable
from siteyield.sources.feeds import SITE_DAY_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from siteyield.sources.schemas import COSTS, REVENUE
from siteyield.streaming.job import StreamJob
from siteyield.streaming.money import union_snapshot_feeds


class AlertNotices(StreamJob):
    """Checks all earlier days each morning, and emits a notice for each raised or retracted alert.

    Checks run from ``first_day`` (default: the latest morning) to ``last_day`` (default: no end).
    A check is due once ``clock`` has passed its scheduled hour and the stream has processed every
    file that had arrived by then. Results therefore don't depend on file order or micro-batch
    boundaries, and a stalled feed doesn't block checks. A row that arrives too late for its check
    is included in the next one. A missing ``loaded_at`` defaults to the processing time.

    If ``destination`` is set, each check that produces notices writes one message to ``outbox``.
    """

    sources = (COSTS, REVENUE)

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        rule: AlertRule = DEFAULT_RULE,
        first_day: date | None = None,
        last_day: date | None = None,
        destination: str | None = None,
        mentions: str | None = None,
        clock: Callable[[], datetime] = partial(datetime.now, UTC),
    ):
        super().__init__(spark, out)
        if first_day and last_day and first_day > last_day:
            raise ValueError(
                f"the checks start on {first_day}, after their end on {last_day}"
            )
        self._rule, self._clock = rule, clock
        self._first_day = first_day
        self._last_day = last_day
        self._destination = destination
        self._mentions = mentions
        self.snapshots = StoredTable(
            self.out / "last_snapshots",
            f"{SNAPSHOT_SCHEMA}, is_cost boolean, domain string, notice_date date",
            combine=partial(last_snapshots, by=["is_cost", "domain", "notice_date"]),
            key=[*SITE_DAY_KEY, "is_cost", "domain", "notice_date"],
        )
        self.to_judge = StoredTable(
            self.out / "to_judge",
            "site_id bigint, report_date date, notice_date date",
            partition_by="notice_date",
            combine=lambda site_days: site_days.distinct(),
        )
        # This table's batch ID is the date ordinal of the last check in the batch.
        self.notices = StoredTable(
            self.out / "notices", f"{NOTICE_SCHEMA}, domain string"
        )
        self.outbox = self.out / "outbox"

    def prepare(self, costs: DataFrame, revenue: DataFrame) -> DataFrame:
        rows = union_snapshot_feeds(costs, revenue, self._rule.zone)
        loaded_at = F.current_timestamp()
        if "loaded_at" in rows.columns:
            loaded_at = F.coalesce("loaded_at", loaded_at)
        notice_date = first_check_date(loaded_at, self._rule.zone).alias("notice_date")
        return rows.select(*SNAPSHOT_COLUMNS, "is_cost", "domain", notice_date)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.snapshots.append(batch_id, _clamp_notice_date(rows, self._next_check()))
        self.to_judge.append(
            batch_id, self.snapshots.last_written().select(*SITE_DAY_KEY, "notice_date")
        )

    def result(self) -> DataFrame:
        return self.notices.read().select(NOTICE_COLUMNS)

    def run(
        self,
        input_dir: str,
        every: str | None = None,
        max_files: Mapping[str, int] | None = None,
        stored_names: Mapping[str, str] | None = None,
    ) -> None:
        """Process the available files and run any due checks, once or at an interval.

        Checks run between streaming queries, because no micro-batch is triggered without new files.
        """
        poll_seconds = every and _interval_to_seconds(self.spark, every)
        self._announce()
        while True:
            now = self._clock()
            super().run(input_dir, None, max_files, stored_names)
            if check_period := self._due(now):
                self._check(check_period)
                self._announce()
            if not every:
                return
            time.sleep(poll_seconds)

    def _next_check(self) -> date:
        return date.fromordinal(max(self.notices.last_number() + 1, 1))

    def _due(self, now: datetime) -> Period | None:
        local_now = now.astimezone(ZoneInfo(self._rule.zone))
        end = min(
            (local_now - timedelta(hours=MORNING_RUN_HOUR)).date(),
            self._last_day or date.max,
        )
        is_first_run = self.notices.last_number() < 0
        start = max(
            self._first_day or (end if is_first_run else date.min), self._next_check()
        )
        return Period(start, end) if start <= end else None

    def _check(self, check_period: Period) -> None:
        """Run all checks in the period in one pass, evaluating only the site days with new data."""
        start = str(self._next_check())
        end = str(check_period.end)
        lookback = self._rule.lookback_days
        pending_partitions = {
            day for day in self.to_judge.partitions() if start <= day <= end
        }
        site_days = materialize(
            self.to_judge.read(pending_partitions).select(SITE_DAY_KEY)
        )
        days = self.snapshots.partitions_of(site_days)
        lookback_periods = [
            Period.of(date.fromisoformat(day)).with_lookback(lookback) for day in days
        ]
        days_to_scan = {
            str(day) for period in lookback_periods for day in period.days()
        }
        stored = self.snapshots.read(days_to_scan, site_days.select("site_id"))
        visible = _clamp_notice_date(
            stored.filter(F.col("notice_date") <= check_period.end), check_period.start
        )
        n_rows = self.snapshots.count_stored(days_to_scan)
        to_evaluate = repartition_by_row_count(
            semi_join_on_keys(visible, site_days), SITE_DAY_KEY, n_rows
        )
        notices = build_alert_notices(to_evaluate, self.notices.read(days), self._rule)
        self.notices.append(
            check_period.end.toordinal(), label_notices(notices, visible, lookback)
        )

    def _announce(self) -> None:
        """Publish the latest checks' messages to the outbox exactly once, even after a failed attempt.

        Messages are staged in a drafts directory that is created atomically and never removed. Each
        moves to the outbox by a rename, so none is written again after the relay has consumed it.
        """
        drafts_dir = self.out / "_drafts"
        batch_name = str(self.notices.last_number())
        if not (self._destination and self.notices.partitions()):
            (drafts_dir / batch_name).make_folder()
        if not (drafts_dir / batch_name).exists():
            messages = notice_digest(
                self.notices.last_written(), self._destination, self._mentions
            )
            with drafts_dir.staging() as staging:
                messages.write.partitionBy("notice_date").json(
                    str(staging / batch_name)
                )
                drafts_dir.publish(staging / batch_name, batch_name)
        if self._destination:
            self.outbox.publish_partitions(
                drafts_dir / batch_name, "notice_date", covered=()
            )


def _clamp_notice_date(rows: DataFrame, min_date: date) -> DataFrame:
    lower_bound = F.lit(min_date.isoformat()).cast("date")
    return rows.withColumn("notice_date", F.greatest("notice_date", lower_bound))


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    return spark.range(1).select(F.unix_millis(epoch_plus_interval)).first()[0] / 1_000

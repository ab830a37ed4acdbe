"""Streaming jobs over the analytics service's API responses.

A response can be delivered twice, with any delay in between. Duplicates are identical, so they
share a fetch day, and deduplication only needs to scan that day's partition.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.functions.dates import to_local_date
from siteyield.functions.payloads import HTTP_OK, visitors_in_period
from siteyield.operators.joins import union_all
from siteyield.operators.visitors import decode_responses, is_valid_response
from siteyield.session import materialize, run_concurrently
from siteyield.sinks.stored_table import StoredTable
from siteyield.sources.schemas import VISITOR_RESPONSES
from siteyield.streaming.job import StreamJob

# HTTP status codes for an expired token and for rate limiting.
DENIED_STATUSES = (401, 403)
THROTTLED_STATUS = 429


def _with_fetch_day(responses: DataFrame) -> DataFrame:
    return responses.withColumn("fetch_day", to_local_date("fetched_at", "UTC"))


def _filter_new_responses(table: StoredTable, responses: DataFrame) -> DataFrame:
    existing = table.read(table.partitions_of(responses))
    return responses.join(existing, "response_id", "left_anti")


class VisitorDecode(StreamJob):
    """Deduplicates responses, stores valid ones with their parsed items, and quarantines the rest."""

    sources = (VISITOR_RESPONSES,)

    _CALL = (
        "response_id bigint, domain string, period_kind string, start_date date, end_date date, "
        "metric_names string, page_filter string, fetched_at timestamp, fetch_day date, "
        "verdict string"
    )
    _ITEM = (
        "struct<date: string, visitors: bigint, pageviews: bigint, bounce_rate: double>"
    )

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.good = StoredTable(
            self.out / "good", f"{self._CALL}, items array<{self._ITEM}>", "fetch_day"
        )
        self.quarantine = StoredTable(
            self.out / "quarantine",
            f"{self._CALL}, http_status int, body string",
            "fetch_day",
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        decoded = decode_responses(_with_fetch_day(responses))
        return decoded.withColumn("body", F.when(~is_valid_response(), F.col("body")))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        def append_new_responses(table: StoredTable, responses: DataFrame) -> None:
            table.append(batch_id, _filter_new_responses(table, responses))

        deduplicated = materialize(rows.distinct())
        run_concurrently(
            self.spark,
            [
                partial(
                    append_new_responses,
                    self.good,
                    deduplicated.filter(is_valid_response()),
                ),
                partial(
                    append_new_responses,
                    self.quarantine,
                    deduplicated.filter(~is_valid_response()),
                ),
            ],
        )

    def result(self) -> DataFrame:
        return union_all([self.good.read(), self.quarantine.read()]).select(
            "response_id",
            "domain",
            "verdict",
            F.array_size("items").alias("n_items"),
            visitors_in_period(F.col("items")).alias("visitors"),
        )


class FetchHealth(StreamJob):
    """Counts failed API calls in sliding windows. Reports show these calls as zero visitors."""

    sources = (VISITOR_RESPONSES,)

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, out)
        self._window = F.window("fetched_at", length, slide)
        self.calls = StoredTable(
            self.out / "calls", "response_id bigint, fetch_day date", "fetch_day"
        )
        self.windows = StoredTable(
            self.out / "windows",
            "month date, window_start timestamp, n_calls bigint, n_failed bigint, "
            "n_denied bigint, n_throttled bigint, n_unanswered bigint",
            partition_by="month",
            combine=_sum_by_window,
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return _with_fetch_day(
            responses.select("response_id", "fetched_at", "http_status")
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        status = F.col("http_status")
        conditions = {
            "n_calls": F.lit(True),
            "n_failed": ~status.eqNullSafe(HTTP_OK),
            "n_denied": status.isin(*DENIED_STATUSES),
            "n_throttled": status == THROTTLED_STATUS,
            "n_unanswered": status.isNull(),
        }
        new_calls = materialize(_filter_new_responses(self.calls, rows.distinct()))
        counts = (
            new_calls.groupBy(self._window["start"].alias("window_start"))
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
            .withColumn("month", F.trunc(to_local_date("window_start", "UTC"), "month"))
        )
        # Write the counts first: if the batch is retried, stored calls are dropped as duplicates.
        self.windows.append(batch_id, counts)
        self.calls.append(batch_id, new_calls)

    def result(self) -> DataFrame:
        windows = self.windows.read().drop("month")
        return windows.withColumn("failure_rate", F.col("n_failed") / F.col("n_calls"))


def _sum_by_window(counts: DataFrame) -> DataFrame:
    group_cols = ["month", "window_start"]
    sums = (
        F.sum(name).alias(name) for name in counts.columns if name not in group_cols
    )
    return counts.groupBy(group_cols).agg(*sums)

"""Streaming jobs over the ad requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.functions.dates import daily_run_cutoff
from siteyield.operators.filters import filter_positive_requests
from siteyield.operators.joins import union_all
from siteyield.operators.responses import CALL_ORDER
from siteyield.operators.traffic import traffic_ratios
from siteyield.operators.visitors import DOMAIN_DAY_KEY, get_single_day_totals
from siteyield.operators.volume import DETAIL_KEY, DETAIL_SCHEMA
from siteyield.settings import DEFAULT_TIMEZONE
from siteyield.sinks.stored_table import StoredTable
from siteyield.sources.schemas import MEASURES, REQUESTS, VISITOR_RESPONSES
from siteyield.streaming.job import StreamJob


class RequestTotals(StreamJob):
    """Maintains daily request totals by detail key, and the count loaded after the morning run."""

    sources = (REQUESTS,)

    def __init__(self, spark: SparkSession, out: str, zone: str = DEFAULT_TIMEZONE):
        super().__init__(spark, out)
        self._zone = zone
        self.totals = StoredTable(
            self.out / "totals",
            f"{DETAIL_SCHEMA}, late_requests bigint",
            combine=_sum_by_detail_key,
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        request_count = F.col(MEASURES[REQUESTS])
        is_late = F.col("loaded_at") >= daily_run_cutoff("report_date", self._zone)
        return filter_positive_requests(requests).select(
            *DETAIL_KEY,
            request_count.alias("total_requests"),
            F.when(is_late, request_count).otherwise(0).alias("late_requests"),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.totals.append(batch_id, rows)

    def result(self) -> DataFrame:
        return self.totals.read()


class TrafficRatios(StreamJob):
    """Maintains requests per visitor by domain. Each join side is stored until the other arrives."""

    sources = (REQUESTS, VISITOR_RESPONSES)

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self.sides = StoredTable(
            self.out / "sides",
            "domain string, report_date date, total_requests bigint, "
            "answer struct<fetched_at: timestamp, response_id: bigint, visitors: bigint>",
            combine=_merge_requests_and_visitors,
        )

    def prepare(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        valid_requests = filter_positive_requests(requests).filter(
            F.col("domain").isNotNull()
        )
        response_struct = F.struct(*CALL_ORDER, "visitors").alias("answer")
        return union_all(
            [
                valid_requests.select(
                    *DOMAIN_DAY_KEY, F.col(MEASURES[REQUESTS]).alias("total_requests")
                ),
                get_single_day_totals(responses).select(
                    *DOMAIN_DAY_KEY, response_struct
                ),
            ]
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.sides.append(batch_id, rows)

    def result(self) -> DataFrame:
        merged = self.sides.read().select(
            *DOMAIN_DAY_KEY, "total_requests", "answer.visitors"
        )
        return merged.dropna(subset=["total_requests", "visitors"]).withColumns(
            traffic_ratios()
        )


def _sum_by_detail_key(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("total_requests", "late_requests"))
    return rows.groupBy(DETAIL_KEY).agg(*sums)


def _merge_requests_and_visitors(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DOMAIN_DAY_KEY).agg(
        F.sum("total_requests").alias("total_requests"), F.max("answer").alias("answer")
    )

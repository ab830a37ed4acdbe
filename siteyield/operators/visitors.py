"""Visitor counts from raw time-series API responses.

Response bodies are decoded before any shuffle, so only the extracted values are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions import payloads
from siteyield.functions.dates import date_key, date_range, parse_day
from siteyield.functions.numbers import coalesce_zero, safe_ratio, to_decimal_count
from siteyield.operators.ranking import DEFAULT_TOP_K, get_top_k
from siteyield.operators.responses import (
    CALL_ORDER,
    get_latest_responses,
    with_decoded_fields,
)
from siteyield.operators.summaries import PER_DAY, count_by_band, min_max_aggregates
from siteyield.settings import Period

DOMAIN_DAY_KEY = ["domain", "report_date"]

# The API's two call types: a single day, or an arbitrary date range.
DAY_CALL = "day"
PERIOD_CALL = "custom"

ENGAGEMENT_METRICS = "visitors,pageviews,bounce_rate"

# Daily visitor bands, mapping each label to its inclusive lower bound.
VISITOR_BANDS = {
    "0 visitors": 0,
    "1 - 100": 1,
    "101 - 1K": 101,
    "1K - 10K": 1_001,
    "10K+": 10_001,
}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode the response bodies, adding ``verdict`` and typed ``items`` columns."""
    return with_decoded_fields(
        responses, payloads.decode_series(F.col("http_status"), F.col("body"))
    )


def is_valid_response() -> Column:
    """Check that a decoded response succeeded and all its items have a date and a count."""
    return F.col("verdict") == payloads.VERDICT_GOOD


def _filter_whole_domain_calls(responses: DataFrame, period_kind: str) -> DataFrame:
    return responses.filter(
        (F.col("period_kind") == period_kind) & F.col("page_filter").isNull()
    )


def explode_visitor_series(responses: DataFrame) -> DataFrame:
    """Explode valid period calls, for whole domains or pages, into one typed row per item."""
    call_cols = ["response_id", "domain", "page_filter"]
    valid_calls = decode_responses(
        responses.filter(F.col("period_kind") == PERIOD_CALL)
    ).filter(is_valid_response())
    return (
        valid_calls.select(*call_cols, F.posexplode("items").alias("index", "item"))
        .select(
            "response_id",
            (F.col("index") + 1).alias("place"),
            "domain",
            "page_filter",
            parse_day(F.substring("item.date", 1, len("YYYY-MM-DD"))).alias(
                "report_date"
            ),
            "item.visitors",
        )
        .distinct()
    )


def get_period_visitors(responses: DataFrame) -> DataFrame:
    """Return visitors per domain and requested period from the latest call, even if it failed.

    ``visitors`` is null for a valid response whose sum overflows 64 bits.
    """
    calls = decode_responses(_filter_whole_domain_calls(responses, PERIOD_CALL))
    call_counts = calls.withColumn(
        "visitors", payloads.visitors_in_period(F.col("items"))
    )
    return _get_latest_counts(
        call_counts, ["domain", "start_date", "end_date"], is_valid_response()
    )


def get_day_call_counts(responses: DataFrame) -> DataFrame:
    """Return visitors per domain and day from the latest day call, even if it failed."""
    calls = decode_responses(_filter_whole_domain_calls(responses, DAY_CALL))
    visitors = payloads.visitors_on_day(F.col("items"), F.col("report_date"))
    call_counts = calls.withColumnRenamed("start_date", "report_date").withColumn(
        "visitors", visitors
    )
    return _get_latest_counts(
        call_counts, DOMAIN_DAY_KEY, F.col("visitors").isNotNull()
    )


def _get_latest_counts(
    calls: DataFrame, key_cols: list[str], fetch_ok: Column
) -> DataFrame:
    visitors = payloads.visitors_or_zero(fetch_ok, F.col("visitors"))
    counts = calls.select(
        *key_cols, *CALL_ORDER, visitors.alias("visitors"), fetch_ok.alias("fetch_ok")
    )
    return get_latest_responses(counts, key_cols).drop(*CALL_ORDER)


def get_single_day_totals(responses: DataFrame) -> DataFrame:
    """Return ``visitors`` for every valid whole-domain period call that covers a single day."""
    calls = _filter_whole_domain_calls(responses, PERIOD_CALL)
    valid_calls = decode_responses(
        calls.filter(F.col("start_date") == F.col("end_date"))
    ).filter(is_valid_response())
    return valid_calls.select(
        "domain",
        F.col("start_date").alias("report_date"),
        *CALL_ORDER,
        payloads.visitors_in_period(F.col("items")).alias("visitors"),
    )


def get_daily_visitors(responses: DataFrame) -> DataFrame:
    """Return the latest single-day total per domain and day, for joining with ad requests."""
    return get_latest_responses(get_single_day_totals(responses), DOMAIN_DAY_KEY).drop(
        *CALL_ORDER
    )


def filter_overlapping_calls(responses: DataFrame, period: Period) -> DataFrame:
    """The calls that asked about at least one day of a period."""
    start = F.col("start_date")
    end = F.col("end_date")
    return responses.filter(
        (start <= period.end) & (end >= period.start) & (start <= end)
    )


def explode_covered_days(calls: DataFrame, period: Period) -> DataFrame:
    """Explode ``filter_overlapping_calls`` output to one row per covered day of ``period``."""
    overlap_start = F.greatest("start_date", F.lit(period.start))
    overlap_end = F.least("end_date", F.lit(period.end))
    return calls.withColumn(
        "report_date", F.explode(date_range(overlap_start, overlap_end))
    )


def get_visitors_by_item_date(responses: DataFrame, period: Period) -> DataFrame:
    """Return visitors per domain and day of ``period`` from the latest valid period call covering it.

    The count is the sum of that call's items for the day, including hourly and duplicate items.
    """
    calls = decode_responses(
        filter_overlapping_calls(
            _filter_whole_domain_calls(responses, PERIOD_CALL), period
        )
    )
    date_prefix = date_key(F.col("report_date"))
    visitors = payloads.visitors_in_period(
        F.filter("items", lambda item: item["date"].startswith(date_prefix))
    )
    call_days = explode_covered_days(calls.filter(is_valid_response()), period)
    counts = call_days.select(*DOMAIN_DAY_KEY, *CALL_ORDER, visitors.alias("visitors"))
    return get_latest_responses(counts, DOMAIN_DAY_KEY).drop(*CALL_ORDER)


def get_latest_day_items(responses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first item per domain, day and ``by`` columns from the latest valid call with one.

    Calls of any type and length are included. Page-filtered calls and hourly items are excluded.
    """
    valid_calls = decode_responses(
        responses.filter(F.col("page_filter").isNull())
    ).filter(is_valid_response())
    items = (
        valid_calls.select(
            "domain", *by, *CALL_ORDER, F.posexplode("items").alias("index", "item")
        )
        .select("domain", *by, *CALL_ORDER, "index", "item.*")
        .withColumn("report_date", parse_day(F.col("date")))
        .filter(F.col("report_date").isNotNull())
        .drop("lacks_date", "date")
    )
    return get_latest_responses(
        items, [*DOMAIN_DAY_KEY, *by], tie_break=[-F.col("index")]
    ).drop("index")


def compute_visitor_engagement(responses: DataFrame) -> DataFrame:
    """Compute page views per visitor and the visitor-weighted bounce rate for each domain."""
    items = get_latest_day_items(
        _filter_whole_domain_calls(responses, PERIOD_CALL).filter(
            F.col("metric_names") == ENGAGEMENT_METRICS
        )
    )
    visitors = F.col("visitors")
    bounce_rate = F.col("bounce_rate")
    pageviews = coalesce_zero(F.sum("pageviews"))
    visitors_with_rate = F.sum(F.when(bounce_rate.isNotNull(), visitors))
    return items.groupBy("domain").agg(
        F.count("*").alias("n_days"),
        F.sum(visitors).alias("visitors"),
        pageviews.alias("pageviews"),
        safe_ratio(pageviews, F.sum(visitors)).alias("views_per_visitor"),
        safe_ratio(F.sum(bounce_rate * visitors), visitors_with_rate).alias(
            "bounce_rate"
        ),
    )


def fill_listed_domain_days(
    counts: DataFrame, listed_domains: DataFrame, period: Period
) -> DataFrame:
    """Return ``counts`` for every listed domain and day, filling missing rows with 0 visitors."""
    report_date = F.explode(F.lit(period.days())).alias("report_date")
    expected_keys = (
        listed_domains.select("domain").distinct().select("domain", report_date)
    )
    return expected_keys.join(counts, DOMAIN_DAY_KEY, "left").withColumn(
        "visitors", coalesce_zero("visitors")
    )


def visitors_report(
    responses: DataFrame, listed_domains: DataFrame, day: date
) -> DataFrame:
    """Report a day's visitors per listed domain. Failed or missing calls give 0 and are flagged."""
    counts = fill_listed_domain_days(
        get_day_call_counts(responses), listed_domains, Period.of(day)
    )
    return counts.fillna({"fetch_ok": False})


def summarize_visitors(counts: DataFrame) -> DataFrame:
    """Compute daily summary statistics across domains, including those with 0 visitors."""
    visitors = F.col("visitors")
    return counts.groupBy("report_date").agg(
        F.count("*").alias("n_domains"),
        F.sum(to_decimal_count(visitors)).alias("total_visitors"),
        F.avg(visitors).alias("mean_visitors"),
        F.count_if(visitors == 0).alias("n_zero"),
        F.count_if(visitors > 1_000).alias("n_over_1000"),
        *min_max_aggregates("visitors", "visitors"),
    )


def count_visitor_bands(counts: DataFrame) -> DataFrame:
    """Count the domains in each visitor band per day."""
    return count_by_band(counts, "visitors", VISITOR_BANDS, "n_domains", PER_DAY)


def get_top_visitor_domains(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` domains by visitors for each day."""
    domain_visitors = counts.select(*DOMAIN_DAY_KEY, "visitors")
    return get_top_k(domain_visitors, [F.desc("visitors"), "domain"], k, PER_DAY)

"""Extract each analytics account's domains from raw "list my sites" API responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteyield.functions.dates import date_range, to_local_date, local_instant
from siteyield.functions.payloads import HTTP_OK, decode_site_list
from siteyield.operators.filters import filter_by_local_period
from siteyield.operators.joins import semi_join_on_ids
from siteyield.operators.ranking import add_row_numbers
from siteyield.operators.responses import (
    CALL_ORDER,
    get_latest_responses,
    with_decoded_fields,
)
from siteyield.session import materialize
from siteyield.settings import DEFAULT_TIMEZONE, Period

_CALL = ["response_id", "account_id", "fetched_at"]

# Accounts are polled daily, so nearly all have a valid list within this many days.
_RECENT_DAYS = 3


def decode_site_lists(responses: DataFrame) -> DataFrame:
    """Decode responses into call metadata, ``http_status`` and ``domains`` (null if invalid)."""
    domains = decode_site_list(F.col("http_status"), F.col("body"))
    decoded = with_decoded_fields(responses, F.struct(domains.alias("domains")))
    return decoded.select(*_CALL, "http_status", "domains")


def _get_valid_lists(responses: DataFrame) -> DataFrame:
    return (
        decode_site_lists(responses)
        .filter(F.col("domains").isNotNull())
        .drop("http_status")
    )


def explode_site_lists(site_lists: DataFrame) -> DataFrame:
    """Explode decoded lists to one row per ``domain``, with its 1-based position as ``place``."""
    entries = site_lists.select(
        *_CALL, F.posexplode("domains").alias("place", "domain")
    )
    return entries.withColumn("place", F.col("place") + 1)


def rejected_site_lists(site_lists: DataFrame) -> DataFrame:
    """Return decoded responses that are not valid site lists, with the reason as ``verdict``."""
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .otherwise("bad_body")
    )
    return site_lists.filter(F.col("domains").isNull()).select(
        *_CALL, status, reason.alias("verdict")
    )


def get_listed_domains(responses: DataFrame) -> DataFrame:
    """Return every distinct ``domain`` that appears in any valid list."""
    return explode_site_lists(decode_site_lists(responses)).select("domain").distinct()


def listing_period(day: date) -> Period:
    """Return the recent list fetch period for a report on ``day``, which runs the next day."""
    return Period.of(day + timedelta(days=1)).with_lookback(_RECENT_DAYS)


def get_latest_lists(
    responses: DataFrame, known_lists: DataFrame | None = None
) -> DataFrame:
    """Return each account's latest valid list from ``responses`` and any ``known_lists``."""
    site_lists = _get_valid_lists(responses)
    return get_latest_responses(
        site_lists if known_lists is None else site_lists.unionByName(known_lists),
        ["account_id"],
    )


def get_current_lists(
    responses: DataFrame, day: date, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the site lists in effect for a report on ``day``, given the full response history.

    Selects each account's latest valid list as of the end of ``listing_period``. Later lists are
    ignored, so a rerun covers the same domains. Only that period is decoded in full; older
    responses are decoded only for accounts with no valid list in it.
    """
    period = listing_period(day)
    recent_lists = materialize(
        get_latest_lists(
            filter_by_local_period(responses, "fetched_at", period, timezone)
        )
    )
    older_responses = responses.filter(
        F.col("fetched_at") < local_instant(F.lit(period.start), timezone)
    )
    stale_accounts = (
        older_responses.select("account_id")
        .distinct()
        .join(recent_lists, "account_id", "left_anti")
    )
    return recent_lists.unionByName(
        get_latest_lists(semi_join_on_ids(older_responses, stale_accounts))
    )


def get_listed_domain_days(
    responses: DataFrame, period: Period, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return each ``domain`` from ``get_current_lists`` per ``report_date``, keeping duplicates.

    Lists are first deduplicated to one per account and day, so each account's window partition
    is bounded by the length of the period.
    """
    initial_lists = get_current_lists(responses, period.start, timezone)
    fetch_period = Period(
        listing_period(period.start).end, listing_period(period.end).end
    )
    site_lists = _get_valid_lists(
        filter_by_local_period(responses, "fetched_at", fetch_period, timezone)
    ).unionByName(initial_lists)
    first_day = F.greatest(
        F.date_sub(to_local_date("fetched_at", timezone), 1), F.lit(period.start)
    )
    replaced_on = F.lead("first_day").over(
        Window.partitionBy("account_id").orderBy("first_day")
    )
    return (
        get_latest_responses(
            site_lists.withColumn("first_day", first_day), ["account_id", "first_day"]
        )
        .withColumn(
            "last_day", F.coalesce(F.date_sub(replaced_on, 1), F.lit(period.end))
        )
        .select("first_day", "last_day", F.explode("domains").alias("domain"))
        .select(
            "domain",
            F.explode(date_range("first_day", "last_day")).alias("report_date"),
        )
    )


def detect_site_list_changes(responses: DataFrame) -> DataFrame:
    """Detect domains ``added`` to or ``removed`` from an account since its previous valid list.

    Each list is matched to its predecessor by a self-join on a global row number. A per-account
    window would cause skew by sending all of a high-volume account's lists to one task.
    """
    site_lists = add_row_numbers(
        _get_valid_lists(responses).distinct(), ["account_id", *CALL_ORDER]
    )
    previous_lists = site_lists.select(
        (F.col("place") + 1).alias("place"),
        "account_id",
        F.col("domains").alias("before"),
    )
    changes = F.create_map(
        F.lit("added"),
        F.array_except("domains", "before"),
        F.lit("removed"),
        F.array_except("before", "domains"),
    )
    return (
        site_lists.join(previous_lists, ["place", "account_id"])
        .select(*_CALL, F.explode(changes).alias("change_kind", "changed"))
        .withColumn("domain", F.explode("changed"))
        .select("account_id", "response_id", "fetched_at", "domain", "change_kind")
    )

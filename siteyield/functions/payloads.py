"""Strict decoding of the analytics API's JSON responses. Malformed bodies never raise errors.

``from_json`` alone is too lenient: it coerces the number 5 to the string "5" and cannot
distinguish a missing key from a null. Bodies are therefore parsed as VARIANT, which preserves
each value's JSON type. That is slow, and nearly all time series share one compact format, so
bodies matching its regex take a fast path that skips validation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteyield.functions.dates import date_key

HTTP_OK = 200
VERDICT_GOOD = "good"

_COUNT_PATTERN = r"(?:0|[1-9]\d{0,17}+)"
_ENGAGEMENT_PATTERN = rf',"pageviews":{_COUNT_PATTERN},"bounce_rate":(?:null|{_COUNT_PATTERN}(?:\.\d{{1,18}}+)?+)'
_CANONICAL_ITEM_PATTERN = (
    rf'\{{"date":"[\d :-]*+","visitors":{_COUNT_PATTERN}(?:{_ENGAGEMENT_PATTERN})?+\}}'
)
# Possessive quantifiers avoid backtracking, so long bodies cannot overflow the stack.
_CANONICAL_SERIES_PATTERN = rf'\A\{{"results":\[{_CANONICAL_ITEM_PATTERN}(?:,{_CANONICAL_ITEM_PATTERN})*+\]\}}\z'

_ITEM = (
    "struct<lacks_date: boolean, "
    "date: string, visitors: bigint, pageviews: bigint, bounce_rate: double>"
)
_RAW_ITEM_SCHEMA = (
    "struct<date: variant, visitors: variant, pageviews: variant, bounce_rate: variant>"
)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_json_strict(body: Column, extract: Callable[[Column], Column]) -> Column:
    """Parse ``body`` and apply ``extract`` to a VARIANT that holds it at ``$[0]``.

    Returns null unless the body is exactly one JSON value. Spark's parser ignores trailing
    content, so the body is wrapped in an array with its own hash as a sentinel. The sentinel is
    only found at ``$[1]`` if there is no trailing content.
    """
    sentinel = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return _let(
        F.try_parse_json(wrapped_json),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel, extract(parsed)
        ),
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_long(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _variant_to_double(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _validate_site_list(parsed: Column) -> Column:
    sites = F.try_variant_get(parsed, "$[0]", "array<struct<domain: variant>>")
    domains = F.transform(sites, lambda site: _variant_to_string(site["domain"]))
    return _let(domains, lambda values: F.when(F.forall(values, F.isnotnull), values))


def decode_site_list(status: Column, body: Column) -> Column:
    """Return the domains in order, or null if the call failed or any entry lacks a domain."""
    return F.when(status == HTTP_OK, _parse_json_strict(body, _validate_site_list))


def _series_struct(verdict: Column | str, items: Column | None = None) -> Column:
    return F.struct(F.lit(verdict).alias("verdict"), F.lit(items).alias("items"))


def _validate_item(item: Column) -> Column:
    return F.struct(
        item["date"].isNull().alias("lacks_date"),
        _variant_to_string(item["date"]).alias("date"),
        _variant_to_long(item["visitors"]).alias("visitors"),
        _variant_to_long(item["pageviews"]).alias("pageviews"),
        _variant_to_double(item["bounce_rate"]).alias("bounce_rate"),
    )


def _validate_series(parsed: Column) -> Column:
    def with_verdict(items: Column) -> Column:
        all_valid = F.forall(
            items, lambda item: item["date"].isNotNull() & item["visitors"].isNotNull()
        )
        return _series_struct(
            F.when(all_valid, VERDICT_GOOD).otherwise("bad_shape"), items
        )

    response = F.try_variant_get(parsed, "$[0]", "struct<results: variant>")
    results = F.coalesce(
        F.try_variant_get(parsed, "$[0].results", f"array<{_RAW_ITEM_SCHEMA}>"),
        F.when(response.isNotNull() & response["results"].isNull(), F.array()),
    )
    return _let(F.transform(results, _validate_item), with_verdict)


def decode_series(status: Column, body: Column) -> Column:
    """Decode a time-series response into a struct of ``verdict`` and ``items``.

    The verdict is ``no_answer``, ``http_error``, ``bad_json``, ``bad_shape`` or ``good``.
    ``items`` is empty if the response has no ``results`` key, and null if it can't be parsed.
    An item's field is null if it is missing or has the wrong JSON type, and
    ``lacks_date`` is true only if the item's ``date`` key is missing.
    """
    fast_path_items = F.from_json(body, f"results array<{_ITEM}>")["results"]
    return (
        F.when(status.isNull(), _series_struct("no_answer"))
        .when(status != HTTP_OK, _series_struct("http_error"))
        .when(
            body.rlike(_CANONICAL_SERIES_PATTERN),
            _series_struct(VERDICT_GOOD, fast_path_items),
        )
        .otherwise(
            F.coalesce(
                _parse_json_strict(body, _validate_series), _series_struct("bad_json")
            )
        )
    )


def visitors_on_day(items: Column, day: Column) -> Column:
    """Return the visitor count of the first item dated exactly ``day``, or 0 if there is none.

    Returns null if the items can't be parsed up to the match. Later items are ignored.
    """
    candidates = F.filter(
        items, lambda item: item["lacks_date"] | (item["date"] == date_key(day))
    )
    count = _let(
        F.get(candidates, 0),
        lambda first: F.when(first.isNull(), 0).when(
            first["date"].isNotNull(), first["visitors"]
        ),
    )
    return F.when(items.isNotNull(), count)


def visitors_in_period(items: Column) -> Column:
    """Return the exact sum of the items' visitor counts, or null on 64-bit overflow.

    Visitors are not deduplicated across days.
    """
    zero = F.lit(0).cast("decimal(38, 0)")
    return F.aggregate(items, zero, lambda acc, item: acc + item["visitors"]).try_cast(
        "bigint"
    )


def visitors_or_zero(fetch_ok: Column, count: Column) -> Column:
    """Return the visitor count for reporting, or 0 if the fetch failed."""
    return F.when(fetch_ok, count).otherwise(0)

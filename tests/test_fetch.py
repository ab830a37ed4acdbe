"""Tests for fetching from the analytics API. They make no network calls and use a dummy token."""

import io
import json
import re
from functools import partial
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from siteyield import ParquetWarehouse, Period, cli
from siteyield.jobs.fetch import fetch_site_list, fetch_visitors
from siteyield.operators.site_lists import decode_site_lists
from siteyield.session import create_small_df
from siteyield.sources import analytics_service
from siteyield.sources.analytics_service import (
    LiveService,
    RecordedService,
    VisitorQuery,
)
from siteyield.sources.schemas import SITE_LISTS, VISITOR_RESPONSES
from tests.comparing import assert_rows, collect_rows
from tests.tables import DAY, DAY_BEFORE, answer

URL = "https://analytics.example/api/"
TOKEN = "made-up-token"


def echo(request, timeout):
    """Echo the request parameters, simulating failures for the "slow" and "denied" domains."""
    url = urlsplit(request.full_url)
    params = dict(parse_qsl(url.query))
    if url.path == "/api/sites":
        return 200, '[{"domain":"a.example"}]'
    if params["site_id"] == "slow":
        raise TimeoutError
    if params["site_id"] == "denied":
        return 401, f"refused {request.get_header('Authorization')}"
    return 200, json.dumps(params | {"path": url.path, "timeout": timeout})


def domains(spark, *names):
    return create_small_df(spark, [(name,) for name in names], "domain string")


def test_persists_successful_and_failed_requests(spark, tmp_path):
    service = LiveService(URL, TOKEN, calls_per_second=1_000, transport=echo)
    query = VisitorQuery(
        Period(DAY_BEFORE, DAY), "custom", "visitors,pageviews", page_filter="/p"
    )
    fetch_visitors(
        domains(spark, "a&b", "a&b", "slow", "denied"), service, query, tmp_path
    )
    responses_df = ParquetWarehouse(spark, tmp_path).read(VISITOR_RESPONSES)
    success, denied, timed_out = sorted(
        collect_rows(responses_df.select("domain", "http_status", "body"))
    )
    assert json.loads(success[2]) == {
        "path": "/api/stats/timeseries",
        "site_id": "a&b",
        "period": "custom",
        "date": "2024-01-14,2024-01-15",
        "interval": "date",
        "metrics": "visitors,pageviews",
        "filters": "event:page==/p",
        "timeout": 30,
    }
    assert (denied, timed_out) == (
        ("denied", 401, "refused Bearer <token>"),
        ("slow", None, None),
    )
    assert TOKEN not in repr(service)


def test_rate_limit_applies_across_tasks_and_batches(spark, tmp_path):
    service = LiveService(
        URL, TOKEN, calls_per_second=20, calls_per_wave=30, transport=echo
    )
    domains_df = domains(spark, *map(str, range(60)))
    responses_df = fetch_visitors(
        domains_df, service, VisitorQuery(Period.of(DAY), "day"), tmp_path
    )
    timestamps = sorted(
        row[0] for row in collect_rows(responses_df.select("fetched_at"))
    )
    assert len(timestamps) == 60
    max_calls_per_second = 20 + service.lanes
    durations = (
        end - start
        for start, end in zip(
            timestamps, timestamps[max_calls_per_second:], strict=False
        )
    )
    assert min(durations).total_seconds() >= 1


def test_restart_fetches_only_domains_without_stored_response(
    spark, warehouse, tmp_path
):
    names = [f"site{n}.example" for n in range(12)]
    tables = warehouse(visitor_responses=[answer(name, name) for name in names[1:]])
    batches = []

    class InterruptOnceService(RecordedService):
        def answer(self, pending_df, query):
            batches.append(
                []
                if len(batches) == 1
                else [row.domain for row in pending_df.collect()]
            )
            if len(batches) == 2:
                raise KeyboardInterrupt
            return super().answer(pending_df, query)

    service = InterruptOnceService(tables.read(VISITOR_RESPONSES), calls_per_wave=4)
    fetch_args = (
        domains(spark, *names),
        service,
        VisitorQuery(Period.of(DAY)),
        tmp_path,
    )
    with pytest.raises(KeyboardInterrupt):
        fetch_visitors(*fetch_args)
    fetch_visitors(*fetch_args)
    responses_df = fetch_visitors(*fetch_args).select("domain", "body")
    assert batches[0] and sorted(sum(batches, [])) == sorted(names)
    assert_rows(responses_df, [(names[0], None), *((name, name) for name in names[1:])])


def test_failed_requests_are_retried_only_with_retry_failed(spark, warehouse, tmp_path):
    def fetch(status, **options):
        recorded_responses = [answer("a", "{}"), answer("b", "{}", http_status=status)]
        service = RecordedService(
            warehouse(visitor_responses=recorded_responses).read(VISITOR_RESPONSES)
        )
        query = VisitorQuery(Period.of(DAY))
        responses_df = fetch_visitors(
            domains(spark, "a", "b"), service, query, tmp_path, **options
        )
        return responses_df.select("domain", "http_status")

    fetch(401)
    assert_rows(fetch(200), [("a", 200), ("b", 401)])
    assert_rows(fetch(200, retry_failed=True), [("a", 200), ("b", 401), ("b", 200)])


def test_fetch_command_requests_both_period_kinds_for_daily_reports(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, TOKEN)
    monkeypatch.setattr(cli, "LiveService", partial(LiveService, transport=echo))
    command = ["fetch", "--data", str(tmp_path), "--url", URL, "--start", str(DAY)]
    assert cli.main(command, spark) == 0
    responses_df = ParquetWarehouse(spark, tmp_path).read(
        VISITOR_RESPONSES, Period.of(DAY)
    )
    params_df = responses_df.selectExpr(
        "period_kind", "get_json_object(body, '$.date')"
    )
    assert_rows(params_df, [("day", "2024-01-15"), ("custom", "2024-01-15,2024-01-15")])
    site_lists_df = ParquetWarehouse(spark, tmp_path).read(SITE_LISTS, Period.of(DAY))
    for df in (responses_df, site_lists_df):
        assert re.search(r"PartitionFilters: .* >= ", plan_of(df, "formatted"))


def test_fetched_site_list_is_readable_by_reports(spark, tmp_path):
    site_lists_df = fetch_site_list(
        spark, LiveService(URL, TOKEN, transport=echo), 7, tmp_path
    )
    assert_rows(
        decode_site_lists(site_lists_df).select("account_id", "domains"),
        [(7, ["a.example"])],
    )


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(analytics_service, "urlopen", raise_http_error)
    assert LiveService(URL, TOKEN).list_sites() == (429, "later")


@pytest.mark.parametrize(
    ("url", "token"), [(URL, ""), (URL, "two\nlines"), ("file:///x", TOKEN)]
)
def test_invalid_url_or_token_is_rejected_before_any_request(url, token):
    with pytest.raises(ValueError):
        LiveService(url, token)

"""Clients for the web analytics service: live over HTTP, or replaying recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.operators.responses import get_latest_responses
from siteyield.operators.visitors import DAY_CALL, PERIOD_CALL
from siteyield.settings import Period

# API rate limit, timeout and endpoint paths.
CALLS_PER_SECOND = 10.0
TIMEOUT_SECONDS = 30.0
SITES_PATH = "sites"
TIME_SERIES_PATH = "stats/timeseries"

_RESPONSE_SCHEMA = "domain string, fetched_at timestamp, http_status int, body string"

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[Request, float], HttpResponse]


@dataclass(frozen=True)
class VisitorQuery:
    """Parameters of the time series request sent for each domain."""

    period: Period
    period_kind: str = PERIOD_CALL
    metric_names: str = "visitors"
    page_filter: str | None = None

    def __post_init__(self) -> None:
        if self.period_kind not in (DAY_CALL, PERIOD_CALL):
            raise ValueError(f"unknown kind of period {self.period_kind!r}")
        if self.period_kind == DAY_CALL and self.period.start != self.period.end:
            raise ValueError(f"a day call cannot cover {self.period}")

    def columns(self) -> dict[str, Column]:
        """Return the literal columns that identify this query in a response table."""
        return {
            "period_kind": F.lit(self.period_kind),
            "start_date": F.lit(self.period.start),
            "end_date": F.lit(self.period.end),
            "metric_names": F.lit(self.metric_names),
            "page_filter": F.lit(self.page_filter).cast("string"),
        }

    def answers_in(
        self, responses_df: DataFrame, any_metrics: bool = False
    ) -> DataFrame:
        """Filter a response table to the rows that match this query."""
        for name, value in self.columns().items():
            if not (any_metrics and name == "metric_names"):
                responses_df = responses_df.where(F.col(name).eqNullSafe(value))
        return responses_df

    def url_parameters(self, domain: str) -> dict[str, str]:
        """Build the URL query parameters for one domain."""
        parameters = {
            "site_id": domain,
            "period": self.period_kind,
            "metrics": self.metric_names,
        }
        if self.period_kind == DAY_CALL:
            parameters["date"] = str(self.period.start)
        else:
            parameters |= {
                "date": f"{self.period.start},{self.period.end}",
                "interval": "date",
            }
        if self.page_filter is not None:
            parameters["filters"] = f"event:page=={self.page_filter}"
        return parameters


class AnalyticsService(Protocol):
    """Interface for clients that run a query for many domains."""

    @property
    def calls_per_wave(self) -> int | None:
        """Number of requests to send before persisting their responses. None means no limit."""

    def answer(self, domains: DataFrame, query: VisitorQuery) -> DataFrame:
        """Return ``fetched_at``, ``http_status`` and ``body`` for each ``domain``.

        The status and body are null if no response was received.
        """


def http_get(request: Request, timeout: float) -> HttpResponse:
    """Send the request and return the status and body, including for HTTP error responses."""
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveService:
    """HTTP client for the live API. Requests run in ``lanes`` tasks that share the rate limit."""

    base_url: str
    token: str = field(repr=False)
    calls_per_second: float = CALLS_PER_SECOND
    timeout_seconds: float = TIMEOUT_SECONDS
    lanes: int = 4
    calls_per_wave: int | None = 3_000
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("https://", "http://")):
            raise ValueError(
                "the service's base URL must start with https:// or http://"
            )
        if not (self.token and self.token.isascii() and self.token.isprintable()):
            raise ValueError(
                "the access token is missing or not valid in an HTTP header"
            )
        if not self.calls_per_second > 0:
            raise ValueError("the call rate must be positive")

    def list_sites(self) -> HttpResponse:
        """Fetch the site list for the authenticated account."""
        return self._get(SITES_PATH)

    def answer(self, domains: DataFrame, query: VisitorQuery) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            min_interval = self.lanes / self.calls_per_second
            last_request_time = time.monotonic()
            for batch in batches:
                rows = []
                for domain in batch["domain"]:
                    time.sleep(
                        max(last_request_time + min_interval - time.monotonic(), 0)
                    )
                    last_request_time = time.monotonic()
                    path = (
                        f"{TIME_SERIES_PATH}?{urlencode(query.url_parameters(domain))}"
                    )
                    rows.append((domain, datetime.now(UTC), *self._get(path)))
                columns = ["domain", "fetched_at", "http_status", "body"]
                yield pd.DataFrame(rows, columns=columns).astype(
                    {"http_status": "Int32"}
                )

        repartitioned_df = domains.select("domain").repartition(self.lanes)
        return repartitioned_df.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)

    def _get(self, path: str) -> HttpResponse:
        request = Request(f"{self.base_url.rstrip('/')}/{path}")
        # Prevent redirects from leaking the token to another host.
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            status, body = self.transport(request, self.timeout_seconds)
        except (OSError, HTTPException):
            return None, None
        return status, body and body.replace(self.token, "<token>")


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest recorded response to each request. Unmatched requests act as timeouts."""

    recording: DataFrame
    calls_per_wave: int | None = None

    def answer(self, domains: DataFrame, query: VisitorQuery) -> DataFrame:
        recorded_df = query.answers_in(self.recording, any_metrics=True).select(
            "domain", "response_id", "fetched_at", "http_status", "body"
        )
        return domains.join(
            get_latest_responses(recorded_df, ["domain"]), "domain", "left"
        ).select(
            "domain", F.current_timestamp().alias("fetched_at"), "http_status", "body"
        )

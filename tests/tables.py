"""Test data builders. All data is synthetic, including the malformed JSON and unusual domains."""

from __future__ import annotations

import csv
import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siteyield.plans.defaults import HISTORY
from siteyield.sources.schemas import COSTS, MEASURES, REQUESTS, REVENUE, SCHEMAS

DAY = date(2024, 1, 15)
DAY_BEFORE = DAY - timedelta(days=1)
DAY_AFTER = DAY + timedelta(days=1)

_response_ids = count(1)


def at(utc_time: str = "20:00", day: date = DAY) -> datetime:
    """Return a UTC timestamp. UTC is three hours ahead of the reporting time zone."""
    return datetime.fromisoformat(f"{day} {utc_time}").replace(tzinfo=UTC)


def cost(
    site: int | None,
    amount: float | None,
    snapshot_at: datetime | None = at(),
    **overrides,
) -> dict:
    row = {"site_id": site, MEASURES[COSTS]: amount, "snapshot_ts": snapshot_at}
    return row | {"loaded_at": snapshot_at or at()} | overrides


def revenue(
    site: int, micros: float | None, snapshot_at: datetime = at(), **overrides
) -> dict:
    row = {
        "site_id": site,
        MEASURES[REVENUE]: micros,
        "snapshot_ts": snapshot_at,
        "loaded_at": snapshot_at,
    }
    return row | {"report_date": DAY, "domain": f"site{site}.example"} | overrides


def make_request(
    site: int | None,
    domain: str | None,
    request_count: int | None,
    day: date | None = DAY,
) -> dict:
    row = {
        "site_id": site,
        "domain": domain,
        MEASURES[REQUESTS]: request_count,
        "report_date": day,
    }
    return row | {"loaded_at": at("08:00", (day or DAY) + timedelta(days=1))}


def make_site_list_response(*domains: str, **overrides) -> dict:
    body = json.dumps([{"domain": domain} for domain in domains])
    row = {
        "response_id": next(_response_ids),
        "account_id": 1,
        "http_status": 200,
        "body": body,
    }
    return row | {"fetched_at": at("13:00", DAY_AFTER)} | overrides


def make_time_series_body(*items: tuple[date | str, object]) -> str:
    results = [{"date": str(day), "visitors": visitors} for day, visitors in items]
    return json.dumps({"results": results}, separators=(",", ":"))


def answer(domain: str, body: str | None, kind: str = "custom", **overrides) -> dict:
    row = {
        "response_id": next(_response_ids),
        "domain": domain,
        "http_status": 200,
        "body": body,
    }
    query_params = {
        "period_kind": kind,
        "start_date": DAY,
        "end_date": DAY,
        "metric_names": "visitors",
    }
    return row | query_params | {"fetched_at": at("13:00", DAY_AFTER)} | overrides


def write_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    for table in SCHEMAS:
        write_file(directory / f"{table}.parquet", table, tables.get(table, ()))
    return str(directory)


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Return a CSV report's header followed by its data rows, parsed independently of Spark."""
    rows = []
    for part_path in sorted(report_dir.glob("*.csv")):
        with part_path.open(newline="") as csv_file:
            rows += list(csv.reader(csv_file))[bool(rows) :]
    return rows


DOMAINS = [
    "a.example",
    "A.example",
    "www.a.example.",
    " b.example\t",
    "b.example",
    "caf\u00e9.example",
    "cafe\u0301.example",
    'odd,"one"\r\n\\',
    "\uff5e.example",
    "\U0001f600.example",
    "",
]

_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "7",
    '"text"',
    "{} x",
    '{"results":[',
    "[[]]",
    "[1]",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many ties, nulls, duplicates and boundary values."""
    rng = random.Random(seed)
    tables = {
        COSTS: _generate_snapshots(rng, COSTS),
        REVENUE: _generate_snapshots(rng, REVENUE),
        REQUESTS: _generate_requests(rng),
        "site_list_responses": _generate_site_lists(rng),
        "visitor_responses": _generate_visitor_responses(rng),
    }
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
    return with_duplicates | {"alert_runs": _generate_alert_runs(rng)}


def _generate_snapshots(rng: random.Random, table: str) -> list[dict]:
    utc_times = ["02:59:59.999999", "03:00", "14:59:59", "15:00", "15:00:00.7", "22:30"]
    # Use binary fractions so that floating-point sums are exact regardless of order.
    amounts = [
        None,
        math.nan,
        math.inf,
        -0.0,
        -0.5,
        2**-8,
        0.125,
        0.25,
        0.5,
        0.5,
        1.0,
        1.0,
        6.0,
    ]
    rows = []
    for _ in range(900):
        site = rng.randrange(-1, 7)
        day = rng.choice(HISTORY.days())
        amount = rng.choice(amounts)
        snapshot_at = at(
            rng.choice(utc_times), day + timedelta(days=rng.choice([0, 0, 0, 1, 2]))
        )
        loaded_at = at(
            rng.choice(["11:59:59", "12:00"]), day + timedelta(rng.choice([1, 1, 9]))
        )
        dimension_id = rng.choice([None, 1, 2, 3])
        if table == COSTS:
            site, snapshot_at = rng.choice(
                [(site + 1, snapshot_at)] * 18 + [(None, snapshot_at), (site, None)]
            )
            campaign_name = rng.choice([None, "", "spring", "Winter"])
            row = cost(
                site,
                amount,
                snapshot_at,
                campaign_id=dimension_id,
                campaign_name=campaign_name,
            )
        else:
            row = revenue(
                site,
                amount and amount * 1e6,
                snapshot_at,
                report_date=day,
                ad_unit_id=dimension_id,
            )
            row |= {
                "domain": rng.choice(DOMAINS + [None] * 8),
                "impressions": dimension_id and dimension_id - 2,
            }
        rows.append(row | {"loaded_at": loaded_at})
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    counts = [None, -5, 0, 1, 999, 1_000, 1_000, 10_000, 100_000, 1_000_000, 2**40]
    rows = []
    for _ in range(1_200):
        site = rng.choice([None, *range(9)])
        day = rng.choice([None, *HISTORY.days()])
        row = make_request(site, rng.choice([None, *DOMAINS]), rng.choice(counts), day)
        loaded_at = row["loaded_at"] + timedelta(hours=rng.choice([0, 4, 99]))
        rows.append(
            row | {"loaded_at": loaded_at, "ad_unit_id": rng.choice([None, 1, 4])}
        )
    return rows


def _generate_api_response(
    rng: random.Random, day: date, body: str, edge_case_bodies: list[str]
) -> dict:
    fetched_at = at(
        rng.choice(["02:59:59", "03:00", "13:15"]), day + timedelta(rng.randint(1, 2))
    )
    return {
        "response_id": rng.getrandbits(64) - 2**63,
        "fetched_at": fetched_at,
        "http_status": rng.choice([200] * 30 + [None, 401, 403, 429, 500]),
        "body": (
            body
            if rng.random() < 0.8
            else rng.choice(_MALFORMED_BODIES + edge_case_bodies)
        ),
    }


def _generate_site_lists(rng: random.Random) -> list[dict]:
    edge_case_bodies = [
        "[]",
        "{}",
        '[{"domain":1}]',
        '[{"domain":"a.example"},{}]',
        '[{"domain":null}]',
    ]
    rows = []
    for _ in range(80):
        account_id = rng.randrange(4)
        row = make_site_list_response(
            *rng.choices(DOMAINS[2:] + ["B.example"], k=6), account_id=account_id
        )
        day = rng.choice(HISTORY.days()[: 9 * (account_id + 1)])
        rows.append(
            row | _generate_api_response(rng, day, row["body"], edge_case_bodies)
        )
    return rows


def _generate_series_item(rng: random.Random, day: date) -> object:
    item = {
        "date": str(day),
        "visitors": rng.choice([-1, 0, 100, 101, 1_000, 1_001, 10_001]),
    }
    if rng.random() < 0.5:
        item |= {
            "pageviews": rng.choice([7, 7, 1.5, "7", None]),
            "bounce_rate": rng.choice([40, 12.5, None, "9", True]),
        }
    dates = [
        f"{day} 09:00:00",
        str(day - timedelta(days=1)),
        "2024-02-30",
        "2024-1-5",
        5,
        None,
    ]
    edge_case_items = [
        *({**item, "date": value} for value in dates),
        *({**item, "visitors": value} for value in ("3", 3.0, None, True, 2**63)),
        {"visitors": 3},
        None,
    ]
    return item if rng.random() < 0.8 else rng.choice(edge_case_items)


def _generate_visitor_responses(rng: random.Random) -> list[dict]:
    edge_case_bodies = [
        "{}",
        '{"results":null}',
        '{"results":{}}',
        '{"results":"[]"}',
        "[]",
    ]
    rows = []
    for _ in range(1_600):
        day = rng.choice(HISTORY.days())
        results = [
            _generate_series_item(rng, day)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]
        body = json.dumps(
            {"results": results}, separators=rng.choice([(",", ":"), (", ", ": ")])
        )
        row = answer(
            rng.choice(DOMAINS),
            body,
            rng.choice(["day", "custom", "custom"]),
            start_date=day,
            end_date=day + timedelta(days=rng.choice([0, 0, 0, 0, 2])),
            metric_names=rng.choice(["visitors", "visitors,pageviews,bounce_rate"]),
            page_filter=rng.choice([None] * 8 + ["", "/page"]),
        )
        rows.append(row | _generate_api_response(rng, day, body, edge_case_bodies))
    return rows


def _generate_alert_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "started_at": at(
                rng.choice(["02:59:59", "03:00"]), rng.choice(HISTORY.days())
            ),
            "run_kind": "manual",
            "max_revenue": rng.choice([None, math.nan, math.inf, -1.0, 0.0, 5.0]),
            "lookback_days": rng.choice([None, -3, 0, 0, 2, 30, 2**31 - 1]),
            "exclude_site_zero": rng.choice([None, True, False]),
            "test_mode": rng.choice([None, True, False]),
            "destination": rng.choice([None, "", "ops", "ops"]),
            "mention_ids": rng.choice([None, "<@oncall>"]),
        }
        for run_id in range(-2, 22)
    ]

"""Tests for the alert rule and the jobs that write alert reports and outbox messages."""

import json
import math
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from siteyield import AlertRule, ParquetWarehouse, Period
from siteyield.jobs import alerts as jobs
from siteyield.operators.alerts import low_revenue_alert
from tests.comparing import assert_rows, collect_rows
from tests.tables import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    at,
    cost,
    read_csv_rows,
    revenue,
    write_tables,
)

REPORT_NAME = "low_revenue_sites_20240115"
HEADER = ["site_id", "domain", "cost", "revenue"]

COST_ROWS = [
    cost(0, 20.0),
    cost(1, 4.0, at("12:00")),  # superseded
    cost(
        1, 6.0, at("20:00:00.1")
    ),  # two rows within the same second form the latest snapshot
    cost(1, 4.0, at("20:00:00.9")),
    cost(2, 5.0),
    cost(3, 5.0),
    cost(4, 7.0),  # no matching revenue rows
    cost(5, 3.0),
    cost(6, 50.0, at("02:59:59")),  # previous day in local time
    cost(6, 2.0, at("02:59:59", DAY_AFTER)),
    cost(6, 99.0, at("03:00", DAY_AFTER)),  # next day in local time
    cost(7, 9.0, at("12:00")),
    cost(7, math.nan),  # still the latest snapshot despite the NaN amount
    cost(8, 0.004),  # positive, though it rounds to zero
    cost(9, 8.0),
]
REVENUE_ROWS = [
    revenue(1, 9e6, at("12:00"), domain="old.example"),
    revenue(1, 100.0, domain="a.example"),
    revenue(1, 23.0, domain="b.example"),
    revenue(2, 1_000_000.0),  # exactly at the threshold
    revenue(3, 1_000_001.0),
    revenue(5, 7e6, at(day=DAY_BEFORE), report_date=DAY_BEFORE),
    revenue(9, 1e5),
    revenue(9, 5e6, at("10:00", DAY_AFTER)),  # restated the next morning
]
EXPECTED_ALERTS = [
    (4, "unknown", 7.0, 0.0),
    (5, "unknown", 3.0, 0.0),
    (6, "unknown", 2.0, 0.0),
    (8, "unknown", 0.0, 0.0),
    (1, "b.example", 10.0, 0.000123),
    (2, "site2.example", 5.0, 1.0),
]


@pytest.fixture
def tables(warehouse):
    return warehouse(ad_costs=COST_ROWS, ad_revenue=REVENUE_ROWS)


@pytest.fixture
def without_revenue_table(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), ad_costs=COST_ROWS)
    return ParquetWarehouse(spark, data_dir, {"ad_revenue": "no_such_table"})


def read_messages(output_dir):
    files = sorted(output_dir.glob("outbox/[!_]*/*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_daily_run_writes_report_sorted_by_severity_and_publishes_message(
    tables, tmp_path
):
    alerts_df = jobs.run_low_revenue_alert(
        tables, tmp_path, DAY, destination="ops", mentions="<@a>"
    )
    assert collect_rows(alerts_df) == EXPECTED_ALERTS
    assert read_csv_rows(tmp_path / REPORT_NAME) == [HEADER] + [
        [str(site), domain, f"{site_cost:.2f}", f"{site_revenue:.6f}"]
        for site, domain, site_cost, site_revenue in EXPECTED_ALERTS
    ]
    (record,) = read_messages(tmp_path)
    (embed,) = record["message"]["embeds"]
    assert (record["destination"], record["message"]["content"]) == ("ops", "<@a>")
    assert all(
        substring in embed["description"]
        for substring in ("**6**", "1.0", "2024-01-15")
    )
    assert "1 | b.example | 10.00 | 0.000123" in embed["fields"][0]["value"]
    assert (embed["color"], embed["fields"][1]["value"]) == (15158332, REPORT_NAME)


def test_rule_settings_control_threshold_domain_lookback_and_site_zero(
    tables, tmp_path
):
    rule = AlertRule(
        max_revenue=0.0, lookback_days=2, exclude_site_zero=False, cost_divisor=10.0
    )
    assert collect_rows(jobs.run_low_revenue_alert(tables, tmp_path, DAY, rule)) == [
        (0, "unknown", 2.0, 0.0),
        (4, "unknown", 0.7, 0.0),
        (5, "site5.example", 0.3, 0.0),
        (6, "unknown", 0.2, 0.0),
        (8, "unknown", 0.0, 0.0),
    ]
    assert not (tmp_path / "outbox").exists()


def test_lookback_beyond_minimum_date_does_not_overflow(tables, tmp_path):
    alerts_df = jobs.run_low_revenue_alert(
        tables, tmp_path, DAY, AlertRule(lookback_days=10**7)
    )
    assert (5, "site5.example", 3.0, 0.0) in collect_rows(alerts_df)


def test_time_zone_determines_cost_date(tables, tmp_path):
    alerts_df = jobs.run_low_revenue_alert(tables, tmp_path, DAY, AlertRule(zone="UTC"))
    assert (6, "unknown", 50.0, 0.0) in collect_rows(alerts_df)


def test_rerun_without_alerts_leaves_header_only_report_and_no_message(
    tables, warehouse, tmp_path
):
    jobs.run_low_revenue_alert(tables, tmp_path, DAY, destination="ops")
    no_alert_tables = warehouse(ad_costs=[cost(4, 7.0)], ad_revenue=[revenue(4, 9e6)])
    jobs.run_low_revenue_alert(no_alert_tables, tmp_path, DAY, destination="ops")
    assert read_csv_rows(tmp_path / REPORT_NAME) == [HEADER]
    assert read_messages(tmp_path) == []


def test_failed_run_raises_and_writes_no_output(without_revenue_table, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.run_low_revenue_alert(without_revenue_table, tmp_path, DAY)
    assert list(tmp_path.iterdir()) == []


def test_message_write_failure_does_not_fail_run(tables, tmp_path, caplog):
    (tmp_path / "outbox").write_text("a file where the folder should be")
    jobs.run_low_revenue_alert(tables, tmp_path, DAY, destination="ops")
    assert len(read_csv_rows(tmp_path / REPORT_NAME)) == 1 + len(EXPECTED_ALERTS)
    assert "writing the alert message failed" in caplog.text


def test_failed_diagnostic_does_not_affect_other_diagnostics(
    without_revenue_table, caplog
):
    diagnostics_df = jobs.run_alert_diagnostics(without_revenue_table, DAY, k=2)
    assert_rows(
        diagnostics_df, [("top_spenders", 1, 0, 20.0), ("top_spenders", 2, 1, 14.0)]
    )
    assert "the list lowest_earners failed" in caplog.text


def test_message_counts_all_sites_and_limits_preview_to_fifty(warehouse, tmp_path):
    cost_rows = [cost(site, float(site)) for site in range(1, 61)]
    initial_tables = warehouse(ad_costs=[*cost_rows, cost(1, 1.0, at(day=DAY_AFTER))])
    assert jobs.run_alert_outbox(initial_tables, tmp_path, destination=None).isEmpty()
    assert jobs.run_alert_outbox(initial_tables, tmp_path, "ops").count() == 2
    outbox_df = jobs.run_alert_outbox(warehouse(ad_costs=cost_rows), tmp_path, "ops")
    expected_ids = ",".join(str(site) for site in range(60, 10, -1))
    assert_rows(
        outbox_df.select("report_date", "n_sites", "preview_site_ids"),
        [(DAY, 60, expected_ids)],
    )


def test_backfill_resumes_missing_days_and_overwrites_only_requested_days(
    warehouse, tmp_path
):
    def make_cost_tables(amount):
        return warehouse(
            ad_costs=[cost(1, amount, at(day=day)) for day in (DAY_BEFORE, DAY_AFTER)]
        )

    def backfill(amount, period, **options):
        alerts_df = jobs.run_alert_backfill(
            make_cost_tables(amount), tmp_path, period, **options
        )
        return alerts_df.select("report_date", "cost")

    all_days = Period(DAY_BEFORE, DAY_AFTER)
    backfill(1.0, Period.of(DAY_BEFORE))
    resumed_df = backfill(2.0, all_days, resume=True, days_per_pass=1)
    assert_rows(resumed_df, [(DAY_BEFORE, 1.0), (DAY_AFTER, 2.0)])
    backfill(3.0, Period.of(DAY_AFTER))
    assert_rows(
        backfill(4.0, all_days, resume=True), [(DAY_BEFORE, 1.0), (DAY_AFTER, 3.0)]
    )
    assert read_csv_rows(tmp_path / REPORT_NAME) == [HEADER]
    assert not (tmp_path / "outbox").exists()


def test_requested_runs_all_write_reports_but_only_eligible_runs_publish(
    warehouse, tmp_path
):
    base_run = {
        "started_at": at("12:00", DAY_AFTER),
        "run_kind": "manual",
        "destination": "ops",
    }
    runs = [
        base_run | {"run_id": 1, "mention_ids": "<@a>", "max_revenue": 0.5},
        base_run | {"run_id": 2, "test_mode": True},
        base_run | {"run_id": 3, "max_revenue": -1.0},
        base_run | {"run_id": 4, "destination": ""},
    ]
    tables = warehouse(ad_costs=COST_ROWS, ad_revenue=REVENUE_ROWS, alert_runs=runs)
    jobs.run_requested_alerts(tables, tmp_path)
    reports = [
        read_csv_rows(tmp_path / f"runs/{REPORT_NAME}_run{run_id}")
        for run_id in (1, 2, 3, 4)
    ]
    assert [len(rows) - 1 for rows in reports] == [5, 6, 0, 6]
    assert [int(row[0]) for row in reports[1][1:]] == [
        site for site, *_ in EXPECTED_ALERTS
    ]
    (record,) = read_messages(tmp_path / "runs")
    assert (record["n_sites"], record["message"]["content"]) == (5, "<@a>")
    assert "0.5" in record["message"]["embeds"][0]["description"]


def test_processed_run_is_not_republished(warehouse, tmp_path):
    def process_runs(*run_ids):
        base_run = {"started_at": at("12:00", DAY_AFTER), "destination": "ops"}
        runs = [base_run | {"run_id": run_id} for run_id in run_ids]
        tables = warehouse(ad_costs=COST_ROWS, ad_revenue=REVENUE_ROWS, alert_runs=runs)
        return jobs.run_requested_alerts(tables, tmp_path)

    process_runs(1)
    assert_rows(
        process_runs(1, 2),
        [(run_id, DAY, *alert, True) for run_id in (1, 2) for alert in EXPECTED_ALERTS],
    )
    assert len(read_messages(tmp_path / "runs")) == 2 and not list(
        tmp_path.rglob("_replaced")
    )


def test_rerun_without_destination_removes_message(tables, warehouse, tmp_path):
    jobs.run_low_revenue_alert(tables, tmp_path, DAY, destination="ops")
    jobs.run_low_revenue_alert(warehouse(), tmp_path, DAY)
    assert read_messages(tmp_path) == []


def test_alerts_on_tiny_costs_but_not_on_net_zero_costs(warehouse):
    snapshots = [
        [0.004],
        [1e-30],
        [5.0, -5.0, 1e-9],
        *permutations([0.01, 0.02, -0.03]),
    ]
    rows = [
        cost(site, amount)
        for site, amounts in enumerate(snapshots, 1)
        for amount in amounts
    ]
    tables = warehouse(ad_costs=rows)
    alerts_df = low_revenue_alert(tables.costs(), tables.revenue())
    assert_rows(alerts_df.select("site_id"), [(1,), (2,), (3,)])


@settings(max_examples=4)
@given(
    earlier=st.lists(st.tuples(st.sampled_from([1, 2, 3, 9]), st.floats()), min_size=8),
    order=st.randoms(),
)
def test_superseded_snapshots_and_row_order_do_not_affect_alerts(
    warehouse, earlier, order
):
    cost_rows = COST_ROWS + [
        cost(site, amount, at("19:59:59.9")) for site, amount in earlier
    ]
    revenue_rows = REVENUE_ROWS + [
        revenue(site, amount, at("19:59:59.9")) for site, amount in earlier
    ]
    order.shuffle(cost_rows)
    order.shuffle(revenue_rows)
    tables = warehouse(ad_costs=cost_rows, ad_revenue=revenue_rows)
    period = Period.of(DAY)
    alerts_df = low_revenue_alert(
        tables.costs(period).repartition(3), tables.revenue(period).repartition(3)
    )
    expected = [
        (site, domain, site_revenue)
        for site, domain, _, site_revenue in EXPECTED_ALERTS
    ]
    assert_rows(alerts_df.select("site_id", "domain", "revenue"), expected)

"""Tests for the command-line interface."""

import threading

import pytest

from siteyield import cli
from siteyield.plans.index import QUERIES, build_date_arguments
from siteyield.session import create_small_df
from siteyield.settings import yesterday
from tests.tables import (
    DAY,
    answer,
    at,
    cost,
    read_csv_rows,
    make_request,
    revenue,
    make_time_series_body,
    make_site_list_response,
    write_file,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ad_costs=[cost(0, 1.0), cost(1, 2.0)],
        ad_revenue=[revenue(1, 3e6)],
        ad_requests=[make_request(1, "a.example", 40)],
        site_list_responses=[make_site_list_response("a.example")],
        visitor_responses=[
            answer("a.example", make_time_series_body((DAY, 8)), kind)
            for kind in ("day", "custom")
        ],
    )

    def run_cli(command, out=tmp_path):
        return cli.main(
            [*command.format(out=out, day=DAY).split(), "--data", data_dir], spark
        )

    return run_cli


def test_alert_options_are_passed_to_job(run, tmp_path, capsys):
    options = "--max-revenue 3 --no-exclude-site-zero --destination ops --diagnose"
    assert run("alert --out {out} --day {day} " + options) == 0
    _, *rows = read_csv_rows(tmp_path / "low_revenue_sites_20240115")
    assert [site for site, *_ in rows] == ["0", "1"]
    assert (tmp_path / f"outbox/report_date={DAY}").exists()
    assert "top_spenders" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("alert-backfill --out {out} --max-revenue 5", "site1.example"),
        ("alert-messages --out {out} --max-revenue 5 --destination ops", "ops"),
        ("alert-runs --out {out}", "run_id"),
        ("all-sites --out {out} --start {day}", "a.example"),
        ("top-sites --out {out} --end {day} --pairs 3", "a.example"),
        ("selected-sites --out {out} --start {day} --select top10", "a.example"),
        ("visitors --out {out} --day {day}", "a.example"),
        ("traffic --out {out} --day {day}", "5.0"),
        ("selected-traffic --out {out} --day {day} --select 1", "5.0"),
        ("traffic-by-day --out {out} --start 2024-01-09 --end {day}", "5.0"),
        ("refetch-plan --out {out} --start {day} --end 2024-01-17", "n_days=2"),
        ("review --out {out} --started-at 2024-01-16T10:00 --max-revenue 5", "new"),
        ("daily --out {out} --day {day}", "written"),
        ("archive --out {out} --retention-days 99999", "20240115"),
        ("extract --out {out} --start {day}", "ad_costs"),
        ("ingest --out {out}", "ok"),
        ("merge-costs --out {out}", "2.0"),
        ("merge-visitors --out {out}", "a.example"),
        ("domain-history --out {out}", "a.example"),
        ("active-counts --out {out}", "week"),
        ("tables --expect budgets", "budgets"),
        ("columns", "mention_ids"),
        ("search", "ad_exchange_total_requests (bigint)"),
        ("preview ad_revenue --start {day}", "site1.example"),
        ("profile alert_runs", "test_mode"),
        ("query site_profit_daily --save-to {out}", "1.5"),
        ("query period_traffic_report --day {day}", "a.example"),
        ("query request_detail --start {day} --end {day}", "a.example"),
        ("query visitors_report --day {day}", "visitors=8"),
        ("query for_sites", "a.example"),
        ("traffic --out {out}/period --start 2024-01-09 --end {day}", "5.0"),
    ],
)
def test_command_succeeds(run, tmp_path, monkeypatch, side_by_side, line, shown):
    output = threading.local()
    monkeypatch.setattr(cli, "_show", lambda df: setattr(output, "rows", df))

    def check_command(line, shown):
        assert run(line, out=tmp_path / line.split()[0]) == 0
        assert shown in f"{output.rows.columns} {output.rows.collect()}"

    side_by_side(check_command)


@pytest.mark.parametrize(
    "line",
    [
        "all-sites --out {out}",
        "daily --out {out}",
        "review --out {out}",
        "selected-sites --out {out} --select many",
        "alert --out {out} --table ad_costs=no_such_table",
        "query site_profit_daily --day {day}",
        "query visitors_report --start 2024-01-09 --end {day}",
        "fetch --url not-a-url",
    ],
)
def test_failure_or_missing_data_exits_with_code_1(run, line):
    assert run(line) == 1


def test_stream_processes_each_file_once(spark, tmp_path, capsys):
    command = [
        "stream",
        "request-totals",
        "--data",
        str(tmp_path),
        "--out",
        f"{tmp_path}/out",
    ]
    for file_number in (1, 2):
        rows = [make_request(1, "a.example", 111)]
        write_file(
            tmp_path / f"ad_requests.parquet/{file_number}.parquet", "ad_requests", rows
        )
        assert cli.main(command, spark) == 0
        assert str(111 * file_number) in capsys.readouterr().out


def test_alert_notices_accepts_date_range_and_destination(spark, tmp_path, capsys):
    write_file(tmp_path / "ad_costs.parquet/1.parquet", "ad_costs", [cost(0, 2.0)])
    options = (
        "--start 2024-01-18 --end 2024-01-20 --no-exclude-site-zero --destination ops"
    )
    command = f"alert-notices --data {tmp_path} --out {tmp_path}/out {options}"
    assert cli.main(command.split(), spark) == 0
    assert "raised" in capsys.readouterr().out
    assert (tmp_path / "out/outbox/notice_date=2024-01-18").exists()


def test_alert_stream_accepts_rule_options_and_source_schema(spark, tmp_path, capsys):
    schema = "site_id int, timestamp timestamp, metrics_cost float"
    create_small_df(spark, [(0, at(), 125.0)], schema).write.parquet(
        f"{tmp_path}/spend.parquet"
    )
    options = "--table ad_costs=spend --no-exclude-site-zero --cost-divisor 100"
    command = f"stream alerts --data {tmp_path} --out {tmp_path}/out {options}"
    assert cli.main(command.split(), spark) == 0
    assert "1.25" in capsys.readouterr().out


def test_query_end_date_defaults_to_yesterday():
    assert build_date_arguments(QUERIES["low_revenue_alert"]) == {"day": yesterday()}
    default_period = build_date_arguments(QUERIES["period_traffic_report"])["period"]
    assert (len(default_period.days()), default_period.end) == (30, yesterday())
    assert build_date_arguments(QUERIES["request_detail"]) == {"period": None}
    assert build_date_arguments(QUERIES["request_forecast"], DAY) == {
        "known_until": DAY
    }


def test_missing_required_option_exits_with_code_2(run):
    with pytest.raises(SystemExit, match="2"):
        run("alert")

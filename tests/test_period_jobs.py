"""Test the output files of the site review, multi-day traffic report and refetch queue jobs."""

from datetime import timedelta

import pytest

from siteyield import Period
from siteyield.jobs.site_review import run_site_review
from siteyield.jobs.traffic_reports import (
    run_multi_day_traffic_report,
    run_refetch_plan,
)
from siteyield.operators.visitors import get_period_visitors
from tests.comparing import assert_rows
from tests.tables import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    answer,
    at,
    cost,
    read_csv_rows,
    make_request,
    revenue,
    make_time_series_body,
    make_site_list_response,
)

TWO_DAYS = Period(DAY_BEFORE, DAY)


def test_site_review_rerun_overwrites_all_files(warehouse, tmp_path):
    tables = {
        "ad_costs": [cost(1, 2.0), cost(1, 50.0, at(day=DAY - timedelta(days=5)))],
        "ad_requests": [make_request(1, "a.example", 40)],
        "visitor_responses": [answer("a.example", make_time_series_body((DAY, 8)))],
    }
    review = run_site_review(
        warehouse(**tables), tmp_path, at("03:00", DAY_AFTER), lookback_days=5
    )
    assert_rows(review.rows, [(DAY, 1, "new", None, 2.0, 0.0, 0.25, 0.0, 5.0)])

    just_before_rollover = at("02:59:59", DAY + timedelta(days=2))
    run_site_review(
        warehouse(**tables, ad_revenue=[revenue(1, 9e6)]),
        tmp_path,
        just_before_rollover,
    )
    report_dir = tmp_path / "site_review_20240115"
    assert read_csv_rows(report_dir / "run_summary_20240115")[1:] == [
        ["alert_changes", "no_data", "0"],
        ["request_drop_alerts", "no_data", "0"],
        ["site_unit_economics", "written", "1"],
        ["period_traffic_report", "written", "1"],
        ["sites_to_review", "no_data", "0"],
    ]
    for name, _, n_rows in read_csv_rows(report_dir / "run_summary_20240115")[1:]:
        assert len(read_csv_rows(report_dir / f"{name}_20240115")) == 1 + int(n_rows)


def test_site_review_skips_day_without_data(warehouse, tmp_path):
    tables = warehouse(ad_costs=[cost(1, 2.0, at(day=DAY_BEFORE))])
    assert not run_site_review(tables, tmp_path, DAY).written
    assert list(tmp_path.iterdir()) == []


def test_multi_day_report_uses_latest_valid_response_per_day(warehouse, tmp_path):
    hourly_body = make_time_series_body(
        (f"{DAY_BEFORE} 09:00:00", 3), (f"{DAY_BEFORE} 10:00:00", 2), (DAY, 99)
    )
    tables = warehouse(
        ad_requests=[
            make_request(s, "a.example", 10 * s, d)
            for s in (2, 1)
            for d in TWO_DAYS.days()
        ],
        site_list_responses=[make_site_list_response("a.example")],
        visitor_responses=[
            answer("a.example", hourly_body, start_date=DAY - timedelta(days=9)),
            answer("a.example", make_time_series_body()),
            answer("a.example", "<html>", start_date=DAY_BEFORE),
        ],
    )
    name = run_multi_day_traffic_report(tables, tmp_path, TWO_DAYS).name
    assert [(row[0], row[1], row[4]) for row in read_csv_rows(tmp_path / name)[1:]] == [
        (site, str(day), n)
        for site in "12"
        for day, n in [(DAY_BEFORE, "5"), (DAY, "0")]
    ]
    assert read_csv_rows(tmp_path / f"{name}.tables/summary")[1:] == [
        ["2", "1", "0", "60", "10", "5"]
    ]
    top_sites = read_csv_rows(tmp_path / f"{name}.tables/top_sites")[1:]
    assert top_sites == [["1", "2", "a.example", "40"], ["2", "1", "a.example", "20"]]


def test_multi_day_report_is_skipped_without_listed_domains(warehouse, tmp_path):
    tables = warehouse(ad_requests=[make_request(1, "a.example", 10)])
    assert not run_multi_day_traffic_report(tables, tmp_path, TWO_DAYS).written
    assert list(tmp_path.iterdir()) == []


def test_successful_refetches_empty_the_queue(warehouse, tmp_path):
    period = Period(DAY - timedelta(days=3), DAY_AFTER)
    site_lists = [
        make_site_list_response(
            "a.example", fetched_at=at(day=DAY - timedelta(days=60))
        )
    ]
    failed_response = answer(
        "a.example", None, start_date=DAY - timedelta(days=9), http_status=429
    )
    responses = [
        failed_response,
        failed_response,
        answer("a.example", make_time_series_body(), "day"),
    ]
    tables = warehouse(site_list_responses=site_lists, visitor_responses=responses)
    gaps = [
        ("a.example", period.start, DAY_BEFORE, 3, 1, 429),
        ("a.example", DAY_AFTER, DAY_AFTER, 1, 0, None),
    ]
    assert_rows(run_refetch_plan(tables, tmp_path, period), gaps)
    assert read_csv_rows(tmp_path / "refetch_queue")[1:] == [
        list(map(str, gap[:3])) for gap in gaps
    ]

    responses += [
        answer(gap[0], make_time_series_body(), start_date=gap[1], end_date=gap[2])
        for gap in gaps
    ]
    tables = warehouse(site_list_responses=site_lists, visitor_responses=responses)
    run_refetch_plan(tables, tmp_path, period)
    assert read_csv_rows(tmp_path / "refetch_queue") == [
        ["domain", "first_day", "last_day"]
    ]


def test_rejects_zero_day_lookback(warehouse, tmp_path):
    with pytest.raises(ValueError, match="at least one day"):
        run_refetch_plan(warehouse(), tmp_path, 0)
    with pytest.raises(ValueError, match="at least one day"):
        run_site_review(warehouse(), tmp_path, lookback_days=0)


def test_visitor_total_is_null_only_if_final_sum_overflows_int64(warehouse):
    int64_max = 2**63 - 1
    counts = {"fits.example": [int64_max, 5, -5], "beyond.example": [int64_max, 1]}
    responses = [
        answer(domain, make_time_series_body(*((DAY, n) for n in counts[domain])))
        for domain in counts
    ]
    totals_df = get_period_visitors(
        warehouse(visitor_responses=responses).read("visitor_responses")
    )
    expected = [("fits.example", int64_max, True), ("beyond.example", None, True)]
    assert_rows(totals_df.select("domain", "visitors", "fetch_ok"), expected)

"""Tests for the request, visitor and traffic reports, the daily analysis, and the archive."""

from datetime import timedelta

import pytest

from siteyield import InvalidSelection, ParquetWarehouse, Period
from siteyield.jobs import request_reports, traffic_reports
from siteyield.jobs.archive import run_report_archive
from siteyield.jobs.daily_analysis import run_daily_analysis
from siteyield.operators.filters import filter_by_sites
from siteyield.operators.ranking import Selection
from siteyield.operators.visitors import get_period_visitors
from siteyield.plans import steps
from siteyield.settings import yesterday
from tests.comparing import assert_rows, collect_rows
from tests.tables import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    answer,
    at,
    read_csv_rows,
    make_request,
    make_time_series_body,
    make_site_list_response,
    write_file,
    write_tables,
)

ONE_DAY = Period.of(DAY)

TABLES = {
    "ad_requests": [
        make_request(1, "a.example", 50, DAY_BEFORE),
        make_request(1, "a.example", 600),
        make_request(1, "a.example", 400),
        make_request(1, "b.example", 999),  # one site, two domains
        make_request(2, "c.example", 10_000),
        make_request(3, "c.example", 100_000),  # one domain, two sites
        make_request(4, "d.example", 1_000_000),  # not in the site list
        make_request(5, "e.example", 0),
    ],
    "site_list_responses": [
        make_site_list_response(
            "a.example",
            "b.example",
            "c.example",
            fetched_at=at(day=DAY - timedelta(20)),
        ),
        make_site_list_response("d.example", http_status=401),
    ],
    "visitor_responses": [
        answer(domain, body, kind)
        for kind in ("day", "custom")
        for domain, body in [
            ("a.example", make_time_series_body((DAY, 100))),
            ("b.example", "<html>"),
            ("c.example", make_time_series_body((DAY, 1_000))),
        ]
    ],
}


@pytest.fixture
def tables(warehouse):
    return warehouse(**TABLES)


def column(report_path, column_name):
    header, *rows = read_csv_rows(report_path)
    return [row[header.index(column_name)] for row in rows]


def test_all_sites_report_writes_rows_and_side_tables(tables, tmp_path):
    assert request_reports.run_all_sites_report(tables, tmp_path, ONE_DAY).written
    assert read_csv_rows(tmp_path / "all_sites_requests_20240115") == [
        ["site_id", "date", "domain", "total_requests"],
        ["4", "2024-01-15", "d.example", "1000000"],
        ["3", "2024-01-15", "c.example", "100000"],
        ["2", "2024-01-15", "c.example", "10000"],
        ["1", "2024-01-15", "a.example", "1000"],
        ["1", "2024-01-15", "b.example", "999"],
    ]
    side_tables_dir = tmp_path / "all_sites_requests_20240115.tables"
    expected_summary = "5,4,4,1111999,222399.8,d.example,1000000,b.example,999"
    assert read_csv_rows(side_tables_dir / "summary")[1:] == [
        expected_summary.split(",")
    ]
    assert column(side_tables_dir / "bands", "n_pairs") == ["1"] * 5
    assert column(side_tables_dir / "top_pairs", "site_id") == ["4", "3", "2", "1", "1"]
    assert column(side_tables_dir / "totals", "days_with_data") == ["1"] * 5


def test_default_period_is_yesterday(warehouse, tmp_path):
    day = yesterday()
    tables = warehouse(
        ad_requests=[make_request(1, "a", 1, day + timedelta(n)) for n in (-1, 0, 1)]
    )
    assert_rows(
        request_reports.run_all_sites_report(tables, tmp_path).rows, [(1, day, "a", 1)]
    )


def test_top_sites_report_includes_all_domains_and_days_of_each_site(tables, tmp_path):
    report = request_reports.run_top_sites_report(
        tables, tmp_path, Period(DAY_BEFORE, DAY), k=4
    )
    assert report.name == "top4_sites_requests_20240114_20240115"
    assert column(tmp_path / report.name, "total_requests")[3:] == ["1000", "999", "50"]
    side_tables_dir = tmp_path / f"{report.name}.tables"
    assert column(side_tables_dir / "top_pairs", "total_requests")[3:] == ["1050"]
    assert column(side_tables_dir / "site_totals", "total_requests")[3:] == ["2049"]


def test_out_of_range_ranks_are_logged_and_skipped(tables, tmp_path, caplog):
    report = request_reports.run_selected_sites_report(
        tables, tmp_path, " 5, 4,1 ,9,0", ONE_DAY
    )
    assert column(tmp_path / report.name, "domain") == [
        "a.example",
        "b.example",
        "d.example",
    ]
    assert column(tmp_path / f"{report.name}.tables/ranking", "place") == list("12345")
    assert "skipping places [0, 9]" in caplog.text


def test_selection_parsing():
    assert Selection.parse(" ALL ").places is None
    assert Selection.parse("Top10").within(3).places == {1, 2, 3}
    for malformed in ("", "1,,2", "1 2", "one", "1.5", "top5"):
        with pytest.raises(InvalidSelection):
            Selection.parse(malformed)
    with pytest.raises(InvalidSelection):
        Selection.parse("top10", allow_top=False)


def test_selection_without_valid_rank_raises(tables, tmp_path):
    with pytest.raises(InvalidSelection):
        request_reports.run_selected_sites_report(tables, tmp_path, "6", ONE_DAY)
    with pytest.raises(InvalidSelection):
        traffic_reports.run_selected_traffic_report(tables, tmp_path, "4", DAY)
    assert list(tmp_path.iterdir()) == []


def test_visitors_report_counts_failed_call_as_zero(tables, tmp_path):
    traffic_reports.run_visitors_report(tables, tmp_path, DAY)
    header, *rows = read_csv_rows(tmp_path / "visitors_20240115")
    assert header == ["domain", "date", "visitors"]
    assert [visitors for _, _, visitors in sorted(rows)] == ["100", "0", "1000"]
    side_tables_dir = tmp_path / "visitors_20240115.tables"
    assert column(side_tables_dir / "bands", "n_domains") == ["1", "1", "1", "0", "0"]
    assert column(side_tables_dir / "summary", "max_domain") == ["c.example"]
    assert column(side_tables_dir / "failed_calls", "domain") == ["b.example"]


def test_traffic_report_keeps_every_request_row(tables, tmp_path):
    report = traffic_reports.run_traffic_report(tables, tmp_path, DAY)
    assert [
        row[2:] for row in read_csv_rows(tmp_path / "requests_vs_visitors_20240115")[1:]
    ] == [
        ["a.example", "1000", "100", "10.0", "0.1"],
        ["b.example", "999", "0", "", "0.0"],
        ["c.example", "10000", "1000", "10.0", "0.1"],
        ["c.example", "100000", "1000", "100.0", "0.01"],
        ["d.example", "1000000", "", "", ""],
    ]
    assert read_csv_rows(tmp_path / f"{report.name}.tables/summary")[1][-2:] == [
        "2100",
        "1100",
    ]


def test_selected_traffic_report_has_visitors_only_for_selected_sites(tables, tmp_path):
    report = traffic_reports.run_selected_traffic_report(tables, tmp_path, "1,1,7", DAY)
    assert report.name == "requests_vs_visitors_selected_20240115"
    assert column(tmp_path / report.name, "visitors") == ["100", "", "", "", ""]
    assert column(tmp_path / f"{report.name}.tables/site_list", "place") == [
        "1",
        "2",
        "3",
    ]


def test_rejected_site_lists_are_reported(tables, tmp_path):
    assert traffic_reports.run_site_list(tables, tmp_path).count() == 3
    assert column(tmp_path / "rejected_site_lists", "verdict") == ["http_error"]


def test_empty_reports_are_skipped_and_logged(warehouse, tmp_path, caplog):
    requests_only = warehouse(ad_requests=TABLES["ad_requests"])
    reports = [
        request_reports.run_all_sites_report(warehouse(), tmp_path, ONE_DAY),
        request_reports.run_top_sites_report(warehouse(), tmp_path, ONE_DAY),
        request_reports.run_selected_sites_report(warehouse(), tmp_path, "1", ONE_DAY),
        traffic_reports.run_visitors_report(requests_only, tmp_path, DAY),
        traffic_reports.run_traffic_report(requests_only, tmp_path, DAY),
    ]
    assert not any(report.written for report in reports)
    assert caplog.text.count("was not written") == len(reports)
    assert list(tmp_path.iterdir()) == []


def test_daily_analysis_tolerates_outage_and_resumes_on_restart(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    output_dir = tmp_path / "out"
    failing_warehouse = ParquetWarehouse(
        spark, data_dir, {"visitor_responses": "no_such_table"}
    )
    requests_row = ("all_sites_report", "written", 5, 4, 1_111_999, 0)
    failed_rows = [
        (name, "failed", 0, 0, 0, 0) for name in ("visitors_report", "traffic_report")
    ]
    assert_rows(
        run_daily_analysis(failing_warehouse, output_dir, DAY),
        [requests_row, *failed_rows],
    )
    assert not list(output_dir.glob("*visitors*")) and not list(
        output_dir.glob("_staging*")
    )

    first_run_files = set(output_dir.glob("all_sites_requests_20240115/*"))
    assert_rows(
        run_daily_analysis(ParquetWarehouse(spark, data_dir), output_dir, DAY),
        [
            requests_row,
            ("visitors_report", "written", 3, 3, 0, 1_100),
            ("traffic_report", "written", 5, 4, 1_111_999, 2_100),
        ],
    )
    assert set(output_dir.glob("all_sites_requests_20240115/*")) == first_run_files
    assert column(output_dir / "run_summary_20240115", "status") == ["written"] * 3


def test_archive_expires_only_old_reports(tables, tmp_path):
    unrelated_dirs = [
        "all_sites_requests_20200101_20200102",
        "notes_20200101",
        "visitors_20200101",
    ]
    for name in unrelated_dirs:
        (tmp_path / name).mkdir()
    assert (
        run_report_archive(tables, tmp_path, today=DAY_BEFORE + timedelta(30)).count()
        == 6
    )
    retained_df = run_report_archive(
        tables, tmp_path, ONE_DAY, today=DAY + timedelta(30)
    )
    assert (
        collect_rows(retained_df.select("day_key", "report_date"))
        == [("20240115", DAY)] * 5
    )
    remaining_dirs = {path.name for path in tmp_path.glob("[!_]*")}
    assert remaining_dirs == {"all_sites_requests_20240115", *unrelated_dirs}
    (expired_dir,) = tmp_path.glob("_expired/all_sites_requests_20240114*")
    assert column(expired_dir, "total_requests") == ["50"]


def test_archive_expiration_is_idempotent(tables, tmp_path):
    for _ in range(2):
        assert (
            run_report_archive(tables, tmp_path, today=DAY + timedelta(30)).count() == 5
        )
    assert len(list(tmp_path.glob("_expired/*"))) == 1


def test_reports_are_consistent_after_outage_late_data_and_restart(
    spark, warehouse, tmp_path
):
    def run_and_get_request_totals(tables, **options):
        summary_df = run_daily_analysis(tables, tmp_path / "out", DAY, **options)
        return [(row.n_rows, row.total_requests) for row in summary_df.collect()][::2]

    def make_warehouse_with_late_rows(n, **stored_names):
        late_rows = [make_request(50 + site, "late.example", 1) for site in range(n)]
        updated_tables = TABLES | {"ad_requests": TABLES["ad_requests"] + late_rows}
        return ParquetWarehouse(
            spark, write_tables(tmp_path / str(n), **updated_tables), stored_names
        )

    run_and_get_request_totals(
        make_warehouse_with_late_rows(0, visitor_responses="no_such_table")
    )
    assert (
        run_and_get_request_totals(make_warehouse_with_late_rows(1))
        == [(5, 1_111_999)] * 2
    )
    run_and_get_request_totals(
        make_warehouse_with_late_rows(2, visitor_responses="no_such_table"),
        resume=False,
    )
    assert (
        run_and_get_request_totals(make_warehouse_with_late_rows(3))
        == [(7, 1_112_001)] * 2
    )


def test_later_run_skips_old_site_list_partitions_but_keeps_closed_accounts(
    spark, tmp_path
):
    def write_site_list(day, *domains, account_id):
        path = tmp_path / f"lists.parquet/fetch_day={day}/{account_id}.parquet"
        row = make_site_list_response(
            *domains, account_id=account_id, fetched_at=at(day=day)
        )
        write_file(path, "site_list_responses", [row])
        return path

    def get_reported_domains(day):
        report = traffic_reports.run_visitors_report(tables, tmp_path / "out", day)
        return sorted(row.domain for row in report.rows.collect())

    tables = ParquetWarehouse(
        spark, write_tables(tmp_path), {"site_list_responses": "lists"}
    )
    write_site_list(DAY - timedelta(200), "gone.example", account_id=2)
    old_file = write_site_list(DAY - timedelta(100), "closed.example", account_id=1)
    write_site_list(DAY, "a.example", account_id=2)
    assert get_reported_domains(DAY) == ["a.example", "closed.example"]
    old_file.write_text("made up, and unreadable on purpose")
    write_site_list(DAY_AFTER + timedelta(1), "b.example", account_id=2)
    assert get_reported_domains(DAY_AFTER) == ["b.example", "closed.example"]


def test_reports_handle_int64_overflow(warehouse, tmp_path):
    max_int64 = 2**63 - 1
    domains = ("a.example", "b.example")
    tables = warehouse(
        ad_requests=[make_request(1, domain, 1) for domain in domains],
        site_list_responses=[make_site_list_response(*domains)],
        visitor_responses=[
            answer(domain, make_time_series_body((DAY, max_int64)), kind)
            for domain in domains
            for kind in ("day", "custom")
        ],
    )
    for run_report in (
        traffic_reports.run_visitors_report,
        traffic_reports.run_traffic_report,
    ):
        summary_path = (
            tmp_path / f"{run_report(tables, tmp_path, DAY).name}.tables/summary"
        )
        assert column(summary_path, "total_visitors") == [str(2 * max_int64)]
    overflow_tables = warehouse(
        visitor_responses=[
            answer("a.example", make_time_series_body((DAY, max_int64), (DAY, 1)))
        ]
    )
    totals_df = get_period_visitors(overflow_tables.read("visitor_responses"))
    assert_rows(totals_df.select("visitors", "fetch_ok"), [(None, True)])


def test_traffic_report_supports_multi_day_period(tables, tmp_path):
    report = traffic_reports.run_traffic_report(
        tables, tmp_path, Period(DAY_BEFORE, DAY)
    )
    assert report.name == "requests_vs_visitors_20240114_20240115"
    domain_rows = [
        row[1:5]
        for row in read_csv_rows(tmp_path / report.name)
        if row[2] == "a.example"
    ]
    assert domain_rows == [
        ["2024-01-14", "a.example", "50", "0"],
        ["2024-01-15", "a.example", "1000", "100"],
    ]


@pytest.mark.parametrize(
    ("sites", "expected"), [([3, 1, 1], {1, 3}), ([], None), (None, None)]
)
def test_site_filter_applies_only_for_non_empty_list(spark, sites, expected):
    filtered_df = filter_by_sites(spark.range(5).toDF("site_id"), sites)
    assert_rows(filtered_df, [(site,) for site in expected or range(5)])


def test_select_sites_raises_when_all_ranks_are_out_of_range(spark, messy_dir):
    for selection in ("999", "999999", "0"):
        with pytest.raises(InvalidSelection):
            steps.select_sites(spark, messy_dir, selection)


def test_ordered_queries_return_sorted_rows(spark, sample_dir):
    requests = [
        row.total_requests for row in steps.order_requests(spark, sample_dir).collect()
    ]
    assert requests == sorted(requests, reverse=True)
    alerts = steps.order_alerts(spark, sample_dir).collect()
    sort_keys = [(row.report_date, row.revenue, -row.cost) for row in alerts]
    assert len(set(sort_keys)) > 50 and sort_keys == sorted(sort_keys)

"""Tests for upserts and streaming jobs with late data, replayed batches and restarts."""

from datetime import timedelta
from itertools import count
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siteyield import AlertRule, ParquetWarehouse, Period, SchemaMismatch
from siteyield.jobs.derived_tables import run_active_counts, run_domain_history
from siteyield.jobs.upserts import CurrentCosts, run_cost_upsert, run_visitors_upsert
from siteyield.plans import alerts_sql, streams_sql
from siteyield.streaming import calls, money, traffic
from siteyield.streaming.replay import replay
from tests.comparing import assert_matches_sql, assert_rows
from tests.tables import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    answer,
    at,
    cost,
    make_request,
    revenue,
    make_time_series_body,
    write_file,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes input rows, runs a job from its checkpoint and returns its result."""
    file_ids = count()

    def run(job, **tables):
        for table, rows in tables.items():
            write_file(
                tmp_path / f"inbox/{table}.parquet/{next(file_ids)}.parquet",
                table,
                rows,
            )
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return job.result()

    return run


def test_merge_replaces_accumulates_or_ignores_snapshot(spark, warehouse, tmp_path):
    table = CurrentCosts(spark, tmp_path)
    steps = [
        ("a", cost(1, 1.0, at("10:00")), (1, 1.0)),
        ("b", cost(1, 2.0, at("11:00")), (1, 2.0)),
        ("c", cost(1, 4.0, at("11:00:00.5")), (2, 6.0)),
        ("c", cost(1, 4.0, at("11:00:00.5")), (2, 6.0)),
        ("d", cost(1, 8.0, at("10:30")), (2, 6.0)),
    ]
    for batch_id, row, expected in steps:
        table.merge(batch_id, warehouse(ad_costs=[row]).costs())
        assert_rows(table.read().select("n_rows", "cost"), [expected])


def test_incremental_upserts_within_one_week_match_full_load(warehouse, tmp_path):
    loaded_rows = [cost(1, 3.0, at(day=DAY_BEFORE))]
    steps = [
        ([cost(1, 1.0)], [(1, 1.0)]),
        ([cost(2, 5.0), cost(1, 1.0)], [(1, 2.0), (2, 5.0)]),
        ([], [(1, 2.0), (2, 5.0)]),
        (
            [cost(1, 9.0, at("21:00")), cost(2, 1.0, loaded_at=at("22:00"))],
            [(1, 9.0), (2, 6.0)],
        ),
    ]
    for rows, expected in steps:
        loaded_rows += rows
        merged_df = run_cost_upsert(warehouse(ad_costs=loaded_rows), tmp_path)
        assert_rows(merged_df.select("site_id", "cost"), [(1, 3.0), *expected])


def test_second_upsert_pushes_down_loaded_at_filter(
    warehouse, tmp_path, monkeypatch, plan_of
):
    tables = warehouse(ad_costs=[cost(1, 1.0)])
    mock_split = Mock(return_value={})
    run_cost_upsert(tables, tmp_path)
    monkeypatch.setattr("siteyield.jobs.upserts.split_into_batches", mock_split)
    run_cost_upsert(tables, tmp_path)
    assert "GreaterThanOrEqual(loaded_at,2024-01-1" in plan_of(
        mock_split.call_args[0][0], "formatted"
    )


def test_upserts_newer_response_with_id_inside_merged_range(warehouse, tmp_path):
    def make_response(response_id, visitors, fetch_time, **overrides):
        body = make_time_series_body((DAY, visitors))
        return answer(
            "a", body, response_id=response_id, fetched_at=at(fetch_time), **overrides
        )

    def upsert_visitors(responses, since=None):
        tables = warehouse(visitor_responses=responses)
        return run_visitors_upsert(tables, tmp_path, since, n_batches=1).select(
            "visitors"
        )

    initial = [make_response(1, 10, "10:00"), make_response(9, 5, "09:00")]
    assert_rows(upsert_visitors(initial), [(10,)])
    updates = [
        make_response(4, 12, "11:00"),
        make_response(5, 99, "12:00", http_status=500),
    ]
    assert_rows(upsert_visitors(initial + updates, since=DAY_AFTER), [(10,)])
    assert_rows(upsert_visitors(initial + updates, since=DAY), [(12,)])


def test_derived_tables_are_replaced_or_extended(warehouse, tmp_path):
    for domain in ("old", "new"):
        history_df = run_domain_history(
            warehouse(ad_requests=[make_request(1, domain, 1)]), tmp_path
        )
    assert_rows(history_df, [(1, "new", DAY, None, 1)])
    for day, sites in [(DAY, [1, 2]), (DAY_AFTER, [9]), (DAY_AFTER, [2, 3])]:
        tables = warehouse(
            ad_revenue=[revenue(site, 1.0, report_date=day) for site in sites]
        )
        counts_df = run_active_counts(tables, tmp_path, Period.of(day))
    assert_rows(
        counts_df.filter("grain = 'all'").select("n_rows", "approx_sites"), [(4, 3)]
    )


def test_late_revenue_retracts_alert_without_rewriting_other_partitions(
    spark, tmp_path, deliver
):
    job = money.RefreshAlerts(spark, tmp_path / "out")
    assert (
        deliver(job, ad_costs=[cost(1, 5.0), cost(1, 6.0, at(day=DAY_BEFORE))]).count()
        == 2
    )
    previous_day_files = job.alerts.read({str(DAY_BEFORE)}).inputFiles()
    alerts_df = deliver(
        money.RefreshAlerts(spark, tmp_path / "out"), ad_revenue=[revenue(1, 9e6)]
    )
    assert_rows(alerts_df, [(DAY_BEFORE, 1, "unknown", 6.0, 0.0)])
    assert alerts_df.inputFiles() == previous_day_files


def test_streaming_alerts_with_lookback_match_backfill(spark, messy_dir, tmp_path):
    job = money.RefreshAlerts(spark, tmp_path / "out", AlertRule(lookback_days=7))
    alerts_df = replay(job, ParquetWarehouse(spark, messy_dir), tmp_path / "inbox")
    assert job.alerts.has_applied(2)
    assert_matches_sql(alerts_df, alerts_sql.ALERT_BACKFILL, messy_dir)


def test_late_snapshots_update_and_retract_warning(spark, tmp_path, deliver):
    job = money.IntradayWarnings(spark, tmp_path / "out")
    assert_rows(
        deliver(job, ad_costs=[cost(1, 5.0, at("18:00"))]).select("cost_so_far"),
        [(5.0,)],
    )
    assert_rows(
        deliver(job, ad_costs=[cost(1, 3.0, at("15:00"))]).select("cost_so_far"),
        [(3.0,)],
    )
    assert deliver(job, ad_revenue=[revenue(1, 2e6, at("15:00"))]).isEmpty()


def test_each_batch_publishes_changed_site_days(spark, tmp_path, deliver):
    job = money.LatestRevenue(spark, tmp_path / "out")
    deliver(job, ad_revenue=[revenue(1, 1e6), revenue(2, 1e6)])
    deliver(job, ad_revenue=[revenue(2, 2e6), revenue(2, 7e6, at("10:00"))])
    published_df = spark.read.parquet(str(job.changes))
    changes_df = published_df.select("batch", "site_id", "revenue", "n_superseded")
    assert_rows(changes_df, [(0, 1, 1.0, 0), (0, 2, 1.0, 0), (1, 2, 3.0, 1)])


def test_failure_before_publishing_changes_does_not_double_count(
    spark, tmp_path, deliver, monkeypatch
):
    job = money.LatestRevenue(spark, tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(money, "write_table", Mock(side_effect=OSError))
        deliver(job, ad_revenue=[revenue(1, 1e6)])
    assert_rows(deliver(job).select("n_rows", "revenue"), [(1, 1.0)])
    assert spark.read.parquet(str(job.changes)).count() == 1


def test_late_snapshots_split_and_close_feed_gaps(spark, tmp_path, deliver):
    def ingest_and_get_gap_days(*day_offsets):
        rows = [cost(1, 1.0, at() + timedelta(days=n)) for n in day_offsets]
        gaps = deliver(job, ad_costs=rows).orderBy("last_seen").collect()
        return [row.silent_seconds / 86_400 for row in gaps]

    job = money.CostFeedSilences(
        spark, tmp_path / "out", as_of=at() + timedelta(days=7)
    )
    assert ingest_and_get_gap_days(0, 4) == [4, 3]
    assert ingest_and_get_gap_days(2, 6) == [2, 2, 2]
    assert ingest_and_get_gap_days(1, 3, 3.5, 5) == []


def test_redelivered_responses_are_deduplicated(spark, tmp_path, deliver):
    job = calls.VisitorDecode(spark, tmp_path / "out")
    responses = [answer("a", make_time_series_body((DAY, 3))), answer("b", "<html>")]
    deliver(job, visitor_responses=responses * 2)
    deliver(job, visitor_responses=responses)
    assert_rows(job.good.read().select("domain", "items.visitors"), [("a", [3])])
    assert_rows(
        job.quarantine.read().select("verdict", "body"), [("bad_json", "<html>")]
    )


@pytest.mark.parametrize(
    ("job_type", "last_table", "statement"),
    [
        (money.RefreshAlerts, "alerts", streams_sql.ALL_ALERTS),
        (money.IntradayWarnings, "warnings", streams_sql.INTRADAY_WARNINGS),
        (calls.VisitorDecode, "quarantine", streams_sql.RESPONSE_VERDICTS),
        (calls.FetchHealth, "calls", streams_sql.FETCH_HEALTH),
    ],
    ids=["alerts", "warnings", "decode", "health"],
)
def test_restart_after_failure_between_table_writes_is_exactly_once(
    spark, messy_dir, tmp_path, side_by_side, job_type, last_table, statement
):
    def check(job_type, last_table, statement):
        input_dir = tmp_path / last_table / "inbox"
        output_dir = tmp_path / last_table / "out"
        failing_job = job_type(spark, output_dir)
        getattr(failing_job, last_table).replace = Mock(side_effect=OSError("stopped"))
        with pytest.raises(StreamingQueryException, match="stopped"):
            replay(
                failing_job, ParquetWarehouse(spark, messy_dir), input_dir, n_batches=2
            )
        restarted_job = job_type(spark, output_dir)
        restarted_job.start(input_dir).awaitTermination()
        assert_matches_sql(restarted_job.result(), statement, messy_dir)

    side_by_side(check)


@pytest.mark.parametrize(
    ("job_type", "table", "state"),
    [
        (traffic.RequestTotals, "ad_requests", "totals"),
        (traffic.TrafficRatios, "ad_requests", "sides"),
        (money.LatestRevenue, "ad_revenue", "last_snapshots"),
        (money.RefreshAlerts, "ad_costs", "last_snapshots"),
        (money.IntradayWarnings, "ad_costs", "snapshots"),
        (money.CostFeedSilences, "ad_costs", "active_days"),
    ],
)
def test_single_row_batch_is_read_once_and_writes_one_state_row(
    spark, tmp_path, side_by_side, job_type, table, state
):
    def check(job_type, table, state):
        input_dir = tmp_path / job_type.__name__ / "inbox"
        output_dir = tmp_path / job_type.__name__ / "out"
        for batch_id, sites in enumerate([range(1, 50), [7]]):
            existing_files = set(output_dir.glob(f"{state}/*/*/*.parquet"))
            rows = [
                make_request(n, "a", 1) | cost(n, 1.0) | revenue(n, 1.0) for n in sites
            ]
            write_file(input_dir / f"{table}.parquet/{batch_id}.parquet", table, rows)
            query = job_type(spark, output_dir).start(input_dir)
            query.awaitTermination()
        (new_file,) = set(output_dir.glob(f"{state}/*/*/*.parquet")) - existing_files
        assert pq.read_metadata(new_file).num_rows == 1
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1

    side_by_side(check)


def test_running_stream_processes_new_files(spark, tmp_path):
    job = traffic.RequestTotals(spark, tmp_path / "out")
    query = job.start(tmp_path / "inbox", every="200 milliseconds")
    try:
        for n in (1, 2):
            write_file(tmp_path / "new", "ad_requests", [make_request(1, "a", 5)])
            (tmp_path / "new").rename(
                tmp_path / f"inbox/ad_requests.parquet/{n}.parquet"
            )
            query.processAllAvailable()
            assert_rows(job.result(), [(1, DAY, "a", 5 * n, 0)])
    finally:
        query.stop()


def test_stream_rejects_files_with_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "ad_requests.parquet"))
    with pytest.raises(SchemaMismatch):
        traffic.RequestTotals(spark, tmp_path / "out").start(tmp_path)

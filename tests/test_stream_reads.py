"""Tests for how often the cost and revenue streams scan and aggregate their stored state."""

import json
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from siteyield.session import create_small_df
from siteyield.sinks import stored_table
from siteyield.sinks.stored_table import StoredTable
from siteyield.storage import StoragePath
from siteyield.streaming import money
from tests.comparing import assert_rows
from tests.tables import DAY, DAY_BEFORE, at, cost, revenue, write_file

SCHEMA = "day int, n long"


@pytest.fixture
def follow(tmp_path, with_settings, plan_of):
    """Provide a helper that runs a job on cost/revenue batches and returns the last write's plan."""
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_batches(job, table, *batches):
        table.replace = Mock(wraps=table.replace)
        for batch_index, batch in enumerate(batches):
            for feed, rows in zip(("ad_costs", "ad_revenue"), batch, strict=True):
                write_file(
                    tmp_path / f"inbox/{feed}.parquet/{batch_index}.parquet", feed, rows
                )
            job.run(str(tmp_path / "inbox"))
        written_df = table.replace.call_args[0][1]
        written_df.collect()
        return plan_of(written_df)

    return run_batches


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(StoragePath(spark, tmp_path), SCHEMA, "day", key=["n"])


def assert_files_sorted_by_feed(snapshots):
    for file in snapshots.uncombined().inputFiles():
        is_cost = pq.read_table(file)["is_cost"].to_pylist()
        assert is_cost == sorted(is_cost)


def test_stored_rows_are_counted_without_scan(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(type(spark.range(0)), "count", Mock(side_effect=AssertionError))
    for batch_id in (0, 1, 1, 2):
        table.append(
            batch_id, create_small_df(spark, [(1, 5), (1, 5), (2, None)], SCHEMA)
        )
    assert [
        table.count_stored(partitions) for partitions in ({"1"}, {"2", "3"}, None)
    ] == [6, 3, 9]
    table.replace(3, create_small_df(spark, [], SCHEMA), {"1"})
    assert table.count_stored(None) == len(table.read().collect()) == 3


def test_append_after_commit_without_row_counts(spark, table, tmp_path):
    table.append(0, create_small_df(spark, [(1, 5), (1, 6)], SCHEMA))
    commit = json.loads((tmp_path / "_commits/1.json").read_text()) | {"version": 2}
    commit.pop("n_rows", None)
    (tmp_path / "_commits/2.json").write_text(json.dumps(commit))
    table.append(1, create_small_df(spark, [(1, 7), (2, 8)], SCHEMA))
    assert [table.count_stored(partitions) for partitions in ({"1"}, {"2"}, None)] == [
        3,
        1,
        4,
    ]


def test_alert_refresh_computes_affected_keys_and_sums_once(spark, tmp_path, follow):
    job = money.RefreshAlerts(spark, tmp_path / "out")
    first_batch = [cost(n, 2.0) for n in range(1, 21)], [
        revenue(n, 5e5) for n in range(1, 21)
    ]
    plan = follow(job, job.alerts, first_batch, ([cost(1, 1.0)], [revenue(2, 6e5)]))
    # One scan each for the affected (site, date) keys, the cost snapshots, the revenue snapshots,
    # and the other sites' alerts.
    assert plan.count("FileScan") == 4
    assert plan.count("- Exchange") <= 10
    assert_files_sorted_by_feed(job.snapshots)
    expected = [(1, 3.0), *((n, 2.0) for n in range(3, 21))]
    assert_rows(job.result().select("site_id", "cost"), expected)


def test_alerts_handle_invalid_rows_and_snapshots_split_across_batches(
    spark, tmp_path, follow
):
    job = money.RefreshAlerts(spark, tmp_path / "out")
    previous_day_ts = at(day=DAY_BEFORE)
    invalid_costs = [
        cost(None, 1.0),
        cost(0, 1.0),
        cost(3, None),
        cost(4, 1.0) | {"snapshot_ts": None},
    ]
    costs = [cost(1, 2.0), cost(1, float("nan")), cost(2, 1.0), *invalid_costs]
    null_domain_row = revenue(1, 2e5, at("21:00"), domain=None)
    superseded_rows = [
        revenue(1, 9e6, at("10:00"), domain=domain) for domain in ("b", "a")
    ]
    first_batch = [*costs, cost(1, 7.0, previous_day_ts)], [
        null_domain_row,
        superseded_rows[0],
    ]
    follow(
        job,
        job.alerts,
        first_batch,
        (costs, [null_domain_row, superseded_rows[1]]),
        ([], []),
    )
    expected = [(DAY, 1, "b", 4.0, 0.4), (DAY, 2, "unknown", 2.0, 0.0)]
    assert_rows(job.result(), [*expected, (DAY_BEFORE, 1, "unknown", 7.0, 0.0)])


def test_warnings_compute_affected_keys_and_sums_once(spark, tmp_path, follow):
    job = money.IntradayWarnings(spark, tmp_path / "out")
    first_batch = [cost(n, 2.0) for n in range(1, 21)], [
        revenue(n, 5e5) for n in range(1, 21)
    ]
    plan = follow(job, job.warnings, first_batch, ([cost(1, 1.0)], [revenue(2, 6e5)]))
    assert plan.count("FileScan") == 4
    # One aggregation per feed.
    assert plan.count("partial_sum(amount") == 2
    assert_files_sorted_by_feed(job.snapshots)
    expected = [(1, 3.0), *((n, 2.0) for n in range(3, 21))]
    assert_rows(job.result().select("site_id", "cost_so_far"), expected)


def test_warnings_handle_invalid_rows_and_snapshots_split_across_batches(
    spark, tmp_path, follow
):
    job = money.IntradayWarnings(spark, tmp_path / "out")
    invalid_costs = [cost(None, 1.0), cost(0, 1.0), cost(3, None), cost(4, 1.0, None)]
    costs = [cost(1, 2.0), cost(1, float("nan")), *invalid_costs]
    revenues = [revenue(1, 2e5), revenue(1, None), revenue(1, 9e6, at("21:00"))]
    # The costs of site 2 cancel out across the two batches.
    first_costs = [*costs, cost(2, 0.1), cost(2, 0.2)]
    second_costs = [*costs, cost(2, -0.3)]
    follow(
        job, job.warnings, (first_costs, revenues), (second_costs, revenues), ([], [])
    )
    assert_rows(job.result().drop("warned_at"), [(1, DAY, 4.0, 0.4)])

"""Tests for the daily alert checks on the snapshot streams: notices, messages and restarts."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siteyield import AlertRule
from siteyield.storage import StoragePath
from siteyield.streaming import notices
from siteyield.streaming.notices import AlertNotices
from tests.comparing import assert_rows
from tests.tables import DAY, DAY_BEFORE, at, cost, revenue, write_file

FIRST, SECOND, THIRD, FOURTH = (DAY + timedelta(days=n) for n in range(1, 5))


@pytest.fixture
def run_at(spark, tmp_path):
    """Return a helper that writes input rows and restarts the job from its checkpoint at `now`."""
    file_ids = count()

    def run(now, rule=AlertRule(), **tables):
        for table, rows in tables.items():
            write_file(
                tmp_path / f"inbox/{table}.parquet/{next(file_ids)}.parquet",
                table,
                rows,
            )
        job = AlertNotices(
            spark, tmp_path, rule, FIRST, destination="ops", clock=lambda: now
        )
        job.run(str(tmp_path / "inbox"))
        return job.notices.read().drop("report_date")

    return run


def read_messages(output_dir):
    files = sorted(output_dir.glob("outbox/notice_date=*/*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_checks_are_point_in_time_and_immutable(run_at, tmp_path):
    restated = revenue(1, 5e6, at("12:00", FIRST), domain="new.example")
    inputs = {
        "ad_costs": [cost(1, 2.0), cost(0, 1.0)],
        "ad_revenue": [revenue(1, 5e5), restated],
    }
    assert_rows(run_at(at("11:59:59", FIRST), **inputs), [])
    expected = [
        (FIRST, 1, "raised", 2.0, 0.5, "site1.example"),
        (SECOND, 1, "withdrawn", 2.0, 5.0, "new.example"),
    ]
    assert_rows(run_at(at("12:00", SECOND)), expected)

    late_inputs = {
        "ad_costs": [cost(2, 3.0)],
        "ad_revenue": [revenue(2, 9e6, report_date=DAY_BEFORE)],
    }
    expected.append((THIRD, 2, "raised", 3.0, 0.0, "site2.example"))
    assert_rows(
        run_at(at("12:00", FOURTH), AlertRule(lookback_days=2), **late_inputs), expected
    )
    messages = read_messages(tmp_path)
    assert [(record["n_raised"], record["n_withdrawn"]) for record in messages] == [
        (1, 0),
        (0, 1),
        (1, 0),
    ]
    _, withdrawn = messages[1]["message"]["embeds"][0]["fields"]
    assert f"{DAY} | 1 | new.example | 2.00 | 5.000000" in withdrawn["value"]


def test_partially_loaded_snapshot_is_summed_as_of_each_check(run_at):
    amounts = {FIRST: 6e5, SECOND: 6e5, FOURTH: -12e5}
    parts = [
        revenue(1, micros, at("20:00"), loaded_at=at("11:00", day))
        for day, micros in amounts.items()
    ]
    superseded = revenue(1, 1e5, at("10:00"), loaded_at=at("11:00", THIRD))
    notices_df = run_at(
        at("12:00", FOURTH), ad_costs=[cost(1, 2.0)], ad_revenue=[*parts, superseded]
    )
    expected = [
        (FIRST, "raised", 0.6),
        (SECOND, "withdrawn", 1.2),
        (FOURTH, "raised", 0.0),
    ]
    assert_rows(notices_df.select("notice_date", "notice_kind", "revenue"), expected)


def test_message_is_published_exactly_once(run_at, tmp_path, monkeypatch):
    now = at("12:00", FIRST)
    inputs = {"ad_costs": [cost(1, 2.0)]}
    for target, attr_name in [
        (notices, "notice_digest"),
        (StoragePath, "publish_partitions"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(target, attr_name, Mock(side_effect=OSError("stopped")))
            run_at(now, **inputs)
        inputs = {}
    assert_rows(run_at(now), [(FIRST, 1, "raised", 2.0, 0.0, "unknown")])
    assert len(read_messages(tmp_path)) == 1
    (tmp_path / f"outbox/notice_date={FIRST}").rename(tmp_path / "relayed")
    assert run_at(now).count() == 1
    assert read_messages(tmp_path) == []


def test_source_schema_feeds_use_read_time_as_load_time(spark, tmp_path):
    (tmp_path / "inbox/spend.parquet").mkdir(parents=True)
    costs = pa.table({"site_id": [7], "timestamp": [at()], "metrics_cost": [4.0]})
    pq.write_table(costs, tmp_path / "inbox/spend.parquet/0.parquet")
    future_time = datetime.now(UTC) + timedelta(days=2)
    job = AlertNotices(spark, tmp_path, first_day=FIRST, clock=lambda: future_time)
    job.run(str(tmp_path / "inbox"), stored_names={"ad_costs": "spend"})
    (notice,) = job.result().collect()
    assert notice[1:] == (DAY, 7, "raised", 4.0, 0.0)
    assert future_time.date() - notice.notice_date <= timedelta(days=2)
    assert not (tmp_path / "outbox").exists()


def test_running_job_checks_on_schedule_without_new_files(spark, tmp_path, monkeypatch):
    write_file(
        tmp_path / "inbox/ad_costs.parquet/0.parquet", "ad_costs", [cost(1, 2.0)]
    )
    sleep = Mock(side_effect=[None, InterruptedError])
    monkeypatch.setattr(notices, "time", Mock(sleep=sleep))
    clock = Mock(side_effect=[at("11:58", FIRST), at("12:03", FIRST)])
    job = AlertNotices(spark, tmp_path, clock=clock)
    with pytest.raises(InterruptedError):
        job.run(str(tmp_path / "inbox"), every="5 minutes")
    sleep.assert_called_with(300)
    assert_rows(job.result(), [(FIRST, DAY, 1, "raised", 2.0, 0.0)])

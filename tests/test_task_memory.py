"""Tests for task memory in the cost and revenue streams: rows per task and aggregates per stage."""

import re
from collections import Counter
from unittest.mock import Mock

from pyspark.sql import functions as F

from siteyield.sinks.stored_table import StoredTable
from siteyield.storage import StoragePath
from siteyield.streaming.money import RefreshAlerts
from siteyield.streaming.notices import AlertNotices
from tests.comparing import assert_rows
from tests.tables import DAY, DAY_AFTER, cost, revenue, write_file

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_hash_aggregates_per_stage(plan):
    """Return the maximum number of HashAggregate operators with no exchange between them."""
    exchange_stack, counts = [(-1, -1)], Counter()
    for index, (indent, operator) in enumerate(
        re.findall(r"^([ :+-]*)(\w+)", plan, re.MULTILINE)
    ):
        while exchange_stack[-1][0] >= len(indent):
            exchange_stack.pop()
        if operator.endswith("Exchange"):
            exchange_stack.append((len(indent), index))
        counts[exchange_stack[-1]] += operator == "HashAggregate"
    return max(counts.values())


def capture_written_df(job, table, input_dir):
    """Run the job on one site that triggers an alert and return the DataFrame written to `table`."""
    for feed, row in [("ad_costs", cost(1, 2.0)), ("ad_revenue", revenue(1, 5e5))]:
        write_file(input_dir / f"{feed}.parquet/0.parquet", feed, [row])
    table.replace = Mock(wraps=table.replace)
    job.run(str(input_dir))
    return table.replace.call_args[0][1]


def test_read_parallelism_scales_with_stored_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("siteyield.operators.batches.ROWS_PER_TASK", 100)
    table_dir = StoragePath(spark, tmp_path)
    n_rows = 200 * spark.sparkContext.defaultParallelism
    table = StoredTable(
        table_dir, "id long, day date", "day", lambda df: df.distinct(), ["id"]
    )
    for n in (1, 2):
        table.append(
            n, spark.range((n - 1) * n_rows, n * n_rows).withColumn("day", F.lit(DAY))
        )
        sizes = [
            size
            for _, size in table.read()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(sizes) == n * n_rows and max(sizes) < 150


def test_alert_notices_avoid_collect_set_and_limit_aggregates_per_stage(
    spark, tmp_path, with_settings, plan_of
):
    with_settings(NO_BROADCAST_CONF)
    job = AlertNotices(spark, tmp_path / "out", first_day=DAY_AFTER, last_day=DAY_AFTER)
    plan = plan_of(capture_written_df(job, job.notices, tmp_path / "inbox"))
    assert 0 < max_hash_aggregates_per_stage(plan) <= 5 and "collect_set" not in plan
    assert_rows(job.result(), [(DAY_AFTER, DAY, 1, "raised", 2.0, 0.5)])


def test_alert_refresh_limits_aggregates_per_stage(
    spark, tmp_path, with_settings, plan_of
):
    with_settings(NO_BROADCAST_CONF)
    job = RefreshAlerts(spark, tmp_path / "out")
    assert (
        0
        < max_hash_aggregates_per_stage(
            plan_of(capture_written_df(job, job.alerts, tmp_path / "inbox"))
        )
        <= 5
    )
    assert_rows(job.result(), [(DAY, 1, "site1.example", 2.0, 0.5)])

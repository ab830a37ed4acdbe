"""Tests for query plan properties that matter at scale but go unnoticed on small data."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from siteyield import AlertRule, ParquetWarehouse, Period
from siteyield.operators import snapshots, traffic
from siteyield.operators.alerts import low_revenue_alert
from siteyield.operators.filters import filter_by_sites
from siteyield.operators.joins import lookup_join, semi_join_on_ids
from siteyield.operators.profiling import preview_table
from siteyield.operators.ranking import add_row_numbers
from siteyield.plans import alerts, money, tables, visitors, volume
from siteyield.session import create_small_df
from tests.comparing import assert_rows, collect_rows
from tests.tables import DAY, cost, revenue

# Simulate cluster-scale data with a few megabytes: disable auto-broadcast and lower AQE thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_daily_alert_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    source = ParquetWarehouse(spark, sample_dir)
    day = Period.of(DAY)
    plan = plan_of(
        low_revenue_alert(source.costs(day), source.revenue(day)), "formatted"
    )
    cost_filters, *revenue_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "GreaterThanOrEqual(snapshot_ts" in cost_filters
        and "LessThan(snapshot_ts" in cost_filters
    )
    assert all(
        "LessThanOrEqual(report_date,2024-01-15)" in filters
        for filters in revenue_filters
    )
    assert not re.search("campaign|impressions|loaded_at", plan)


@pytest.mark.parametrize("lookback_days", [1, 7])
def test_alert_scans_revenue_once_and_joins_on_site_and_date(
    spark, sample_dir, plan_of, lookback_days
):
    source = ParquetWarehouse(spark, sample_dir)
    rule = AlertRule(lookback_days=lookback_days)
    plan = plan_of(low_revenue_alert(source.costs(), source.revenue(), rule))
    assert plan.count("FileScan") == 2
    assert re.findall(r"Join \[(\w+)#\w+(?:, (\w+))?", plan) == [
        ("site_id", "report_date")
    ]
    assert plan_of(money.latest_revenue(spark, sample_dir)).count("FileScan") == 1


def test_date_filter_is_pushed_down_for_timestamp_ntz(spark, tmp_path, plan_of):
    timestamps = [datetime(2024, 1, day, hour) for day in (15, 16) for hour in (2, 3)]
    schema = "site_id long, timestamp timestamp_ntz, metrics_cost double"
    df = create_small_df(
        spark, [(site, ts, 1.0) for site, ts in enumerate(timestamps)], schema
    )
    df.write.parquet(f"{tmp_path}/ad_costs.parquet")
    costs_df = ParquetWarehouse(spark, tmp_path).costs(Period.of(DAY))
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(costs_df, "formatted")
    )
    assert "GreaterThanOrEqual(timestamp,2024-01-15T03:00" in pushed_filters
    assert "LessThan(timestamp,2024-01-16T03:00" in pushed_filters
    assert_rows(costs_df.select("site_id"), [(1,), (2,)])


def test_preview_does_not_scan_all_partitions(spark):
    failing_column = F.when(F.col("id") >= 100, F.raise_error("read too far")).cast(
        "int"
    )
    df = spark.range(0, 10_000, numPartitions=100).withColumn("other", failing_column)
    assert preview_table("many", df).count() == 10


@pytest.mark.parametrize(
    "query",
    [
        alerts.alert_changes,
        alerts.campaign_wasted_spend,
        money.cost_revenue_as_of,
        money.recent_domain,
        money.site_unit_economics,
        tables.feed_gaps,
        visitors.traffic_summary,
        visitors.domain_coverage,
        volume.ranked_sites,
        volume.request_concentration,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, messy_dir, plan_of, query
):
    plan = plan_of(query(spark, messy_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_response_body_is_parsed_once_and_never_shuffled(spark, messy_dir, plan_of):
    plan = plan_of(visitors.visitors_in_period(spark, messy_dir))
    downstream_plan, _ = plan.split("Generate inline", 1)
    assert plan.count("from_json") == 1 and "body#" not in downstream_plan


def test_top_k_limit_is_applied_before_shuffle(spark, messy_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(volume.top_sites(spark, messy_dir))
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one site, domain and snapshot."""
    key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    return spark.range(0, 90_000, numPartitions=16).select(
        key.alias("site_id"),
        key.cast("string").alias("domain"),
        F.date_add(F.lit(DAY), (key % 2).cast("int")).alias("report_date"),
        F.timestamp_seconds(key).alias("snapshot_second"),
        F.abs(F.xxhash64("id")).alias("total_requests"),
    )


def test_joins_split_skewed_partitions(skewed, with_settings, plan_of):
    with_settings(LARGE_SCALE_CONF)
    visitors_df = skewed.groupBy("domain", "report_date").agg(
        F.count("*").alias("visitors")
    )
    for joined_df in (
        snapshots.get_latest_snapshot(skewed),
        traffic.join_requests_with_visitors(skewed, visitors_df),
        filter_by_sites(skewed, skewed),
    ):
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_does_not_match_null_keys(spark, how):
    df = create_small_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "key int, mine string"
    )
    lookup_df = create_small_df(
        spark, [(1, "x"), (0, "y"), (None, "z")], "key int, theirs string"
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_semi_join_broadcasts_ids_only_within_limit(spark, with_settings, plan_of):
    with_settings(LARGE_SCALE_CONF)
    for limit, is_broadcast in [(3, True), (2, False)]:
        matched_df = semi_join_on_ids(
            spark.range(9), spark.range(3), max_broadcast=limit
        )
        assert_rows(matched_df, [(0,), (1,), (2,)])
        assert ("Broadcast" in plan_of(matched_df)) == is_broadcast


def test_global_row_numbering_uses_multiple_partitions(skewed, with_settings):
    with_settings(LARGE_SCALE_CONF)
    ranked_df = add_row_numbers(
        skewed.select("site_id", "total_requests"), ["site_id", "total_requests"]
    )
    assert ranked_df.rdd.getNumPartitions() > 8
    rows = sorted(collect_rows(ranked_df), key=lambda row: row[1:])
    assert [row_number for row_number, *_ in rows] == list(range(1, 90_001))

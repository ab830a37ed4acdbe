"""Tests for reading, profiling, extracting and ingesting the warehouse tables."""

import math
from datetime import datetime
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteyield import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
    Period,
    SchemaMismatch,
)
from siteyield.jobs.alerts import run_low_revenue_alert
from siteyield.operators import profiling
from siteyield.plans.defaults import REPORT_DAY
from siteyield.plans.tables import table_preview
from siteyield.session import create_small_df
from siteyield.sources.schemas import COSTS, REQUESTS, conform_to_schema
from tests.comparing import assert_rows, collect_rows
from tests.tables import DAY, at, cost, revenue, write_tables


def test_conform_to_schema_renames_and_casts_columns(spark):
    source_df = create_small_df(
        spark,
        [(Decimal(7), datetime(2024, 3, 10, 2, 30), "2024-03-09", 1)],
        "site_id decimal(20, 0), timestamp timestamp_ntz, date string, other int",
    )
    target_schema = StructType.fromDDL(
        "site_id bigint, snapshot_ts timestamp, report_date date"
    )
    conformed_df = conform_to_schema(source_df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert collect_rows(conformed_df) == [
        (7, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 9).date())
    ]
    with pytest.raises(SchemaMismatch, match="snapshot_ts"):
        conform_to_schema(source_df.drop("timestamp"), target_schema)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "kind"),
    [(Decimal(2**63), "decimal(20, 0)"), (1.5, "double"), ("one", "string")],
)
def test_lossy_or_invalid_cast_raises(spark, with_settings, ansi, value, kind):
    with_settings({"spark.sql.ansi.enabled": ansi})
    source_df = create_small_df(spark, [(value,)], f"site_id {kind}")
    with pytest.raises(Exception, match="site_id must be bigint"):
        conform_to_schema(source_df, StructType.fromDDL("site_id bigint")).collect()


def test_incomplete_load_is_not_read_as_empty_table(spark, tmp_path):
    (tmp_path / "ad_costs.parquet/_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        ParquetWarehouse(spark, tmp_path).costs()


def test_profiling_reports_unreadable_table_and_continues(spark, tmp_path, caplog):
    write_tables(tmp_path, ad_costs=[cost(1, 1.0)])
    (tmp_path / "broken.parquet").write_text("made up, and not Parquet")
    tables = ParquetWarehouse(spark, tmp_path, only=["ad_costs", "broken"])
    assert_rows(
        profiling.count_table_rows(tables, ["gone"]),
        [
            ("ad_costs", False, True, 7, 1),
            ("broken", False, True, None, None),
            ("gone", True, False, None, None),
        ],
    )
    assert {
        row.table_name for row in profiling.build_column_inventory(tables).collect()
    } == {"ad_costs"}
    assert (
        "reading table broken failed" in caplog.text and "missing: gone" in caplog.text
    )


def test_catalog_warehouse_reads_tables_and_column_metadata(spark, warehouse):
    spark.sql("CREATE DATABASE ads")
    costs_df = warehouse(ad_costs=[cost(1, 2.0)]).read(COSTS)
    costs_df.withMetadata("metrics_cost", {"comment": "so far"}).write.saveAsTable(
        "ads.spend"
    )
    tables = CatalogWarehouse(spark, "ads", {COSTS: "spend"})
    assert collect_rows(tables.costs(Period.of(DAY)).select("site_id", "amount")) == [
        (1, 2.0)
    ]
    matches_df = profiling.search_columns(
        profiling.build_column_inventory(tables), ["COST$"]
    )
    assert_rows(matches_df, [("spend", 3, "metrics_cost", "double", "so far", "COST$")])


def test_preview_returns_complete_rows_without_duplicates(spark):
    df = spark.range(0, 40, numPartitions=20).selectExpr(
        "id AS `a.b`", "repeat(id, 30) AS text"
    )
    cells = {row[1:3]: row[3] for row in collect_rows(profiling.preview_table("t", df))}
    ids = [cells[n, "a.b"] for n in range(1, 6)]
    assert len(cells) == 10 and len(set(ids)) == 5
    assert [cells[n, "text"] for n in range(1, 6)] == [
        (text * 30)[:17] + "..." for text in ids
    ]


def test_table_preview_samples_each_feed(spark, sample_dir, empty_dir):
    preview_df = table_preview(spark, sample_dir)
    expected_cell_counts = [
        ("ad_revenue", 3 * 8),
        ("ad_costs", 5 * 7),
        ("ad_requests", 5 * 7),
    ]
    assert_rows(preview_df.groupBy("table_name").count(), expected_cell_counts)
    dates_df = preview_df.filter(
        "table_name = 'ad_revenue' AND column_name = 'report_date'"
    )
    assert_rows(dates_df.select("cell"), [(str(REPORT_DAY),)] * 3)
    assert table_preview(spark, empty_dir).isEmpty()


def test_jdbc_read_of_bulk_loaded_day_has_balanced_partitions(spark, sample_dir):
    url = "jdbc:derby:memory:slices"
    day = Period.of(REPORT_DAY)
    requests_df = ParquetWarehouse(spark, sample_dir).read(REQUESTS, day)
    skewed_site_id = F.when(F.col("site_id") % 3 == 0, -7).otherwise(F.col("site_id"))
    requests_df = requests_df.withColumns(
        {"site_id": skewed_site_id, "loaded_at": F.lit(at())}
    )
    requests_df.write.jdbc(f"{url};create=true", REQUESTS)
    by_partition = (
        DatabaseWarehouse(spark, url)
        .read(REQUESTS, day)
        .groupBy(F.spark_partition_id())
    )
    sizes = [size for _, size in by_partition.count().collect()]
    assert sum(sizes) == requests_df.count() and max(sizes) < 1.5 * sum(sizes) / 8


def test_database_warehouse_rejects_sql_injection_and_uses_read_only_sessions():
    session = MagicMock()
    database = DatabaseWarehouse(
        session, "jdbc:mysql://warehouse.example/ads", {"user": "me"}
    )
    for read in (database.scan_table, database.count_rows):
        with pytest.raises(ValueError, match="not the name"):
            read("ad_costs; DROP TABLE ad_costs")
    database.count_rows('ads."cost feed"')
    options = session.read.format().options.call_args.kwargs
    assert (
        options["sessionInitStatement"].endswith("READ ONLY")
        and options["user"] == "me"
    )

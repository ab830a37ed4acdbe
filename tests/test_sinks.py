"""Tests for CSV reports, batch writes to StoredTable, and the shared working directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteyield.session import get_checkpoint_dir, create_small_df, new_work_dir
from siteyield.sinks import stored_table
from siteyield.sinks.csv_reports import read_csv, write_csv, write_csv_per_report
from siteyield.sinks.stored_table import StoredTable
from siteyield.storage import StoragePath
from tests.comparing import assert_rows
from tests.tables import read_csv_rows

TEXT_SCHEMA = "n int, first string, last string"
TABLE_SCHEMA = "day int, n bigint"

tricky_text = (
    st.text(st.sampled_from(',"\\\r\n\t #\x00\ufeffa')) | st.text() | st.none()
)


@settings(max_examples=6)
@given(texts=st.lists(tricky_text, min_size=100))
@example(
    texts=[
        None,
        "",
        " ",
        '""',
        "\\N",
        "null",
        "a\r\nb",
        "\r",
        " a ",
        '"\0',
        "x" * 100_000,
    ]
)
def test_csv_round_trip_preserves_text(spark, tmp_path, texts):
    output_dir = StoragePath(spark, tmp_path)
    rows = [(n, text, text) for n, text in enumerate(texts)]
    write_csv(create_small_df(spark, rows, TEXT_SCHEMA), output_dir, "report")
    assert_rows(
        read_csv(spark, [output_dir / "report"], TEXT_SCHEMA).drop("report_name"), rows
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content", ["n,first,last\nx,a,b", "n,first,last\n1,a", "a,b,c\n1,a,b"]
)
def test_reading_malformed_report_raises(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, [StoragePath(spark, tmp_path)], TEXT_SCHEMA).collect()


def test_old_report_is_kept_on_failed_write_and_backed_up_on_overwrite(spark, tmp_path):
    output_dir = StoragePath(spark, tmp_path)
    write_csv(spark.range(1), output_dir, "report")
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(9).select(F.raise_error("lost").cast("int")),
            output_dir,
            "report",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["report"]
    write_csv(spark.range(1, 2), output_dir, "report")
    (backup_dir,) = tmp_path.glob("_replaced/report.*")
    assert (read_csv_rows(backup_dir)[1:], read_csv_rows(tmp_path / "report")[1:]) == (
        [["0"]],
        [["1"]],
    )


def test_large_report_is_written_in_parallel_and_stays_sorted(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report_name = (
        F.when(F.col("id") < 900, "large").otherwise("small").alias("report_name")
    )
    df = (
        spark.range(1_000)
        .select("id", report_name)
        .orderBy("report_name", F.desc("id"))
    )
    write_csv_per_report(df, StoragePath(spark, tmp_path))
    assert len(list(tmp_path.glob("large/*.csv"))) > 4
    assert read_csv_rows(tmp_path / "large")[1:] == [
        [str(n)] for n in reversed(range(900))
    ]


class TestStoredTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: StoredTable(
            StoragePath(spark, tmp_path), TABLE_SCHEMA, partition_by="day"
        )

    @pytest.fixture
    def add(self, spark):
        def merge_batch(table, batch_id, *rows):
            table.merge(
                batch_id,
                create_small_df(spark, rows, TABLE_SCHEMA),
                lambda combined_df: combined_df.groupBy("day").agg(
                    F.sum("n").alias("n")
                ),
            )

        return merge_batch

    @pytest.mark.parametrize(("first", "second"), [(0, 1), ("b", "a")])
    def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
        self, open_table, add, first, second
    ):
        add(open_table(), first, (1, 5), (2, 5))
        unaffected_files = open_table().read({"1"}).inputFiles()
        for batch_id in (second, second, first):
            add(open_table(), batch_id, (2, 1), (3, 1))
        assert_rows(open_table().read(), [(1, 5), (2, 6), (3, 1)])
        assert open_table().read({"1"}).inputFiles() == unaffected_files

    def test_appended_files_are_compacted(self, spark, open_table, monkeypatch):
        monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
        table = open_table()
        for batch_id in range(5):
            table.append(
                batch_id, create_small_df(spark, [(1, batch_id)], TABLE_SCHEMA)
            )
            assert len(table.read().inputFiles()) <= 2
        assert_rows(table.read(), [(1, batch_id) for batch_id in range(5)])

    def test_partial_sums_are_combined_on_read_and_compaction(
        self, spark, tmp_path, monkeypatch
    ):
        def sum_by_day(df):
            return df.groupBy("day").agg(F.sum("n").alias("n"))

        monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
        table = StoredTable(
            StoragePath(spark, tmp_path), TABLE_SCHEMA, "day", sum_by_day
        )
        for batch_id in (0, 1, 1, 2, 2):
            assert table.append(
                batch_id, create_small_df(spark, [(1, batch_id)] * 2, TABLE_SCHEMA)
            ) == {"1"}
            assert_rows(table.last_written(), [(1, 2 * batch_id)])
        assert_rows(table.read(), [(1, 6)])

    def test_replace_with_empty_df_clears_partition(self, open_table, add):
        table = open_table()
        add(table, 0, (1, 5), (2, 5))
        table.replace(1, table.read().limit(0), {"2"})
        assert_rows(table.read(), [(1, 5)])

    def test_failure_before_commit_leaves_table_unchanged(
        self, open_table, add, monkeypatch
    ):
        add(open_table(), 0, (1, 5))
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(StoragePath, "move_to", Mock(side_effect=OSError))
            add(open_table(), 1, (1, 1))
        assert_rows(open_table().read(), [(1, 5)])
        add(open_table(), 1, (1, 1))
        assert_rows(open_table().read(), [(1, 6)])

    def test_writer_cleans_up_only_its_own_stale_files(
        self, open_table, add, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "KEPT_VERSIONS", 1)
        add(open_table(), 0, (1, 1))
        table = open_table()
        add(table, 1, (1, 1), (2, 1))
        (previous_run_dir,) = table.unused_folders()
        for batch_id in range(2, 6):
            add(table, batch_id, (1, 1))
        assert_rows(table.read(), [(1, 6), (2, 1)])
        assert Path(previous_run_dir).exists() and len(table.unused_folders()) == 2


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_work_dir(spark, "test")
    assert new_work_dir(spark, "test") != new_work_dir(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)

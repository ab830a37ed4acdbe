"""Tests that shard assignment is a valid, well-mixed and deterministic permutation."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siteyield.llm.sharding import Permutation, assign_shards, write_shards
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1_024, 1_025, 50_000])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions_of(indices)
    assert (np.sort(positions) == indices).all()
    assert (permutation.numbers_at(positions) == indices).all()


def test_positions_are_uncorrelated_with_indices_neighbours_and_other_seeds():
    indices = np.arange(50_000)
    positions, reseeded_positions = (
        Permutation(len(indices), seed).positions_of(indices) for seed in (0, 1)
    )
    for other in (indices, np.roll(positions, 1), reseeded_positions):
        assert abs(np.corrcoef(positions, other)[0, 1]) < 0.02


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**15)
    indices = np.array([0, 10**15 - 1])
    assert (permutation.numbers_at(permutation.positions_of(indices)) == indices).all()
    with pytest.raises(ValueError):
        permutation.positions_of(indices + 1)


def test_shard_and_slot_are_derived_from_row_number(spark):
    result_df = assign_shards(
        make_documents_df(spark, [(7 * n, "x") for n in range(99, -1, -1)]), 6, seed=5
    )
    positions = Permutation(100, seed=5).positions_of(np.arange(100)).tolist()
    expected = [
        (7 * n, position % 6, position // 6) for n, position in enumerate(positions)
    ]
    assert_rows(result_df.select("doc_id", "shard", "slot"), expected)


def test_writes_all_edge_case_rows_regardless_of_partitioning(spark, tmp_path):
    rows = [(1, "same")] * 40 + [
        (None, None),
        (None, ""),
        (2, "a"),
        (2, "b"),
        (3, "é" * 10**6),
    ]
    documents_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(documents_df.withColumn("slot", F.lit("theirs")), 4)
    assert_rows(sharded_df.drop("shard", "slot"), collect_rows(documents_df))
    reordered_df = (
        make_documents_df(spark, rows[::-1])
        .withColumn("slot", F.lit("theirs"))
        .repartition(5)
    )
    assert_rows(assign_shards(reordered_df, 4), collect_rows(sharded_df))

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert slots == [list(range(n)) for n in (12, 11, 11, 11)]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(spark.range(2_000).toDF("doc_id"), 1), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards/shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(2_000))

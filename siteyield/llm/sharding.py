"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

This avoids sorting by random keys or storing the permutation. A row's shard and slot depend on its
row number, the row count and the seed. The mapping is invertible, so the row number can be
recovered from any shard and slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.llm.arrays import GOLDEN_GAMMA, mix64
from siteyield.llm.work_tables import store
from siteyield.operators.ranking import add_row_numbers
from siteyield.session import ship_library

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``range(size)`` (Black and Rogaway, 2002).

    A Feistel network permutes the integers below the next power of four. Cycle walking re-permutes
    out-of-range values until they are below ``size``, taking fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def positions_of(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def numbers_at(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        rounds = np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
        return mix64(rounds * GOLDEN_GAMMA + np.uint64(self.seed % 2**64))

    def _walk(self, start: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(start).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"a number lies outside 0 to {self.size - 1}")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. Rows are numbered by ``order_by``, nulls first, and then
    by content hash, so the result is independent of the input partitioning and order. Duplicate
    rows get distinct positions. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(df.sparkSession)
    row_struct = F.struct("*")
    keys = {f"key_{n}": F.col(name) for n, name in enumerate(order_by)}
    # The final tiebreaker lets the sort spread identical rows across tasks, avoiding skew.
    keys |= {
        "content": F.xxhash64(row_struct.cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    keyed = df.select(
        row_struct.alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    numbered = add_row_numbers(keyed, list(keys), store)
    permutation = Permutation(numbered.count(), seed)

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions_of(row_numbers.to_numpy() - 1))

    output_row = F.col("row").dropFields("shard", "slot")
    output_row = output_row.withField(
        "shard", (F.col("position") % n_shards).cast("int")
    )
    output_row = output_row.withField("slot", F.expr(f"position div {n_shards:d}"))
    shuffled = numbered.withColumn("position", permute_row_numbers("place"))
    return shuffled.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order yields the rows in
    slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.session import materialize

# A million 64-bit IDs take tens of megabytes on each executor.
MAX_BROADCAST_IDS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with one row per key.

    The result equals ``df.join(lookup, keys, how)``. Adaptive query execution (AQE) broadcasts
    the lookup if it is small, and otherwise splits skewed partitions across tasks. However,
    skew handling only applies when both sides are read directly from a shuffle, and a lookup
    just aggregated by the same keys would reuse its partitioning. Null-safe join keys hash
    differently, which forces a separate shuffle of the lookup.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    renamed_lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(renamed_lookup, join_conditions, how).drop(*key_aliases.values())


def semi_join_on_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that match a row of ``keys`` on all of its columns.

    After a plain semi join, every downstream step that groups by these columns would run in the
    join's stage, each holding its own copy of the task's rows in memory. This join avoids that.
    """
    return lookup_join(df, keys.distinct(), keys.columns, "left_semi")


def anti_join_on_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the complement of :func:`semi_join_on_keys`.

    A query plan that uses both computes the keys only once.
    """
    return lookup_join(df, keys.distinct(), keys.columns, "left_anti")


def semi_join_on_ids(
    df: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Keep the rows of ``df`` whose ID is in ``ids``, a single integer column of the same name.

    The IDs are counted first and broadcast if there are at most ``max_broadcast``, which avoids
    shuffling ``df``.
    """
    return df.join(_broadcast_if_small(ids, max_broadcast), ids.columns, "left_semi")


def anti_join_on_ids(
    df: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the complement of :func:`semi_join_on_ids`."""
    return df.join(_broadcast_if_small(ids, max_broadcast), ids.columns, "left_anti")


def _broadcast_if_small(ids: DataFrame, max_broadcast: int) -> DataFrame:
    ids = materialize(ids)
    return F.broadcast(ids) if ids.count() <= max_broadcast else ids

"""Ranking operators: top-k, global row numbering and selection by rank."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteyield.errors import InvalidSelection
from siteyield.session import materialize, create_small_df

log = logging.getLogger(__name__)

DEFAULT_TOP_K = 10

Order = Sequence[Column | str]


def limit_rows(df: DataFrame, n: int, order_by: Order | None = None) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is omitted."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def get_top_k(
    df: DataFrame, order_by: Order, k: int = DEFAULT_TOP_K, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, with their 1-based rank as ``place``.

    Each task shuffles only its local top ``k`` rows per group, so groups can be of any size.
    """
    candidates = df if within else limit_rows(df, k, order_by)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    value_cols = [name for name in df.columns if name not in within]
    return candidates.select(*within, rank.alias("place"), *value_cols).filter(
        F.col("place") <= k
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Order,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a global 1-based row number as ``place``. ``order_by`` must have no ties.

    An unpartitioned window would sort everything in one task. Instead, this runs a distributed
    sort and offsets each partition by the row count of the preceding ones. ``persist``
    materializes the sorted rows.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = persist(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_row_id))
        next_row_number += n_rows
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    return sorted_df.join(F.broadcast(offsets_df), "_partition").select(
        (F.col("_row") + F.col("_shift")).alias("place"), *df.columns
    )


@dataclass(frozen=True)
class Selection:
    """The ranks a user selected from a numbered list. ``places=None`` selects all of them."""

    places: frozenset[int] | None = None

    @classmethod
    def parse(cls, text: str, allow_top: bool = True) -> Selection:
        """Parse ``all``, ``top10`` or ranks such as ``1,3,5``, ignoring case and padding."""
        choice = text.strip().lower()
        if choice == "all":
            return cls()
        if allow_top and choice == f"top{DEFAULT_TOP_K}":
            return cls(frozenset(range(1, DEFAULT_TOP_K + 1)))
        if not re.fullmatch(r"[-+]?\d+(\s*,\s*[-+]?\d+)*", choice):
            raise InvalidSelection(
                f"{text!r} is no selection; give 'all' or places like '1,3,5'"
            )
        return cls(frozenset(int(rank) for rank in choice.split(",")))

    def within(self, max_rank: int) -> Selection:
        """Restrict the selection to ranks 1 through ``max_rank``, logging any that are dropped."""
        if self.places is None:
            return self
        valid = frozenset(rank for rank in self.places if 1 <= rank <= max_rank)
        if not valid:
            raise InvalidSelection(f"no selected place lies between 1 and {max_rank}")
        if skipped := sorted(self.places - valid):
            log.warning(
                "skipping places %s: the list runs from 1 to %d", skipped, max_rank
            )
        return Selection(valid)


def select_sites(ranked_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter a ranking or site list to the rows whose ``place`` is selected."""
    if selection.places is None:
        return ranked_df
    return ranked_df.filter(F.col("place").isin(sorted(selection.places)))

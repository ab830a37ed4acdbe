"""Gibbs sampling for a hierarchical Pitman-Yor language model (Teh, 2006).

In the Chinese restaurant franchise representation, each context is a restaurant and each n-gram is
a dish in the restaurant of its prefix. Every table serving a dish sends one customer to its parent,
the n-gram without its first word. Unigrams share the root restaurant, which has a uniform base
distribution.

An n-gram that occurs once always has one customer at one table, so only repeated n-grams are
sampled. Totals are computed as raw counts minus the count reductions from those n-grams.

Dishes are hash-partitioned into *cells*, so even the largest restaurant causes no skew. A sweep
takes one shuffle per *level* (n-gram order minus one), from highest to lowest. Each cell resamples
its dishes in parallel, sends count reductions (``tallies``) to their contexts and parents, and
replies to incoming reductions with dish statistics (``menus``). Parent statistics therefore lag by
one sweep, as in approximate distributed Gibbs sampling (Newman et al., 2009). The dish records are
immutable, so they are partitioned once and excluded from these shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero
from siteyield.llm.arrays import from_binary, mix64, run_offsets, to_binary
from siteyield.llm.ngrams import assign_cells, hash_ngrams
from siteyield.llm.seating import sample_gamma, sample_table_counts
from siteyield.llm.tasks import Columns, map_cogroups
from siteyield.llm.words import distinct
from siteyield.llm.work_tables import WorkTables, dealt_once
from siteyield.operators.joins import union_all
from siteyield.session import create_small_df

DISH_DTYPE = np.dtype([("context", "u8"), ("parent", "u8"), ("count", "i8")])

_INBOX_SCHEMA = "kind string, cell long, sender long, records binary"
_MESSAGES_SCHEMA = f"{_INBOX_SCHEMA}, unseated long, sharing long"
_COUNTS_DTYPE = np.dtype(
    [("gram", "u8"), ("customers", "i8"), ("guests", "i8"), ("occupied", "i8")]
)
_DISH_STATS_DTYPE = np.dtype(
    [("probability", "f8"), ("guests", "i8"), ("occupied", "i8")]
)

# (message kind, destination cells, packed records for each destination)
MessageBatch = tuple[str, Sequence[int], pa.Array]


@dataclass(frozen=True)
class PitmanYor:
    """Settings for an n-gram model up to ``order``, averaged over ``samples`` sweeps after ``burn_in``.

    If ``discount`` is None, it is estimated per order from the number of n-grams seen once and twice.
    """

    order: int = 2
    discount: float | None = None
    strength: float = 5.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.order < 2 or self.samples < 1 or self.burn_in < 0 or self.strength <= 0:
            raise ValueError("order, samples, burn_in or strength is too small")
        if self.discount is not None and not 0 < self.discount < 1:
            raise ValueError("the discount must lie between 0 and 1")

    def discount_for(self, n_once: int, n_twice: int) -> float:
        estimate = (n_once + 1) / (n_once + 2 * n_twice + 2)
        return self.discount or min(max(estimate, 0.3), 0.95)

    def weights_shape(self, level: int) -> tuple[int, int]:
        """Return the shape of the sampled weights for one dish at ``level``.

        Each sample has three weights: the dish's discounted count, and the backoff and total weights
        of the restaurant that has this n-gram as its context. Highest-order n-grams store only their
        mean discounted count, because their restaurants' totals are constant.
        """
        return (1, 1) if level == self.order - 1 else (self.samples, 3)


@dataclass(frozen=True)
class FranchiseParams:
    """Global model parameters and corpus statistics needed by every task."""

    settings: PitmanYor
    discounts: Sequence[float]
    n_distinct: Sequence[int]
    n_tokens: int
    n_cells: int

    @property
    def uniform(self) -> float:
        """Base probability of each vocabulary word, and of all out-of-vocabulary words combined."""
        return 1 / (self.n_distinct[0] + 1)

    def restaurant(
        self, level: int, n_customers: np.ndarray, n_tables: np.ndarray
    ) -> tuple:
        """Return a restaurant's backoff weight and total weight."""
        strength = self.settings.strength
        return strength + self.discounts[level] * n_tables, strength + n_customers


def run_gibbs_sampler(
    work_tables: WorkTables, dish_dfs: Sequence[DataFrame], franchise: FranchiseParams
) -> tuple[list[DataFrame], list[tuple[float, float]]]:
    """Run all Gibbs sweeps, starting from one table per dish.

    ``dish_dfs`` has one DataFrame per level, holding each ``cell``'s ``DISH_DTYPE`` ``records``
    sorted by hash. Returns the dish weights in the same layout, and the root restaurant's backoff
    and total weights for each sample.
    """
    settings = franchise.settings
    outboxes = {}
    root_weights = []
    n_customers = franchise.n_distinct[1]
    n_tables = franchise.n_distinct[0]

    def select_messages(level: int, kind: str) -> DataFrame:
        return (
            outboxes[level]
            .filter(F.col("kind") == kind)
            .select("kind", "cell", "sender", "records")
        )

    def build_inbox(level: int) -> DataFrame:
        sources = {level: "weights", level + 1: "tallies", level - 1: "menus"}
        received = [
            select_messages(source, kind)
            for source, kind in sources.items()
            if source in outboxes
        ]
        return union_all(
            received
            or [create_small_df(dish_dfs[level].sparkSession, [], _INBOX_SCHEMA)]
        )

    with dealt_once(dish_dfs, "cell", franchise.n_cells) as partitioned_dfs:
        # Dish statistics propagate up one level per sweep, so the highest order is first
        # resampled in sweep 0.
        for sweep in range(1 - settings.order, settings.burn_in + settings.samples):
            root_stats = np.array(
                [(franchise.uniform, n_customers, n_tables)], _DISH_STATS_DTYPE
            )
            for level in reversed(range(settings.order)):
                resample_fn = partial(
                    _resample_cell, franchise, level, sweep, root_stats
                )
                messages = map_cogroups(
                    partitioned_dfs[level],
                    build_inbox(level),
                    "cell",
                    resample_fn,
                    _MESSAGES_SCHEMA,
                )
                outbox = work_tables.store(messages)
                if level in outboxes:
                    work_tables.drop(outboxes[level])
                outboxes[level] = outbox
            reductions = (
                outboxes[0]
                .agg(coalesce_zero(F.sum("unseated")), coalesce_zero(F.sum("sharing")))
                .first()
            )
            n_customers, n_tables = (franchise.n_tokens - n for n in reductions)
            if sweep >= settings.burn_in:
                root_weights.append(franchise.restaurant(0, n_customers, n_tables))
    return [
        select_messages(level, "weights").select("cell", "records")
        for level in sorted(outboxes)
    ], root_weights


def _resample_cell(
    franchise: FranchiseParams,
    level: int,
    sweep: int,
    root: np.ndarray,
    own: pa.Table,
    inbox: pa.Table,
) -> Columns:
    """Run one sweep for a cell. Its first message also carries the cell's total count reductions."""
    cell = _CellState(franchise, level, root, own, inbox)
    if cell.has_menus:
        cell.draw(sweep)
    outbox = [
        cell.weights(sweep - franchise.settings.burn_in),
        cell.tallies(),
        cell.menus(),
    ]
    kinds, targets, records = zip(*filter(None, outbox), strict=True)
    kinds = np.repeat(kinds, list(map(len, targets)))
    reductions = ((kinds == "weights") * values.sum() for values in cell.absorbed())
    senders = np.full(len(kinds), cell.number)
    return (
        kinds,
        np.concatenate(targets),
        senders,
        pa.concat_arrays(records),
        *reductions,
    )


class _CellState:
    """Sampler state for one cell, built from its dishes and inbox. Each dish starts with one table."""

    def __init__(
        self,
        franchise: FranchiseParams,
        level: int,
        root: np.ndarray,
        own: pa.Table,
        inbox: pa.Table,
    ):
        self._franchise = franchise
        self._level = level
        self.number = own["cell"][0].as_py()
        self._weights_so_far = _read_messages(inbox, "weights", np.float32)[0]
        dishes = from_binary(own["records"], DISH_DTYPE)[0]
        self._grams = hash_ngrams(dishes["context"], dishes["parent"])
        self._counts = dishes["count"]
        self._tables = np.ones(len(dishes), np.int64)

        # "guests" and "occupied" count the customers and tables of the restaurant that has this
        # n-gram as its context.
        reductions, self._asked_bounds, self._askers = _read_messages(
            inbox, "tallies", _COUNTS_DTYPE
        )
        self._asked = np.searchsorted(self._grams, reductions["gram"])
        self._customers, self._guests, self._occupied = (
            self._counts - _sum_by_index(self._asked, reductions[name], len(dishes))
            for name in ("customers", "guests", "occupied")
        )
        lower_order_keys = np.concatenate(
            [dishes["context"], dishes["parent" if level else "context"]]
        )
        self._needed, _, codes = distinct(lower_order_keys)
        self._contexts, self._parents = np.split(codes, 2)
        self._menus = (
            _read_messages(inbox, "menus", _DISH_STATS_DTYPE)[0] if level else root
        )
        self.has_menus = len(self._menus) > 0

    def draw(self, sweep: int) -> None:
        settings = self._franchise.settings
        discount = self._franchise.discounts[self._level]
        salts = np.random.default_rng([settings.seed, sweep + settings.order]).bytes(16)
        restaurant_salt, dish_salt = np.frombuffer(salts, np.uint64)
        shapes = np.maximum(settings.strength / discount + self._menus["occupied"], 1)
        scales = sample_gamma(
            shapes[: len(self._needed)], mix64(self._needed ^ restaurant_salt)
        )
        rates = scales[self._contexts] * self._menus["probability"][self._parents]
        self._tables = sample_table_counts(
            self._customers, rates, discount, mix64(self._grams ^ dish_salt)
        )

    def absorbed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each dish's count reductions: raw count minus customers, and raw count minus tables."""
        return self._counts - self._customers, self._counts - self._tables

    def weights(self, sample_idx: int) -> MessageBatch:
        """Return the accumulated sample weights as a message from the cell to itself."""
        settings = self._franchise.settings
        weights = self._weights_so_far
        shape = (len(self._grams), *settings.weights_shape(self._level))
        if sample_idx >= 0:
            weights = (
                weights.reshape(shape).copy()
                if sample_idx
                else np.zeros(shape, np.float32)
            )
            if self._level == settings.order - 1:
                weights[:, 0, 0] += self._own_weights() / settings.samples
            else:
                context_weights = self._franchise.restaurant(
                    self._level + 1, self._guests, self._occupied
                )
                weights[:, sample_idx] = np.column_stack(
                    [self._own_weights(), *context_weights]
                )
        return "weights", [self.number], to_binary(weights)

    def tallies(self) -> MessageBatch | None:
        if not self._level:
            return None
        customer_reduction, table_reduction = self.absorbed()
        reductions = (
            (self._parents, table_reduction),
            (self._contexts, customer_reduction),
            (self._contexts, table_reduction),
        )
        sums = (
            _sum_by_index(indices, values, len(self._needed))
            for indices, values in reductions
        )
        records = _to_structured_array(_COUNTS_DTYPE, self._needed, *sums)
        targets = assign_cells(self._needed, self._franchise.n_cells)
        offsets = run_offsets(targets)
        return "tallies", targets[offsets[:-1]], to_binary(records, offsets)

    def menus(self) -> MessageBatch | None:
        if not (self.has_menus and len(self._asked)):
            return None
        lower_stats = self._menus
        backoff_weight, total = self._franchise.restaurant(
            self._level, lower_stats["guests"], lower_stats["occupied"]
        )
        backoff_mass = (
            backoff_weight[self._contexts] * lower_stats["probability"][self._parents]
        )
        probability = (self._own_weights() + backoff_mass) / total[self._contexts]
        dish_stats = _to_structured_array(
            _DISH_STATS_DTYPE, probability, self._guests, self._occupied
        )
        return (
            "menus",
            self._askers,
            to_binary(dish_stats.take(self._asked), self._asked_bounds),
        )

    def _own_weights(self) -> np.ndarray:
        return self._customers - self._franchise.discounts[self._level] * self._tables


def _read_messages(
    inbox: pa.Table, kind: str, dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    """Return the records, offsets and senders of all messages of one kind, sorted by sender."""
    messages = inbox.filter(pc.equal(inbox["kind"], kind)).sort_by("sender")
    return *from_binary(messages["records"], dtype), messages["sender"].to_numpy()


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(columns, dtype).view(dtype, np.ndarray)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)

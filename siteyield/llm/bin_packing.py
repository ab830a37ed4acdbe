"""Best-fit decreasing bin packing, refined by local search over item exchanges."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Return bins of item indices, placing items largest first into the tightest bin that fits."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = bisect_left(open_bins, (sizes[item], 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(best_fit)
        bins[bin_idx].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_idx))
    return bins


def improve_packing(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins while the sum of squared bin loads increases.

    An exchange moves items or swaps them one-for-one or two-for-one. Squaring favours filling a
    fuller bin from an emptier one, which consolidates free space until whole bins are empty. The
    result is a local optimum and contains no empty bins.
    """
    index = _ExchangeIndex([list(items) for items in bins], sizes, capacity)
    pending = dict.fromkeys(np.argsort(-index.fills, kind="stable").tolist())
    while pending:
        bin_idx, _ = pending.popitem()
        partner = index.trade(bin_idx)
        if partner is not None:
            pending |= dict.fromkeys((partner, bin_idx))
    return [items for items in index.bins if items]


class _ExchangeIndex:
    """Tracks the bins and each underfull bin's exchange candidates: subsets of up to two items."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self.bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self.fills = np.array([self._weigh(items) for items in bins], np.int64)
        self._lots: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        self._offers = np.empty((3, 0), np.int64)
        self._renew_offers(range(len(bins)))

    def trade(self, bin_idx: int) -> int | None:
        """Apply the bin's best exchange and return the partner bin, or None if there is no gain."""
        if not self._lots[bin_idx]:
            return None
        partners, size_in, is_pair = self._offers
        load = self.fills[bin_idx]
        partner_loads = self.fills[partners]
        # The gain is convex in the net size transferred, so only the extremes can be optimal.
        lower = size_in - (self._capacity - load)
        upper = size_in + (self._capacity - partner_loads)
        ceilings, floors = self._nearest_lots(bin_idx)
        size_out = np.stack(
            [
                ceilings[is_pair, lower.clip(0)],
                floors[is_pair, upper.clip(max=self._capacity)],
            ]
        )
        gains = (size_in - size_out) * (size_in - size_out + load - partner_loads)
        gains *= (size_out >= lower) & (size_out <= upper) & (partners != bin_idx)
        bound, candidate = np.unravel_index(gains.argmax(), gains.shape)
        if gains[bound, candidate] <= 0:
            return None
        partner = int(partners[candidate])
        self._move(self._lots[bin_idx][size_out[bound, candidate]], bin_idx, partner)
        self._move(self._lots[partner][size_in[candidate]], partner, bin_idx)
        self._offers = self._offers[:, (partners != bin_idx) & (partners != partner)]
        self._renew_offers((bin_idx, partner))
        return partner

    def _weigh(self, items: Sequence[int]) -> int:
        return sum(self._sizes[item] for item in items)

    def _move(self, items: Sequence[int], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
        self.fills[source] -= self._weigh(items)
        self.fills[target] += self._weigh(items)

    def _renew_offers(self, bin_indices: Sequence[int]) -> None:
        candidates = []
        for bin_idx in bin_indices:
            underfull = 0 < self.fills[bin_idx] < self._capacity
            subsets = self._lots[bin_idx] = (
                self._lots_of(self.bins[bin_idx]) if underfull else {}
            )
            candidates += [
                (bin_idx, size, len(subset) == 2) for size, subset in subsets.items()
            ]
        self._offers = np.hstack(
            [self._offers, np.array(candidates, np.int64).reshape(-1, 3).T]
        )

    def _lots_of(self, items: Bin) -> dict[int, tuple[int, ...]]:
        """Map each total size reachable with up to two items to the smallest such subset."""
        items_by_size = defaultdict(list)
        for item in items:
            items_by_size[self._sizes[item]].append(item)
        pool = [item for same_size in items_by_size.values() for item in same_size[:2]]
        return {
            self._weigh(subset): subset
            for n in (2, 1, 0)
            for subset in combinations(pool, n)
        }

    def _nearest_lots(self, bin_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return lookup tables of the bin's nearest subset size at or above/below each size.

        The second row of each table is used when receiving a pair and excludes the bin's own pairs.
        """
        available = np.zeros((2, self._capacity + 1), bool)
        for size, subset in self._lots[bin_idx].items():
            available[:, size] = True, len(subset) < 2
        sizes = np.arange(self._capacity + 1)
        sentinel = 2 * self._capacity
        ceilings = np.minimum.accumulate(
            np.where(available, sizes, sentinel)[:, ::-1], axis=1
        )[:, ::-1]
        return ceilings, np.maximum.accumulate(available * sizes, axis=1)

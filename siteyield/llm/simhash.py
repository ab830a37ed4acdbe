"""Sliding-window SimHash fingerprints (Charikar, 2002) and Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from siteyield.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

N_BLOCKS = 4
BLOCK_VALUES = 1 << 16
CANDIDATE_BATCH_SIZE = 1 << 20


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the fingerprints of all sliding windows, one array per window size.

    A bit is set if the features with that bit set carry more than half of the window's weight.
    Prefix sums make the cost independent of the window size. Several counters are packed into each
    64-bit word, and overflow is harmless as long as the counter dtype can hold one window's weight.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes) * int(weights.max(initial=1)))
    bits = (
        np.unpackbits(hashes.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    prefix_sums = np.zeros((len(hashes) + 1, 8 * counter_dtype.itemsize), np.uint64)
    np.multiply(
        bits.view(np.uint64), weights.astype(np.uint64)[:, None], out=prefix_sums[1:]
    )
    np.cumsum(prefix_sums, axis=0, out=prefix_sums)
    cum_weights = lengths_to_offsets(weights)
    for size in window_sizes:
        bit_weights = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        thresholds = ((cum_weights[size:] - cum_weights[:-size]) // 2).astype(
            counter_dtype
        )
        yield np.packbits(bit_weights > thresholds[:, None]).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) to find all fingerprints within a Hamming radius.

    If two fingerprints differ in at most ``radius`` bits, one of their four blocks differs in at
    most ``radius // 4``. Each block has a lookup table that indexes a fingerprint under every block
    value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = self._flips(radius)
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (lengths_to_offsets(counts).astype(np.int32), postings.astype(np.int32))
            )

    @classmethod
    def entries_per_fingerprint(cls, radius: int) -> int:
        return N_BLOCKS * len(cls._flips(radius))

    @staticmethod
    def _flips(radius: int) -> np.ndarray:
        masks = np.arange(BLOCK_VALUES, dtype=np.uint16)
        return masks[np.bitwise_count(masks) <= radius // N_BLOCKS]

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, entry) index pairs within the radius. Pairs may repeat."""
        for block, (offsets, postings) in zip(
            _split_into_blocks(queries), self._tables, strict=True
        ):
            keys = block.astype(np.intp)
            starts = offsets.take(keys)
            counts = offsets[1:].take(keys) - starts
            for query_idx in _batch_queries(counts):
                entry_idx = postings.take(
                    concat_ranges(starts[query_idx], counts[query_idx])
                )
                query_idx = np.repeat(query_idx, counts[query_idx])
                diff_bits = queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                if len(matches):
                    yield query_idx[matches], entry_idx[matches]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T


def _batch_queries(candidate_counts: np.ndarray) -> list[np.ndarray]:
    """Return the indices of queries with candidates, batched so the candidates fit in memory."""
    query_idx = np.flatnonzero(candidate_counts > 0)
    if candidate_counts.sum() <= CANDIDATE_BATCH_SIZE:
        return [query_idx]
    offsets = run_offsets(
        np.cumsum(candidate_counts[query_idx]) // CANDIDATE_BATCH_SIZE
    )
    return [query_idx[start:end] for start, end in pairwise(offsets)]

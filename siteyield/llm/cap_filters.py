"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their dot product exceeds a threshold.
Similar vectors share many filters, while unrelated ones share almost none. A code has millions of
directions, each composed of one codeword per block of coordinates. The few filters a vector passes
can therefore be list-decoded from its dot products with the codewords, without a full scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from siteyield.llm.arrays import GOLDEN_GAMMA, mix64, list_parent_indices, concat_ranges

FILTERS_PER_CODE = 3
MAX_BLOCK_WORDS = 256
MIN_BLOCK_WIDTH = 4
TARGET_MISS_RATE = 0.001
N_TRIAL_PAIRS = 2_000
# Caps are narrowed until a filter matches this many unrelated vectors on average.
FALSE_POSITIVES_PER_FILTER = 0.05


@dataclass(frozen=True)
class ProductCodes:
    """Randomly rotated codebooks: one matrix per code and block, with codewords as columns."""

    threshold: float
    words: np.ndarray

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter hash for every filter that each unit vector passes."""
        vectors = vectors.astype(np.float32)
        matches = [
            self._list(vectors @ blocks, name=code_idx << 32 | vectors.shape[1])
            for code_idx, blocks in enumerate(self.words)
        ]
        rows, filters = map(np.concatenate, zip(*matches, strict=True))
        return rows, filters

    def _list(
        self, dot_products: np.ndarray, name: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, extending prefixes block by block and pruning any that can't pass.

        A vector's slack is the margin by which its best direction exceeds the threshold. Each
        codeword consumes slack equal to its deficit relative to the best codeword in its block.
        """
        block_max = dot_products.max(axis=2)
        slack = block_max.sum(axis=0, dtype=np.float64) - self.threshold
        rows = np.flatnonzero(slack >= 0)
        remaining = slack[rows]
        hashes = np.full(len(rows), name, np.uint64)
        for deficits in block_max[:, :, None] - dot_products:
            vector_idx, word_idx = np.nonzero(deficits <= slack[:, None])
            # Deficits are below 4, so a single key sorts by vector and then by deficit.
            keys = 4.0 * vector_idx + deficits[vector_idx, word_idx]
            order = np.argsort(keys)
            starts = np.searchsorted(vector_idx, rows)
            n_words = (
                np.searchsorted(keys[order], 4.0 * rows + remaining, side="right")
                - starts
            )
            parents = list_parent_indices(n_words)
            selected = word_idx[order[concat_ranges(starts, n_words)]]
            rows = rows[parents]
            remaining = np.maximum(remaining[parents] - deficits[rows, selected], 0)
            hashes = mix64(hashes[parents] * GOLDEN_GAMMA + selected.astype(np.uint64))
        return rows, hashes


@lru_cache(maxsize=4)
def design_codes(
    dimension: int, min_cosine: float, n_vectors: int, seed: int
) -> ProductCodes:
    """Build codes with about 99.9% recall at ``min_cosine`` and near-perfect recall above it.

    More vectors require narrower caps, in which similar pairs collide less often. The collision
    probability of one code is therefore estimated on random pairs, and enough independent codes
    are generated to reach the target recall.
    """
    tan_half_angle = math.tan(math.acos(min(min_cosine, 0.97)) / 2)
    for sharpness in np.linspace(0.25, 1, 31) * min(1.6, 0.35 * math.sqrt(dimension)):
        slope = sharpness / (tan_half_angle * math.sqrt(dimension))
        threshold = slope / math.hypot(slope, 1)
        cap_fraction = _cap_area_fraction(dimension, threshold)
        if cap_fraction * n_vectors <= FALSE_POSITIVES_PER_FILTER:
            break
    n_directions = FILTERS_PER_CODE / cap_fraction
    n_blocks = math.ceil(math.log(n_directions, MAX_BLOCK_WORDS))
    n_blocks = max(min(n_blocks, dimension // MIN_BLOCK_WIDTH), 1)
    n_words = math.ceil(n_directions ** (1 / n_blocks))

    rng = np.random.default_rng([seed, dimension])

    def sample_code() -> np.ndarray:
        rotation = np.linalg.qr(rng.standard_normal((dimension, dimension))).Q
        blocks = [
            basis @ _normalize_rows(rng.standard_normal((n_words, basis.shape[1]))).T
            for basis in np.array_split(rotation, n_blocks, axis=1)
        ]
        return np.array(blocks, np.float32) / math.sqrt(n_blocks)

    collision_prob = _estimate_collision_probability(
        ProductCodes(threshold, sample_code()[None]), min_cosine, rng
    )
    n_codes = math.ceil(
        math.log(TARGET_MISS_RATE, 1 - min(max(collision_prob, 0.01), 0.9))
    )
    return ProductCodes(threshold, np.array([sample_code() for _ in range(n_codes)]))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _estimate_collision_probability(
    code: ProductCodes, cosine: float, rng: np.random.Generator
) -> float:
    left, orthogonal = rng.standard_normal((2, N_TRIAL_PAIRS, code.words.shape[2]))
    left = _normalize_rows(left)
    orthogonal = _normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    left_hits, right_hits = (
        set(zip(*code.decode(side), strict=True)) for side in (left, right)
    )
    return len({row for row, _ in left_hits & right_hits}) / N_TRIAL_PAIRS


def _cap_area_fraction(dimension: int, threshold: float) -> float:
    """Return the fraction of the sphere whose dot product with an axis exceeds the threshold."""
    if dimension == 1:
        return 0.5
    angles = (np.arange(20_000) + 0.5) * math.pi / 20_000
    density = np.sin(angles) ** (dimension - 2)
    return density[np.cos(angles) >= threshold].sum() / density.sum()

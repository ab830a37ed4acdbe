"""Vectorized word splitting and hashing that avoids creating a Python object per word.

Words and shingles are identified by 64-bit hashes throughout this package.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siteyield.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    list_sums,
    mix64,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head = uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        remaining_bytes = np.repeat(lengths[long_idx], n_tail_chunks) - offsets
        tail = uint64_view[np.repeat(self.starts[long_idx], n_tail_chunks) + offsets]
        tail &= _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        tail -= offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_idx] = mix64(
            hashes[long_idx] + list_sums(mix64(tail), lengths_to_offsets(n_tail_chunks))
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        return to_binary(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).view(pa.string())

    def span(self, text_idx: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the start and end code point offsets of an inclusive word range in a text."""
        offsets = np.array(
            [self.text_starts[text_idx], self.starts[first_word], self.ends[last_word]]
        )
        text_start, start, end = (
            offsets - np.searchsorted(self._trailing_bytes, offsets)
        ).tolist()
        return start - text_start, end - text_start

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts have no words."""
    return _split(texts, lambda data: (data != ord(" ")) & (data - ord("\t") > 4))


def split_normalized_words(texts: pa.Array, digits: bool = True) -> Words:
    """Split texts into lowercase runs of Unicode letters and, optionally, digits.

    Null texts have no words.
    """
    separator_regex = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        is_letter = (data - ord("a") < 26) | (data > 0x7F)
        return is_letter | (data - ord("0") < 10) if digits else is_letter

    return _split(
        pc.replace_substring_regex(pc.utf8_lower(texts), separator_regex, " "),
        is_word_byte,
    )


def _split(texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]) -> Words:
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * 8
    )
    data, text_starts = from_binary(padded, np.uint8)
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    return Words(data, text_starts, boundaries[0::2].copy(), boundaries[1::2].copy())


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, the index of one occurrence of each, and inverse indices."""
    # Sorting values is much faster than argsort, so pack each index into the low bits of its hash.
    # A second sort fixes the rare cases where the truncated hash bits affect the order.
    hashes, index_bits = hashes.view(np.uint64), len(hashes).bit_length()
    truncated_bits = max(int(hashes.max(initial=0)).bit_length() + index_bits - 64, 0)
    order = hashes >> truncated_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    order.sort()
    order = (order & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    offsets = run_offsets(sorted_hashes)
    inverse = np.empty_like(order)
    inverse[order] = list_parent_indices(np.diff(offsets))
    return sorted_hashes[offsets[:-1]], order[offsets[:-1]], inverse


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive values."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.full(n_ngrams, size, np.uint64)
    for offset in range(size):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA + hashes[offset : offset + n_ngrams]
        )
    return ngram_hashes

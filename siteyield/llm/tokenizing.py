"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from siteyield.llm.arrays import lengths_to_offsets, find_sorted_indices, concat_ranges
from siteyield.llm.words import distinct, split_on_whitespace

MAX_CACHED_IDS = 8_000_000
ENCODE_BATCH_SIZE = 256

_PROBE_TEXT = " Plain words,  it's\tsplit:\n\n12 times\r\n\x0b\x0cor so. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    # Each task gets one core, but by default the library starts a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Batch encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False).ids``.

    Many tokenizers discard whitespace and encode each word independently. For those, token IDs are
    cached per word, which saves most of the work. The cache is cleared when it is full.
    """

    def __init__(self, tokenizer: Tokenizer, max_remembered: int = MAX_CACHED_IDS):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._max_remembered = max_remembered
        per_word_ids = chain.from_iterable(map(self._encode, _PROBE_TEXT.split()))
        self._splits_words = self._encode(_PROBE_TEXT) == list(per_word_ids)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Null texts have no tokens."""
        if not self._splits_words:
            return self._encode_each(texts.fill_null(""))
        if len(self._ids) > self._max_remembered:
            self._forget()
        words = split_on_whitespace(texts)
        hashes, word_idx, inverse = distinct(words.hashes())
        is_uncached = find_sorted_indices(self._hashes, hashes) < 0
        self._remember(
            hashes[is_uncached],
            *self._encode_each(words.strings(word_idx[is_uncached])),
        )
        cache_idx = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_idx][inverse]
        lengths = self._lengths[cache_idx][inverse]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for batch in batched(texts.to_pylist(), ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            lengths
        )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = self._lengths = self._ids = np.empty(0, np.int32)

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

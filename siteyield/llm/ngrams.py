"""Encode blocks of documents, extract their n-grams and assign those to hash buckets (cells)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siteyield.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    decode_byte_planes,
    mix64,
    concat_ranges,
    to_binary,
    encode_byte_planes,
)
from siteyield.llm.tasks import Columns
from siteyield.llm.words import distinct, split_on_whitespace

EOS_HASH = np.uint64(1)

BLOCK_SCHEMA = """doc_ids array<long>, learned binary, lengths binary, words binary, codes binary,
    n_tokens long, n_learned long"""


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of a single order within a block.

    ``contexts`` and ``parents`` are the indices of each n-gram's prefix and suffix among the
    (n-1)-grams. ``at`` holds the index of the n-gram ending at each position in ``tokens``.
    """

    keys: np.ndarray
    contexts: np.ndarray
    parents: np.ndarray
    tokens: np.ndarray
    at: np.ndarray


def encode_block(documents: pa.RecordBatch) -> Columns:
    """Dictionary-encode documents into one row with distinct word hashes and a code per token."""
    words = split_on_whitespace(pc.ascii_lower(documents["text"]))
    vocabulary, _, codes = distinct(
        np.insert(words.hashes(), words.bounds[1:], EOS_HASH)
    )
    train_mask = np.asarray(documents["learned"])
    lengths = np.diff(words.bounds) + 1
    return (
        pa.ListArray.from_arrays([0, documents.num_rows], documents["doc_id"]),
        *map(to_binary, (train_mask, lengths, vocabulary)),
        encode_byte_planes(codes),
        [lengths.sum()],
        [lengths[train_mask].sum()],
    )


class EncodedBlock:
    """Reader for a row from :func:`encode_block`. Each text's first word has EOS as its context."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.lengths = from_binary(row["lengths"], np.int64)[0]
        self.learned = from_binary(row["learned"], bool)[0]
        vocabulary = from_binary(row["words"], np.uint64)[0]
        codes = decode_byte_planes(row["codes"])
        word_ids = np.arange(len(vocabulary))
        self.words = NGrams(
            vocabulary, np.zeros_like(word_ids), word_ids, np.arange(len(codes)), codes
        )

    def longer(
        self,
        lower_order: NGrams,
        n: int,
        key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> NGrams:
        """Build the n-grams from the full set of (n-1)-grams, applying ``key_filter`` if given."""
        ending_at = self.words.at
        positions = self.words.tokens
        if n > 2:
            ending_at = np.zeros_like(ending_at)
            positions = positions[concat_ranges(0, self.lengths) >= n - 2]
            ending_at[lower_order.tokens] = lower_order.at
        if key_filter and len(positions):
            hashes = lower_order.keys[ending_at]
            positions = positions[
                key_filter(hash_ngrams(hashes[positions - 1], hashes[positions]))
            ]
        contexts = ending_at[positions - 1]
        parents = ending_at[positions]
        _, unique_idx, codes = distinct(contexts * len(lower_order.keys) + parents)
        contexts = contexts[unique_idx]
        parents = parents[unique_idx]
        keys = hash_ngrams(lower_order.keys[contexts], lower_order.keys[parents])
        return NGrams(keys, contexts, parents, positions, codes)


def hash_ngrams(contexts: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Combine context and parent hashes into n-gram hashes. A unigram (context 0) keeps its word hash."""
    return mix64(contexts) * GOLDEN_GAMMA + parents


def assign_cells(keys: np.ndarray, n_cells: int) -> np.ndarray:
    """Range-partition n-gram hashes into cells, so sorting by hash also sorts by cell."""
    return ((keys >> 32) * n_cells >> 32).astype(np.min_scalar_type(n_cells))

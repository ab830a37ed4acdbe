"""Benchmark decontamination: detect exact or lightly edited benchmark items in documents.

Sliding windows of roughly an item's length are fingerprinted at every word of every document. A
window whose SimHash is close to that of an item window yields a candidate position for the whole
item, which is verified by exact weighted shingle similarity. The corpus is never shuffled: items
are broadcast in shards of bounded size, with one corpus scan per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)
from siteyield.llm.simhash import HammingIndex, compute_window_fingerprints
from siteyield.llm.tasks import Columns, id_column, map_texts, text_column
from siteyield.llm.words import hash_ngrams, split_normalized_words
from siteyield.llm.work_tables import WorkTables, store
from siteyield.operators.joins import lookup_join, union_all, anti_join_on_ids

MAX_WEIGHT = 4
WORDS_PER_BATCH = 1 << 13
# Each item is indexed by all of its windows, using the largest of these sizes that fits in it.
WINDOW_SIZES = sorted({int(1.3**step) for step in range(100)})

_WORDS_SCHEMA = (
    "item long, item_id long, place long, word long, shingle long, opens boolean"
)
_PASSAGES_SCHEMA = (
    "row_key long, doc_id long, item_id long, start long, end long, similarity double"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching passages to items by the weighted Dice similarity of their shingles.

    A match requires a similarity of at least ``threshold``. Words and shingles are IDF-weighted
    across items, so instructions repeated throughout a benchmark contribute little. Every window
    within Hamming distance ``radius`` of an item window is verified. An index shard holds either a
    single item or at most ``index_entries`` four-byte entries.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    index_entries: int = 30_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError("shingle_words, threshold or radius is out of range")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return matching passages as ``doc_id``, ``item_id``, ``start``, ``end`` and ``similarity``.

    Offsets are in code points, and ``end`` is exclusive. Case and punctuation are ignored. Among
    overlapping matches of one item, the most similar is kept, with ties going to the earliest. Null
    texts and items shorter than one shingle never match. Duplicate items and duplicate documents
    are counted once.
    """
    return _match_passages(documents, benchmark, settings).drop("row_key")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its sorted ``passages``."""
    passage = F.struct("start", "end", "item_id", "similarity")
    matches = _match_passages(documents, benchmark, settings).groupBy("row_key")
    matches = matches.agg(F.array_sort(F.collect_list(passage)).alias("passages"))
    return lookup_join(
        documents.select(id_column(), _row_key()), matches, ["row_key"]
    ).select(
        "doc_id",
        F.col("passages").isNotNull().alias("contaminated"),
        F.coalesce("passages", F.array()).alias("passages"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows that contain no benchmark passage, preserving all columns."""
    contaminated_keys = _match_passages(documents, benchmark, settings).select(
        "row_key"
    )
    keyed = documents.select(_row_key(), F.struct("*").alias("row"))
    return anti_join_on_ids(keyed, contaminated_keys).select("row.*")


def _row_key(id_col: str = "doc_id") -> Column:
    return F.xxhash64(id_col, "text").alias("row_key")


def _match_passages(
    documents: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    spark, matches = documents.sparkSession, []
    texts = documents.select(_row_key(), id_column(), text_column())
    with WorkTables(spark) as work_tables:
        entries_per_window = HammingIndex.entries_per_fingerprint(settings.radius)
        item_words = _build_weighted_words(
            work_tables, benchmark, settings.shingle_words
        )
        for shard in _collect_shards(
            item_words, settings.index_entries // entries_per_window
        ):
            index = spark.sparkContext.broadcast(_BenchmarkIndex(shard, settings))
            matches.append(
                work_tables.store(
                    map_texts(texts, partial(_scan, index), _PASSAGES_SCHEMA)
                )
            )
            index.destroy()
        return store(union_all(matches).distinct())


def _build_weighted_words(
    work_tables: WorkTables, benchmark: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per item word, with the shingle starting there and IDF weights for both."""
    items = benchmark.select(
        _row_key("item_id"), id_column("item_id"), text_column()
    ).distinct()
    weighted = words = work_tables.store(
        map_texts(items, partial(_tokenize_items, shingle_words), _WORDS_SCHEMA)
    )
    n_items = words.where(F.col("place") == 0).count()
    for feature in ("word", "shingle"):
        idf = F.log1p(n_items / F.count_distinct("item")) / F.log1p(F.lit(n_items))
        weight = F.ceil(MAX_WEIGHT * idf).alias(f"{feature}_weight")
        weighted = lookup_join(weighted, words.groupBy(feature).agg(weight), [feature])
    return work_tables.store(weighted)


def _collect_shards(words: DataFrame, max_windows: int) -> Iterator[pa.Table]:
    """Collect shards of whole items, bisecting the item hash range until each fits one index."""
    low, high, n_windows = words.agg(
        F.min("item"), F.max("item"), F.count_if("opens")
    ).first()
    if n_windows <= max_windows or low == high:
        yield words.toArrow().sort_by([("item", "ascending"), ("place", "ascending")])
        return
    in_lower_half = F.col("item") <= (low + high) // 2
    for predicate in (in_lower_half, ~in_lower_half):
        yield from _collect_shards(words.where(predicate), max_windows)


def _floor_window_sizes(n_words: np.ndarray) -> np.ndarray:
    return np.take(
        WINDOW_SIZES, np.searchsorted(WINDOW_SIZES, n_words, side="right") - 1
    )


def _tokenize_items(shingle_words: int, items: pa.RecordBatch) -> Columns:
    """Split items into one row per word. ``opens`` marks words at which a full window starts."""
    words = split_normalized_words(items["text"])
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    rows = list_parent_indices(lengths)
    positions = concat_ranges(0, lengths)
    remaining = lengths[rows] - positions
    shingles = hash_ngrams(np.pad(hashes, (0, shingle_words - 1)), shingle_words)
    columns = (
        items["row_key"].take(rows),
        items["item_id"].take(rows),
        pa.array(positions),
        pa.array(hashes.view(np.int64)),
        pa.array(shingles.view(np.int64), mask=remaining < shingle_words),
        pa.array(remaining >= _floor_window_sizes(lengths)[rows]),
    )
    return [column.filter(lengths[rows] >= shingle_words) for column in columns]


class _BenchmarkIndex:
    """Index of the window fingerprints and weighted shingles for one shard of items."""

    def __init__(self, words: pa.Table, settings: DecontaminationConfig):
        self.settings = settings
        offsets = run_offsets(words["item"].to_numpy())
        self.item_ids = words["item_id"].take(offsets[:-1]).to_pylist()
        self.lengths = np.diff(offsets)

        hashes = words["word"].to_numpy().view(np.uint64)
        weights = words["word_weight"].to_numpy()
        vocabulary, first_indices = np.unique(hashes, return_index=True)
        self._vocabulary = pd.Index(vocabulary)
        self._word_weights = np.append(weights[first_indices], MAX_WEIGHT)

        shingle_rows = words.filter(words["shingle"].is_valid())
        self._shingles = shingle_rows["shingle"].to_numpy().view(np.uint64)
        self._shingle_weights = shingle_rows["shingle_weight"].to_numpy()
        self._shingle_bounds = lengths_to_offsets(
            self.lengths - settings.shingle_words + 1
        )

        items = list_parent_indices(self.lengths)
        positions = words["place"].to_numpy()
        window_sizes = (
            _floor_window_sizes(self.lengths)[items] * words["opens"].to_numpy()
        )
        self._windows = {}
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            is_window_start = window_sizes == size
            fingerprints = [
                next(
                    compute_window_fingerprints(
                        hashes[start:end], weights[start:end], [size]
                    )
                )
                for start, end in pairwise(offsets)
                if is_window_start[start]
            ]
            index = HammingIndex(np.concatenate(fingerprints), settings.radius)
            self._windows[size] = (
                index,
                items[is_window_start],
                positions[is_window_start],
            )

    def proposals(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document, item, item start position) candidates for windows within the radius."""
        if not self._windows:
            return
        sizes = list(self._windows)
        weights = self._word_weights[self._vocabulary.get_indexer(hashes)]
        stride = max(WORDS_PER_BATCH, sizes[-1])
        for start in range(0, len(hashes), stride):
            chunk = slice(start, start + stride + sizes[-1] - 1)
            candidates = set()
            fingerprints_by_size = compute_window_fingerprints(
                hashes[chunk], weights[chunk], sizes
            )
            for size, fingerprints in zip(sizes, fingerprints_by_size, strict=True):
                index, items, positions = self._windows[size]
                for windows, entries in index.search(fingerprints[:stride]):
                    docs = (
                        np.searchsorted(
                            offsets, start + windows + size // 2, side="right"
                        )
                        - 1
                    )
                    hits = np.stack(
                        [docs, items[entries], start + windows - positions[entries]]
                    )
                    candidates.update(map(tuple, hits.T.tolist()))
            yield from candidates

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Return the weighted Dice similarity. Shingles not in the item get the maximum weight."""
        span = slice(*self._shingle_bounds[item : item + 2])
        weights = dict(
            zip(self._shingles[span].tolist(), self._shingle_weights[span].tolist())
        )
        passage_shingles = set(shingles.tolist())
        matched_weight = sum(weights.get(shingle, 0) for shingle in passage_shingles)
        unmatched_weight = MAX_WEIGHT * len(passage_shingles - weights.keys())
        return (
            2
            * matched_weight
            / (sum(weights.values()) + matched_weight + unmatched_weight)
        )


def _scan(shared: Broadcast, block: pa.RecordBatch) -> Columns:
    index = shared.value
    words = split_normalized_words(block["text"])
    hashes = words.hashes()
    offsets = words.bounds
    matches = []
    for doc, item, item_start in index.proposals(hashes, offsets):
        start = max(item_start, offsets[doc])
        end = min(item_start + index.lengths[item], offsets[doc + 1])
        shingles = hash_ngrams(hashes[start:end], index.settings.shingle_words)
        similarity = index.similarity(item, shingles)
        if similarity >= index.settings.threshold:
            matches.append((item, -similarity, start, end, doc))

    docs = []
    item_ids = []
    spans = []
    similarities = []
    matched_item = np.full(len(hashes), -1, np.int32)
    for item, neg_similarity, start, end, doc in sorted(matches):
        if not (matched_item[start:end] == item).any():
            matched_item[start:end] = item
            docs.append(doc)
            item_ids.append(index.item_ids[item])
            spans.append(words.span(doc, start, end - 1))
            similarities.append(-neg_similarity)
    rows = block.select(["row_key", "doc_id"]).take(np.array(docs, np.int64))
    return (
        *rows.columns,
        item_ids,
        *np.array(spans, np.int64).reshape(-1, 2).T,
        similarities,
    )

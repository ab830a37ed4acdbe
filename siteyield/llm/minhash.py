"""Near-duplicate detection using MinHash (Broder, 1997) with LSH banding.

1. Compute a MinHash signature of each document's shingles using universal hash functions.
   Documents with identical shingle sets are collapsed to one representative.
2. Documents that match on an entire band are candidate pairs. Pairs whose signatures are
   similar enough are grouped into clusters.
3. Within each cluster, verify pairs by exact Jaccard similarity on the full shingle sets. Text
   is shuffled only for these documents.

Clusters and connected components are computed with the alternating large-star/small-star algorithm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    list_sums,
    mix64,
    concat_ranges,
    to_binary,
    to_list_array,
)
from siteyield.llm.components import connected_components
from siteyield.llm.linking import (
    PairPredicate,
    find_group_components,
    node_id,
    with_component_labels,
)
from siteyield.llm.tasks import (
    Columns,
    id_column,
    map_texts,
    split_text_blocks,
    text_column,
)
from siteyield.llm.words import hash_ngrams, split_on_whitespace
from siteyield.llm.work_tables import WorkTables, broadcast_if_small, store
from siteyield.operators.joins import semi_join_on_ids, anti_join_on_ids

SKETCH_BLOCK_BYTES = 1 << 18
SIGNATURES_PER_CHUNK = 2_048
TEXT_BYTES_PER_CHUNK = 4 << 20
MIN_TEXT_WEIGHT = 2_048
SIGNATURE_MARGIN = 4.5

_SKETCH_SCHEMA = """doc_id long, node long, n_shingles long, first_sum long, second_sum long,
    signature binary, bands array<long>"""


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    With the default bands, the false negative rate is about 1 in 100,000 at a similarity of exactly
    0.8, and 1 in 100 million at 0.85. A lower threshold requires fewer ``rows_per_band``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows_per_band: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingle_words, bands and rows_per_band must be positive")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def min_agreement(self) -> int:
        """Minimum number of equal MinHash values, set well below that expected of a true match."""
        expected = self.n_hashes * self.threshold
        return math.floor(
            expected - SIGNATURE_MARGIN * math.sqrt(expected * (1 - self.threshold))
        )


def find_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than the shingle size
    forms a single shingle. Null or blank text never matches. Each connected component is labeled
    with its smallest id, and that document is kept.

    Rows that share an id form one graph node with all of their edges, but each gets an output row.
    A row with a null id is given a very large surrogate id derived from its text.
    """
    return _find_components(documents, settings).drop("node")


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the kept documents with all their columns, deduplicated by id and text."""
    node_counts = store(
        _find_components(documents, settings).groupBy("node", "kept").count()
    )
    is_repeated = F.col("count") > 1
    keyed = documents.select(
        _node_column(), F.xxhash64("text").alias("text"), F.struct("*").alias("row")
    )
    unique_df = anti_join_on_ids(
        keyed, node_counts.filter(is_repeated | ~F.col("kept")).select("node")
    )
    repeated_df = semi_join_on_ids(
        keyed, node_counts.filter(is_repeated & F.col("kept")).select("node")
    )
    return unique_df.union(repeated_df.dropDuplicates(["node", "text"])).select("row.*")


def _node_column() -> Column:
    return node_id("doc_id", "text").alias("node")


def _find_components(documents: DataFrame, settings: MinHashConfig) -> DataFrame:
    texts = documents.select(id_column(), _node_column(), text_column())
    fingerprint_cols = ["first_sum", "second_sum"]
    with WorkTables(documents.sparkSession) as work_tables:
        sketch_fn = partial(_compute_sketches, settings)
        sketches = work_tables.store(
            map_texts(texts, sketch_fn, _SKETCH_SCHEMA, SKETCH_BLOCK_BYTES)
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        grouped = non_empty.groupBy(*fingerprint_cols, "signature", "bands")
        deduped = work_tables.store(
            grouped.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        )
        duplicate_roots = deduped.filter(F.col("n") > 1).select(
            *fingerprint_cols, F.col("node").alias("low")
        )
        exact_edges = non_empty.join(
            broadcast_if_small(duplicate_roots), fingerprint_cols
        ).select("node", "low")

        verified_edges = _verify_clusters(
            work_tables,
            _find_candidate_clusters(work_tables, deduped, settings),
            texts,
            settings,
        )
        components = connected_components(
            work_tables, verified_edges.union(exact_edges)
        )
        labelled = with_component_labels(
            sketches.select("doc_id", "node", "n_shingles"), components
        )
        is_kept = (F.col("node") == F.col("label")).alias("kept")
        return store(
            labelled.select("*", is_kept).withColumnRenamed("label", "component_id")
        )


def _find_candidate_clusters(
    work_tables: WorkTables, sketches: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that shares a band and a similar signature with another."""
    buckets = sketches.select(F.explode("bands"), "node", F.lit(1)).toDF(
        "group", "node", "weight"
    )
    signatures = sketches.select("node", "signature")
    make_predicate = partial(_make_signature_predicate, settings)
    clusters = find_group_components(
        work_tables, buckets, signatures, make_predicate, SIGNATURES_PER_CHUNK
    )
    roots = clusters.select(F.col("low").alias("node"), "low").distinct()
    return broadcast_if_small(
        clusters.union(roots).toDF("node", "group"), 2 * clusters.count()
    )


def _verify_clusters(
    work_tables: WorkTables,
    clusters: DataFrame,
    texts: DataFrame,
    settings: MinHashConfig,
) -> DataFrame:
    """Split candidate clusters into connected components using exact Jaccard similarity."""
    candidates = work_tables.store(
        texts.select("node", "text").join(clusters, "node").distinct()
    )
    weight = F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_WEIGHT)).alias("weight")
    members = candidates.select("group", "node", weight)
    make_predicate = partial(_make_jaccard_predicate, settings)
    return find_group_components(
        work_tables,
        members,
        candidates.drop("group"),
        make_predicate,
        TEXT_BYTES_PER_CHUNK,
    )


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded_offsets = lengths_to_offsets(n_words + size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    shingles = hash_ngrams(padded, size)[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.diff(shingles, prepend=np.uint64(0)) != 0
    is_first[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_sketches(settings: MinHashConfig, block: pa.RecordBatch) -> Columns:
    shingles, offsets = _shingle_sets(block["text"], settings.shingle_words)
    minhashes = _compute_minhashes(shingles, offsets, settings)
    band_hashes = (
        minhashes.reshape(-1, settings.rows_per_band).sum(axis=1).view(np.int64)
    )
    row_offsets = np.arange(block.num_rows + 1)
    return (
        *block.drop_columns("text").columns,
        np.diff(offsets),
        list_sums(shingles, offsets).view(np.int64),
        list_sums(mix64(shingles), offsets).view(np.int64),
        to_binary(minhashes.astype(np.uint8), row_offsets),
        to_list_array(band_hashes, row_offsets * settings.bands),
    )


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, settings: MinHashConfig
) -> np.ndarray:
    """Compute each set's MinHash values using the universal hash family ``(a * x + b) >> 32``.

    Each value is mixed with its hash function's index, so a band can be hashed by summing its
    values and a value can be truncated to any single byte.
    """
    rng = np.random.default_rng(settings.seed)
    multipliers, addends = rng.integers(
        1 << 64, size=(2, settings.n_hashes), dtype=np.uint64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    hashed = np.empty_like(shingles)
    minhashes = np.zeros((settings.n_hashes, len(offsets) - 1), np.uint64)
    for row, multiplier, addend in zip(
        minhashes, multipliers | 1, addends, strict=True
    ):
        np.multiply(shingles, multiplier, out=hashed)
        hashed += addend
        row[non_empty] = np.minimum.reduceat(hashed, starts)
    hash_indices = np.arange(settings.n_hashes, dtype=np.uint64)
    return mix64(np.ascontiguousarray(minhashes.T) >> 32 | hash_indices << 32)


def _make_signature_predicate(
    settings: MinHashConfig, rows: pa.RecordBatch
) -> PairPredicate:
    signatures = from_binary(rows["signature"], np.uint8)[0].reshape(
        -1, settings.n_hashes
    )
    return partial(_signatures_agree, signatures, settings.min_agreement)


def _signatures_agree(
    signatures: np.ndarray, needed: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compare one byte per MinHash value; collisions can only add false positives."""
    return (signatures[one] == signatures[other]).sum(axis=1, dtype=np.int32) >= needed


def _make_jaccard_predicate(
    settings: MinHashConfig, rows: pa.RecordBatch
) -> PairPredicate:
    threshold, shingle_sets, signatures = Fraction(str(settings.threshold)), [], []
    for block in split_text_blocks(rows["text"], SKETCH_BLOCK_BYTES):
        shingles, offsets = _shingle_sets(rows["text"][block], settings.shingle_words)
        shingle_sets += np.split(shingles, offsets[1:-1])
        signatures.append(
            _compute_minhashes(shingles, offsets, settings).astype(np.uint8)
        )
    prefilter = partial(
        _signatures_agree, np.concatenate(signatures), settings.min_agreement
    )

    def meets_threshold(one: np.ndarray, other: np.ndarray) -> bool:
        intersection_size = int(
            np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
        )
        union_size = len(one) + len(other) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def verify_pairs(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        is_match = prefilter(one, other)
        for pair_idx in np.flatnonzero(is_match):
            is_match[pair_idx] = meets_threshold(
                shingle_sets[one[pair_idx]], shingle_sets[other[pair_idx]]
            )
        return is_match

    return verify_pairs

"""Score documents with a hierarchical Pitman-Yor language model trained on the corpus itself.

The model retains every n-gram and is never collected or broadcast:

1. Documents are encoded in *blocks*. Each block pre-aggregates its n-gram counts and shuffles them
   to hash buckets called *cells*, so frequent words or phrases do not cause skew.
2. Each cell sums the counts and records a slot index (``tickets``) for every n-gram it received.
3. Table counts for the repeated n-grams are inferred by Gibbs sampling.
4. Cells look up the sampled weights by slot index and return them to the blocks, which score
   their own tokens.

Each message between a block and a cell is a single row of packed arrays. Large shuffles run in two
passes (*waves*), so only half of their shuffle files exist at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.numbers import coalesce_zero, sum_if
from siteyield.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    decode_byte_planes,
    list_sums,
    run_offsets,
    to_binary,
    encode_byte_planes,
)
from siteyield.llm.ngrams import (
    BLOCK_SCHEMA,
    EncodedBlock,
    NGrams,
    assign_cells,
    encode_block,
    hash_ngrams,
)
from siteyield.llm.pitman_yor import (
    DISH_DTYPE,
    FranchiseParams,
    PitmanYor,
    run_gibbs_sampler,
)
from siteyield.llm.tasks import (
    Columns,
    id_column,
    map_each_group,
    map_each_row,
    map_cogroups,
    map_texts,
    text_column,
)
from siteyield.llm.words import distinct
from siteyield.llm.work_tables import WorkTables, store
from siteyield.operators.joins import union_all

BLOCK_BYTES = 8 << 20
TOKENS_PER_CELL = 1_500_000
MAX_TOKENS_IN_ONE_WAVE = 50_000_000
# Slots 0 and 1 are shared by all n-grams with that count; each repeated n-gram gets its own slot.
FIRST_UNSHARED_SLOT = 2

_CELL_KEYS = ["level", "cell"]
_REQUESTS_SCHEMA = (
    "level int, cell long, block long, contexts binary, parents binary, counts binary"
)
_COUNTS_SCHEMA = """level int, cell long, n_seen long, n_once long, n_twice long, blocks binary,
    bounds binary, tickets binary, counts binary, records binary"""
_RESPONSES_SCHEMA = "level int, cell long, block long, counts binary, weights binary"
_SCORES_SCHEMA = """doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def score_documents(
    documents: DataFrame,
    train_filter: Column | None = None,
    settings: PitmanYor = PitmanYor(),
) -> DataFrame:
    """Score the full ``text`` of every row, training on the rows where ``train_filter`` is true.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is
    appended; null or empty text yields only EOS. All out-of-vocabulary words are treated as one
    extra vocabulary entry. Duplicate rows are trained on and scored once per occurrence. With no
    training data, every token has probability 1. Scores do not depend on row order or partitioning.

    Returns ``doc_id``, ``learned`` (whether the row was used for training), ``n_tokens``,
    ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total training tokens). ``score`` is
    the log10 probability of the text, with each token's probability averaged over the samples, and
    ``perplexity`` is derived from it. ``base_score`` is the equivalent score under a unigram
    baseline with add-one smoothing.
    """
    spark = documents.sparkSession
    is_train = F.lit(True) if train_filter is None else train_filter.eqNullSafe(True)
    texts = documents.select(id_column(), is_train.alias("learned"), text_column())
    with WorkTables(spark) as work_tables:
        encoded = map_texts(texts, encode_block, BLOCK_SCHEMA, BLOCK_BYTES)
        blocks = work_tables.store(
            encoded.withColumn("block", F.monotonically_increasing_id())
        )
        token_totals = blocks.agg(
            coalesce_zero(F.sum("n_tokens")), coalesce_zero(F.sum("n_learned"))
        )
        n_tokens, n_train_tokens = token_totals.first()
        n_cells = n_tokens // TOKENS_PER_CELL + 1
        waves = range(1 if n_tokens <= MAX_TOKENS_IN_ONE_WAVE else 2)

        with WorkTables(spark) as model_tables:
            count_dfs, response_dfs = [], []
            for wave in waves:
                request_fn = partial(
                    _build_requests, settings.order, n_cells, wave, len(waves)
                )
                requests = map_each_row(
                    blocks.drop("doc_ids"), request_fn, _REQUESTS_SCHEMA
                )
                counts_df = map_each_group(
                    requests, _CELL_KEYS, _aggregate_counts, _COUNTS_SCHEMA
                )
                count_dfs.append(model_tables.store(counts_df))
            franchise, weights_df, roots = _fit(
                model_tables, union_all(count_dfs), n_train_tokens, n_cells, settings
            )
            for wave, counts_df in enumerate(count_dfs):
                slots_df = counts_df.select(
                    *_CELL_KEYS, "blocks", "bounds", "tickets", "counts"
                )
                wave_weights = weights_df.filter(F.col("cell") % len(waves) == wave)
                response_fn = partial(_build_responses, franchise)
                responses = map_cogroups(
                    slots_df, wave_weights, _CELL_KEYS, response_fn, _RESPONSES_SCHEMA
                )
                response_dfs.append(work_tables.store(responses))
                model_tables.drop(counts_df)

        score_fn = partial(_score_block, franchise, roots)
        score_dfs = []
        for wave in waves:
            in_wave = F.pmod(F.xxhash64("block"), F.lit(len(waves))) == wave
            cogroup_inputs = blocks.filter(in_wave), union_all(response_dfs).filter(
                in_wave
            )
            score_dfs.append(
                store(map_cogroups(*cogroup_inputs, "block", score_fn, _SCORES_SCHEMA))
            )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return union_all(score_dfs).withColumn("perplexity", perplexity)


def _fit(
    work_tables: WorkTables,
    counts_df: DataFrame,
    n_train_tokens: int,
    n_cells: int,
    settings: PitmanYor,
) -> tuple[FranchiseParams, DataFrame, list[tuple[float, float]]]:
    level_filters = [F.col("level") == level for level in range(settings.order)]
    count_cols = "n_seen", "n_once", "n_twice"
    level_sums = (
        F.array(*(sum_if(cond, F.col(name)) for cond in level_filters))
        for name in count_cols
    )
    n_seen, n_once, n_twice = counts_df.agg(*level_sums).first()
    discounts = list(map(settings.discount_for, n_once, n_twice))
    franchise = FranchiseParams(settings, discounts, n_seen, n_train_tokens, n_cells)
    dish_dfs = [
        counts_df.filter(cond).select("cell", "records") for cond in level_filters
    ]
    weight_dfs, roots = run_gibbs_sampler(work_tables, dish_dfs, franchise)
    weights_df = union_all(
        df.withColumn("level", F.lit(level)) for level, df in enumerate(weight_dfs)
    )
    return franchise, weights_df, roots


def _sort_by_cell(ngrams: NGrams, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a block's n-grams by cell (request order), and the sorted cells."""
    cells = assign_cells(ngrams.keys, n_cells)
    sort_idx = np.argsort(cells, kind="stable")
    return sort_idx, cells[sort_idx]


def _build_requests(
    longest: int, n_cells: int, wave: int, n_waves: int, row: pa.RecordBatch
) -> Columns:
    def in_wave(keys: np.ndarray) -> np.ndarray:
        return assign_cells(keys, n_cells) % n_waves == wave

    block, level_columns = EncodedBlock(row), []
    train_mask = np.repeat(block.learned, block.lengths)
    ngrams = block.words
    contexts = np.zeros(1, np.uint64)
    parents = block.words.keys
    for level in range(longest):
        if level:
            contexts = parents = ngrams.keys
            filter_by_wave = n_waves > 1 and level + 1 == longest
            ngrams = block.longer(
                ngrams, level + 1, in_wave if filter_by_wave else None
            )
        counts = np.bincount(
            ngrams.at[train_mask[ngrams.tokens]], minlength=len(ngrams.keys)
        )
        sort_idx, cells = _sort_by_cell(ngrams, n_cells)
        sort_idx, cells = (
            column[cells % n_waves == wave] for column in (sort_idx, cells)
        )
        offsets = run_offsets(cells)
        key_columns = np.broadcast_arrays(
            level, cells[offsets[:-1]], row["block"][0].as_py()
        )
        hashes = contexts[ngrams.contexts[sort_idx]], parents[ngrams.parents[sort_idx]]
        packed = (
            to_binary(values, offsets)
            for values in (*hashes, counts[sort_idx].astype(np.int32))
        )
        level_columns.append(
            [*(pa.array(column.copy()) for column in key_columns), *packed]
        )
    return [pa.concat_arrays(column) for column in zip(*level_columns, strict=True)]


def _aggregate_counts(requests: pa.Table) -> Columns:
    level, cell = (requests[name][0].as_py() for name in _CELL_KEYS)
    contexts, offsets = from_binary(requests["contexts"], np.uint64)
    parents = from_binary(requests["parents"], np.uint64)[0]
    _, unique_idx, codes = distinct(hash_ngrams(contexts, parents))
    counts = np.bincount(codes, from_binary(requests["counts"], np.int32)[0]).astype(
        np.int64
    )
    repeated = np.flatnonzero(counts > 1)
    slots = np.sign(counts).astype(np.int32)
    slots[repeated] = FIRST_UNSHARED_SLOT + np.arange(len(repeated))
    dishes = np.zeros(len(repeated), DISH_DTYPE)
    dishes["context"], dishes["parent"] = (
        contexts[unique_idx[repeated]],
        parents[unique_idx[repeated]],
    )
    dishes["count"] = counts[repeated]
    return (
        [level],
        [cell],
        *([np.count_nonzero(values)] for values in (counts, counts == 1, counts == 2)),
        to_binary(requests["block"].to_numpy()),
        to_binary(offsets),
        encode_byte_planes(slots[codes]),
        to_binary(np.concatenate([np.arange(FIRST_UNSHARED_SLOT), counts[repeated]])),
        to_binary(dishes),
    )


def _build_responses(
    franchise: FranchiseParams, counted: pa.Table, seated: pa.Table
) -> Columns:
    level, cell = (counted[name][0].as_py() for name in _CELL_KEYS)
    shape = franchise.settings.weights_shape(level)
    rare_counts = np.arange(FIRST_UNSHARED_SLOT)
    fixed_weights = [rare_counts * (1 - franchise.discounts[level])]
    if level + 1 < franchise.settings.order:
        fixed_weights += franchise.restaurant(level + 1, rare_counts, rare_counts)
    fixed_weights = np.broadcast_to(
        np.column_stack(fixed_weights)[:, None], (len(rare_counts), *shape)
    )
    sampled_weights = from_binary(seated["records"], np.float32)[0].reshape(-1, *shape)
    weights = np.concatenate([fixed_weights, sampled_weights], dtype=np.float32)
    slots = decode_byte_planes(counted["tickets"])
    block_ids, offsets, counts = (
        from_binary(counted[name], np.int64)[0]
        for name in ("blocks", "bounds", "counts")
    )
    word_counts = (
        pa.nulls(len(block_ids)) if level else to_binary(counts[slots], offsets)
    )
    key_columns = (
        np.full(len(block_ids), level),
        np.full(len(block_ids), cell),
        block_ids,
    )
    return *key_columns, word_counts, to_binary(weights.take(slots, axis=0), offsets)


def _score_block(
    franchise: FranchiseParams,
    roots: Sequence[tuple[float, float]],
    row: pa.Table,
    answers: pa.Table,
) -> Columns:
    block = EncodedBlock(row)
    settings = franchise.settings
    offsets = lengths_to_offsets(block.lengths)
    ngrams = block.words

    def read_responses(level: int, column: str, dtype: type) -> np.ndarray:
        rows = answers.select(["cell", column]).filter(
            pc.equal(answers["level"], level)
        )
        return from_binary(rows.sort_by("cell")[column], dtype)[0]

    # The backoff weights, totals and probabilities each have one row per sample.
    backoff_weights, totals = np.array(roots).T[:, :, None]
    probs = np.full((settings.samples, len(ngrams.keys)), franchise.uniform)
    token_scores = np.empty(offsets[-1])
    for level in range(settings.order):
        ngrams = block.longer(ngrams, level + 1) if level else ngrams
        shape = settings.weights_shape(level)
        received = read_responses(level, "weights", np.float32).reshape(-1, *shape)
        weights = np.empty_like(received)
        weights[_sort_by_cell(ngrams, franchise.n_cells)[0]] = received
        probs = probs.take(ngrams.parents, 1) * backoff_weights.take(ngrams.contexts, 1)
        probs += weights.T[0]
        probs /= totals.take(ngrams.contexts, 1)
        token_scores[ngrams.tokens] = np.log10(np.minimum(probs.mean(axis=0), 1))[
            ngrams.at
        ]
        if level + 1 < settings.order:
            backoff_weights, totals = weights.T[1:].copy()

    counts = read_responses(0, "counts", np.int64)
    word_ids = block.words.at
    base_scores = np.log10(
        (counts + 1) / (franchise.n_tokens + franchise.n_distinct[0] + 1)
    )
    return (
        row["doc_ids"][0].values,
        block.learned,
        block.lengths,
        list_sums(np.sign(counts)[word_ids], offsets),
        np.full(len(block.lengths), franchise.n_tokens),
        list_sums(base_scores[word_ids], offsets),
        list_sums(token_scores, offsets),
    )

"""Tests for sequence packing: local search against brute force, and an exact token round trip."""

import random
import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siteyield.llm import queries
from siteyield.llm.bin_packing import best_fit_decreasing, improve_packing
from siteyield.llm.packing import assemble_sequences, pack_documents
from siteyield.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, generate_words

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0eΣİ7.",
    "\u0301",
    "'s",
    "word",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer, max_remembered=500)


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_cached_encoder_matches_tokenizer_ids(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=150)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_local_search_leaves_no_improving_swap(sizes, one_item_per_bin):
    initial_bins = (
        [[item] for item in range(len(sizes))]
        if one_item_per_bin
        else best_fit_decreasing(sizes, 30)
    )
    bins = improve_packing(initial_bins, sizes, 30)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    contents = [[sizes[item] for item in items] for items in bins]
    assert all(0 < sum(content) <= 30 for content in contents)
    for target, source in permutations(
        [content for content in contents if sum(content) < 30], 2
    ):
        for n_outgoing, n_incoming in [(0, 1), (1, 1), (2, 1), (1, 2)]:
            for outgoing in combinations(target, n_outgoing):
                for gain in (
                    sum(incoming) - sum(outgoing)
                    for incoming in combinations(source, n_incoming)
                ):
                    assert not (gain > 0 and sum(source) < sum(target) + gain <= 30)


def test_local_search_uses_fewer_bins_than_best_fit():
    rng, sizes = random.Random(0), []
    for _ in range(200):
        large = rng.randint(380, 490)
        small = rng.randint(250, (1_000 - large) // 2)
        sizes += [large, small, 1_000 - large - small]
    initial_bins = best_fit_decreasing(sizes, 1_000)
    assert len(initial_bins) > 225 and len(
        improve_packing(initial_bins, sizes, 1_000)
    ) < 0.95 * len(initial_bins)


def test_sequences_contain_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    texts = [" ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(200)]
    texts += [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "a " * 127,
        " ".join(generate_words(rng, 5_000)),
    ]
    rows = [*enumerate(texts), *[(0, texts[0])] * 120, (None, "no id")]
    documents_df = make_documents_df(spark, rows)
    pieces_df = pack_documents(documents_df, tokenizer_path, capacity=64, pool_size=100)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = enumerate(range(0, len(ids), 64))
        expected.update(
            (doc_id, n, start, ids[start : start + 64].tobytes()) for n, start in starts
        )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(pieces_df).collect()
    }
    actual = Counter()
    for row in pieces_df.collect():
        token_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert zlib.crc32(token_bytes) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, token_bytes] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == sum(
        len(row[3]) for row in expected.elements()
    )
    repacked_df = pack_documents(
        documents_df.repartition(3), tokenizer_path, capacity=64, pool_size=100
    )
    assert_rows(repacked_df, collect_rows(pieces_df))


def test_sample_corpus_packs_into_near_minimal_sequence_count(spark, sample_dir):
    sequence_lengths = (
        queries.best_fit_packing(spark, sample_dir).groupBy("sequence_id").sum("length")
    )
    sequence_lengths = [length for _, length in sequence_lengths.collect()]
    assert (
        max(sequence_lengths) == 4_096
        and len(sequence_lengths) < sum(sequence_lengths) / 4_096 + 2
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents_df(spark, []), resolve_tokenizer_path(queries.TOKENIZER)
    ).isEmpty()

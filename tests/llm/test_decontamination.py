"""Decontamination tests: fingerprinting and search against brute force, and injected passages."""

import random

import numpy as np
import pytest

from siteyield.llm import decontamination
from siteyield.llm.decontamination import (
    DecontaminationConfig,
    find_benchmark_passages,
    flag_contaminated,
    drop_contaminated,
)
from siteyield.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df, apply_random_edits, generate_words


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("sizes", [(1, 7, 63), (5, 300), (500,)])
def test_sliding_fingerprints_match_per_window_simhash(sizes):
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=400, dtype=np.uint64)
    weights = rng.integers(1, 5, 400)
    has_bit = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    signed_weights = weights[:, None] * np.where(has_bit, 1, -1)
    for size, actual in zip(
        sizes, compute_window_fingerprints(hashes, weights, sizes), strict=True
    ):
        window_sums = (
            signed_weights[start : start + size].sum(axis=0)
            for start in range(401 - size)
        )
        assert actual.tolist() == [
            sum(1 << n for n in range(64) if bit_sums[n] > 0)
            for bit_sums in window_sums
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = np.repeat(rng.integers(1 << 64, size=100, dtype=np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 15])
        for n in range(3_000)
    ]
    queries = rng.choice(entries, 3_000) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for chunk in HammingIndex(entries, radius).search(queries)
        for pair in zip(*chunk)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius))
    )


def test_finds_every_item_at_correct_offsets_with_sharded_index(spark):
    rng = random.Random(1)
    items = [
        " ".join(generate_words(rng, n_words)) for n_words in [*range(5, 60, 2), 700]
    ]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        for n_prefix_words in (0, 9, decontamination.WORDS_PER_BATCH - 3):
            prefix = " ".join([*generate_words(rng, n_prefix_words, "äö𝒳"), ""])
            passage = item.upper().replace(" ", ",\n") if n_prefix_words == 9 else item
            expected.append(
                (len(rows), item_id, len(prefix), len(prefix + passage), 1.0)
            )
            rows.append(
                (
                    len(rows),
                    " ".join([prefix + passage, *generate_words(rng, item_id % 3)]),
                )
            )
    rows += [
        (-1, " ".join(generate_words(rng, 200_000))),
        (-2, " ".join(items[9].split()[::-1])),
    ]
    config = DecontaminationConfig(index_entries=60_000)
    benchmark = make_benchmark_df(spark, enumerate(items))
    assert_rows(
        find_benchmark_passages(make_documents_df(spark, rows), benchmark, config),
        expected,
    )


def test_drops_near_duplicates_but_keeps_shared_instructions(spark):
    rng = random.Random(2)
    instructions = generate_words(rng, 50)
    items = [generate_words(rng, rng.randint(35, 80)) for _ in range(100)]
    texts = [
        generate_words(rng, 20)
        + apply_random_edits(rng, item, 1)
        + generate_words(rng, 20)
        for item in items
    ]
    texts += [item[:20] + ["added"] + item[20:] for item in items] + [
        item[2:] for item in items
    ]
    clean_texts = [
        instructions + generate_words(rng, 10),
        items[0][:17] + generate_words(rng, 70),
    ]
    items += [instructions + generate_words(rng, 10) for _ in range(100)]
    documents = make_documents_df(spark, enumerate(map(" ".join, texts + clean_texts)))
    decontaminated = drop_contaminated(
        documents, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert decontaminated.dtypes == documents.dtypes
    assert_rows(decontaminated.select("doc_id"), [(300,), (301,)])


def test_returns_one_result_per_row_for_null_empty_and_duplicate_inputs(spark):
    item = "which river runs through the made up town of nowhere"
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "yes")]
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, item[:24]),
        (5, item[24:]),
        (6, f"{item} {item}"),
    ]
    rows += [(7, item), (7, item), (7, "clean"), (None, item), (None, "clean")]
    actual = flag_contaminated(
        make_documents_df(spark, rows).coalesce(1), make_benchmark_df(spark, items)
    )
    passage_counts = [0, 0, 0, 0, 0, 4, 2, 2, 0, 2, 0]
    expected = [
        (doc_id, n > 0, n) for (doc_id, _), n in zip(rows, passage_counts, strict=True)
    ]
    assert_rows(actual.selectExpr("doc_id", "contaminated", "size(passages)"), expected)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "one two three four five")]
    assert_rows(
        flag_contaminated(make_documents_df(spark, rows), make_benchmark_df(spark, [])),
        [(1, False, [])],
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )

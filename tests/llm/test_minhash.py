"""Tests for MinHash deduplication, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from siteyield.llm import minhash
from siteyield.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    generate_words,
    tokenize,
)


def brute_force_dedup(rows, shingle_size):
    def get_shingles(text):
        words = tokenize(text)
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if left_set
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    ]
    component_ids = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_corpus():
    rng = random.Random(1)
    texts = [None, "", " \n", "", "one", "ONE\t", "É", "é", "a b a b a", "b a b"]
    texts += ["p q r s t", "p q r s t u", "k l m n", "k l m n o"]
    base_words = generate_words(rng, 100)
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 9)))
        for _ in range(150)
    ]
    chain_words = generate_words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    long_doc = generate_words(rng, 40_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[3_000:]),
        " ".join(long_doc[:20_000] + generate_words(rng, 20_000)),
    ]
    texts += [
        " ".join(base_words[:50] + generate_words(rng, rng.randint(3, 40)))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 5_000), len(texts)), texts))
    return rows + rows[:20]


def test_components_match_brute_force_when_groups_are_chunked(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SIGNATURES_PER_CHUNK", 8)
    monkeypatch.setattr(minhash, "TEXT_BYTES_PER_CHUNK", 8 * minhash.MIN_TEXT_WEIGHT)
    rows = make_corpus()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(shingle_words=2)
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_rows(result_df, brute_force_dedup(rows, 2))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = make_corpus()
    kept_ids = {doc_id for doc_id, *_, is_kept in brute_force_dedup(rows, 5) if is_kept}
    null_id_rows = [
        (None, "one"),
        (None, "unlike any other"),
        (None, "unlike any other"),
    ]
    documents_df = make_documents_df(spark, rows + null_id_rows)
    result_df = drop_near_duplicates(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    expected = {row for row in rows if row[0] in kept_ids} | {null_id_rows[1]}
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)

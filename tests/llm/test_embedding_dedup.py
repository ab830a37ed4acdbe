"""Tests for embedding deduplication, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from siteyield.llm import embedding_dedup
from siteyield.llm.cap_filters import ProductCodes, design_codes
from siteyield.llm.embedding_dedup import find_near_duplicate_vectors
from siteyield.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df).coalesce(2)


def test_list_decoding_returns_all_filters_above_threshold():
    rng = np.random.default_rng(0)
    codewords = (
        l2_normalize(rng.standard_normal((1, 3, 12, 16)))
        .swapaxes(2, 3)
        .astype(np.float32)
        / 3**0.5
    )
    vectors = l2_normalize(rng.standard_normal((200, 16)))
    first, second, third = vectors @ codewords[0]
    dot_products = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    expected = (dot_products >= 0.55).reshape(200, -1).astype(int)

    rows, filters = ProductCodes(0.55, codewords).decode(vectors)
    actual = np.zeros_like(expected)
    actual[rows, np.unique(filters, return_inverse=True)[1]] = 1
    assert len(rows) == expected.sum() > 1_000
    assert (actual @ actual.T == expected @ expected.T).all()


@pytest.mark.parametrize(
    ("dimension", "n_vectors"),
    [(2, 100), (8, 100), (64, 100), (64, 50_000), (64, 10**7)],
)
def test_recall_is_high_for_pairs_at_threshold(dimension, n_vectors):
    rng = np.random.default_rng(1)
    codes = design_codes(dimension, 0.95, n_vectors, seed=0)
    vectors = l2_normalize(rng.standard_normal((1_000, dimension)))
    original_hits, rotated_hits = (
        set(zip(*codes.decode(v)))
        for v in (vectors, rotate_to_cosine(rng, vectors, 0.95))
    )
    assert len({row for row, _ in original_hits & rotated_hits}) >= 994


def test_link_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CHUNK", 16)
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((100, 64)))
    vectors = [
        *base_vectors,
        *rotate_to_cosine(rng, base_vectors[:20], 0.9501),
        *rotate_to_cosine(rng, base_vectors[20:40], 0.9499),
    ]
    vectors += [
        rotate_to_cosine(rng, base_vectors[50], rng.uniform(0.94, 1))
        for _ in range(120)
    ]
    vectors += [rotate_to_cosine(rng, base_vectors[51], 0.999) for _ in range(40)]
    for _ in range(20):
        vectors.append(rotate_to_cosine(rng, vectors[-1], 0.96))
    vectors += [
        base_vectors[60],
        base_vectors[60],
        1e30 * base_vectors[60],
        -base_vectors[60],
        *vectors[140:150],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    ids, vectors = [*ids, ids[70]], np.array([*vectors, vectors[70]])

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    expected = [
        (n, int(row.sum()) - 1, component_ids[n], component_ids[n] == n)
        for n, row in zip(ids, adjacency)
    ]
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [*invalid_vectors, [1.0], [1.0, 0.0, 0.0]]
    expected += [(n, 0, n, True) for n in range(1_000, 1_000 + len(singletons))]
    expected += [
        (2_000, 2, 2_000, True),
        (2_001, 2, 2_000, False),
        (None, 2, 2_000, False),
    ]
    rows = [*zip(ids, vectors.tolist()), *enumerate(singletons, 1_000)]
    rows += [(2_000, [1.0, 0.0]), (2_001, [5.0, 0.1]), (None, [3.0, 0.0])]

    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_rows(result_df, expected)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []

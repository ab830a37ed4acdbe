"""Tests for word splitting and hashing, checked against Python's built-in string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from siteyield.llm.arrays import concat_ranges
from siteyield.llm.tasks import split_text_blocks
from siteyield.llm.words import distinct, split_on_whitespace, split_normalized_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\r\x00\xa0é𝒳", max_size=60), min_size=1
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    actual = words.strings(concat_ranges(0, words.bounds[-1:])).to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_separates_hashes_differing_only_in_lowest_bit(numbers):
    hashes = np.array(numbers, np.uint64)
    unique_hashes, indices, inverse = distinct(hashes)
    assert unique_hashes.tolist() == hashes[indices].tolist() == sorted(set(numbers))
    assert unique_hashes[inverse].tolist() == numbers


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes())) == 100


def test_normalized_word_spans_map_to_original_text():
    text = "«İyi» 𝒳—Straße, No.5!"
    words = split_normalized_words(pa.array(["first", text]))
    spans = [
        words.span(1, word_index, word_index)
        for word_index in range(1, words.bounds[-1])
    ]
    assert [text[start:end] for start, end in spans] == [
        "İyi",
        "𝒳",
        "Straße",
        "No",
        "5",
    ]


def test_text_blocks_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * 1_000] * 50 + [None] * 500 + ["y" * 100_000])
    blocks = split_text_blocks(texts, 10_000)
    assert [row for block in blocks for row in range(len(texts))[block]] == list(
        range(len(texts))
    )
    assert all(
        texts[block].nbytes < 12_000 or len(texts[block]) == 1 for block in blocks
    )

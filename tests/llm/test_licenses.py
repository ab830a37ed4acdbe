"""Tests for license scanning and the underlying sequence alignment."""

import random
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from siteyield.llm.license_templates import TEMPLATES
from siteyield.llm.licenses import scan_licenses
from siteyield.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import make_documents_df, apply_random_edits, generate_words

MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def rises(numbers):
    return all(a < b for a, b in pairwise(numbers))


def collect_license_matches(spark, texts):
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (name, coverage, texts[row.doc_id][start:end])
            for name, coverage, start, end in row[1]
        ]
        for row in rows
    ]


@given(st.lists(st.integers(0, 9), max_size=10))
def test_longest_increasing_subsequence_is_optimal(numbers):
    subsequence = longest_increasing_subsequence(enumerate(numbers))
    assert all(map(rises, zip(*subsequence))) and all(
        numbers[index] == number for index, number in subsequence
    )
    assert not any(map(rises, combinations(numbers, len(subsequence) + 1)))


@given(st.text("abcdefg", max_size=30), st.text("abcdefg", max_size=30))
def test_align_pairs_equal_tokens_and_leaves_no_matches_in_gaps(text, template):
    pairs = align(text, template)
    assert all(map(rises, zip(*pairs))) and all(
        text[a] == template[b] for a, b in pairs
    )
    for (a, b), (next_a, next_b) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert not set(text[a + 1 : next_a]) & set(template[b + 1 : next_b])


def test_align_prefers_unique_tokens_over_repeated_tokens():
    assert align("1Xaaa2", "3aaaX4") == [(1, 4)]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(0)
    texts = [
        " ".join([*generate_words(rng, 30), t.text, *generate_words(rng, 30)])
        for t in TEMPLATES
    ]
    actual = [
        [match[:2] for match in row] for row in collect_license_matches(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_detects_edited_and_repeated_notices_but_not_shuffled_text(spark):
    rng, words = random.Random(1), MIT_TEXT.split()
    commented, reworded, shuffled, unknown_license, repeated, long_prefix = (
        collect_license_matches(
            spark,
            [
                "/* " + MIT_TEXT.upper().replace("\n", "\n * ") + " */",
                " ".join(
                    [
                        *apply_random_edits(rng, words[:40], 6),
                        "(Example Ltd, 2031)",
                        *words[43:],
                    ]
                ),
                " ".join(rng.sample(words, len(words))),
                "Released under the Example License.",
                "© 𝒳 All rights reserved. All rights reserved.\nLicensed under CC BY-NC 4.0.",
                "the rights of all " * 100_000 + "Released under the MIT License",
            ],
        )
    )
    assert [match[:2] for match in commented] == [("MIT", 1.0)]
    assert [(name, 0.85 < coverage < 0.92) for name, coverage, _ in reworded] == [
        ("MIT", True)
    ]
    assert shuffled == unknown_license == []
    expected_passages = ["All rights reserved"] * 2 + ["Licensed under CC BY-NC 4.0"]
    assert [passage for *_, passage in repeated] == expected_passages
    assert ("MIT", 1.0, "Released under the MIT License") in long_prefix


def test_scans_each_edge_case_row_without_matching_across_rows(spark):
    rows = [(1, None), (2, ""), (3, "All rights"), (4, "reserved")]
    rows += [(None, "all rights reserved")] * 2
    result_rows = scan_licenses(make_documents_df(spark, rows).coalesce(1)).collect()
    assert [len(row.licenses) for row in result_rows] == [0, 0, 0, 0, 1, 1]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []

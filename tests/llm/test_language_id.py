"""Tests for language identification: held-out accuracy and parity with a reference implementation."""

import re
from collections import Counter

import pytest

from siteyield.llm import queries
from siteyield.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from siteyield.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

LABELLED_ROWS = [
    ("en", "the cat sat on the mat and thought of nothing but the weather"),
    ("en", "Nothing, nothing!"),
    ("de", "die Katze saß auf der Matte und dachte über die Zeitung nach"),
    ("ru", "кошка сидела на коврике и думала о погоде"),
]
INVALID_TRAINING_ROWS = [
    (None, "unlabelled"),
    ("fr", None),
    ("es", "1 2 3"),
    ("und", "anything"),
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string")
    ).coalesce(2)


@pytest.fixture(scope="module")
def known(spark):
    return train_language_profiles(
        make_labelled_df(spark, LABELLED_ROWS + INVALID_TRAINING_ROWS)
    )


def features(word, ngram_size):
    padded = f" {word} "
    ngrams = [padded[n : n + ngram_size] for n in range(len(padded) - ngram_size + 1)]
    return (
        [(ngram_size, ngram) for ngram in ngrams if ngram != " "]
        if ngram_size
        else [(0, word)]
    )


def by_the_method(text):
    def split_words(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    counts = {language: Counter() for language, _ in sorted(LABELLED_ROWS)}
    totals = Counter()
    for language, sample in LABELLED_ROWS:
        for feature in (
            f
            for word in split_words(sample)
            for n in range(7)
            for f in features(word, n)
        ):
            counts[language][feature] += 1
            totals[language, feature[0]] += 1
    vocabulary = sum(counts.values(), Counter())
    penalty = 0.1 / max(totals.values())
    likelihoods = dict.fromkeys(counts, 1.0)
    for word in split_words(text):
        backoff_levels = (
            [f for f in features(word, n) if f in vocabulary]
            for n in (0, 6, 5, 4, 3, 2, 1)
        )
        matched_features = next(filter(None, backoff_levels), [])
        for language, feature_counts in counts.items():
            for feature in matched_features:
                probability = (
                    feature_counts[feature] / totals[language, feature[0]] or penalty
                )
                likelihoods[language] *= probability ** (1 / len(matched_features))
    best_language = max(likelihoods, key=likelihoods.get)
    return best_language, pytest.approx(
        likelihoods[best_language] / sum(likelihoods.values()), rel=1e-5
    )


def test_scores_known_words_and_backs_off_to_ngrams(spark, known):
    texts = [
        "THE",
        "the die",
        "thinking",
        "Überzeitungen",
        "коврики",
        "x—cat…",
        "zzz",
        "日本語",
    ]
    result_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), known
    ).orderBy("doc_id")
    assert [row[1:] for row in result_df.collect()] == list(map(by_the_method, texts))


def test_classifies_each_edge_case_row_using_full_text(spark, known):
    long_text = "the cat " * 10_000 + "die Katze " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ \u0301"),
        (None, "Katze " * 20),
        (5, long_text),
        (5, long_text),
    ]
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    german = [(doc_id, "de", 1.0) for doc_id in (None, 5, 5)]
    assert_rows(
        identify_languages(make_documents_df(spark, rows), known), undetermined + german
    )
    assert identify_languages(make_documents_df(spark, []), known).collect() == []


def test_filter_drops_only_unidentifiable_documents(spark, known):
    documents_df = make_documents_df(
        spark, enumerate(["the cat", None, "?!", "日本語"])
    )
    assert filter_by_language_score(documents_df, known).collect() == documents_df.take(
        1
    )
    empty_profiles = train_language_profiles(
        make_labelled_df(spark, INVALID_TRAINING_ROWS)
    )
    assert_rows(
        filter_by_language_score(documents_df, empty_profiles).select("doc_id"),
        [(0,), (3,)],
    )
    assert_rows(
        identify_languages(documents_df, empty_profiles),
        [(n, "und", 0.0) for n in range(4)],
    )


def test_training_raises_when_profiles_exceed_max_entries(spark):
    with pytest.raises(ValueError, match="min_share"):
        train_language_profiles(make_labelled_df(spark, LABELLED_ROWS), max_entries=10)


def test_held_out_accuracy_exceeds_99_percent(spark, sample_dir):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in held_out_df.select("lang", "lang_pred").collect()
    ]
    assert len(is_correct) > 250 and sum(is_correct) > 0.99 * len(is_correct)

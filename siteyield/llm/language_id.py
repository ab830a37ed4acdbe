"""Word-based language identification with backoff to character n-grams.

Implements HeLI (Jauhiainen et al., 2016). A word found in any language profile is scored by its
log frequency in each language, with a fixed penalty where it is missing. An out-of-vocabulary word
gets the mean score of its known character n-grams, using the longest length that has a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.llm.arrays import list_sums, list_parent_indices, find_sorted_indices
from siteyield.llm.tasks import Columns, filter_texts, id_column, map_texts, text_column
from siteyield.llm.words import distinct, hash_ngrams, split_normalized_words
from siteyield.llm.work_tables import WorkTables
from siteyield.session import create_small_df

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 6
WHOLE_WORD = 0
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained model: the sorted hashes of all ``features`` and a sparse profile per language.

    A profile holds indices into ``features`` and their gains: the natural log of the ratio of the
    feature's frequency to the penalty frequency. A feature missing from a profile has zero gain.
    """

    features: np.ndarray
    profiles: dict[str, tuple[np.ndarray, np.ndarray]]


def train_language_profiles(
    labelled_df: DataFrame, min_share: float = 2e-6, max_entries: int = 10_000_000
) -> LanguageProfiles:
    """Train profiles from the word and n-gram counts of every ``text`` labelled with a ``lang``.

    Each language keeps the features whose relative frequency, among its features of the same
    length, is at least ``min_share``, so profile size is bounded regardless of corpus size. Entries
    are counted before being collected to the driver; more than ``max_entries`` raises a ValueError.
    Input rows are not deduplicated. Rows with no label, no words or the label ``und`` are ignored.
    """
    spark = labelled_df.sparkSession
    texts = labelled_df.select(F.col("lang").cast("string"), text_column())
    texts = texts.filter(F.col("lang") != UNDETERMINED)
    with WorkTables(spark) as work:
        partial_counts = map_texts(
            texts, _count_words, "lang string, text string, feature long, n long"
        )
        word_counts = work.store(
            partial_counts.groupBy("lang", "text", "feature").agg(F.sum("n").alias("n"))
        )
        ngram_counts = map_texts(
            word_counts, _count_ngrams, "lang string, size int, feature long, n long"
        )
        feature_counts = work.store(
            ngram_counts.groupBy("lang", "size", "feature")
            .agg(F.sum("n").alias("n"))
            .union(word_counts.select("lang", F.lit(WHOLE_WORD), "feature", "n"))
        )
        max_total_rows = MAX_LANGUAGES * (MAX_NGRAM_LENGTH + 1)
        totals = (
            feature_counts.groupBy("lang", "size").sum("n").take(max_total_rows + 1)
        )
        if len(totals) > max_total_rows:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        totals_df = F.broadcast(
            create_small_df(spark, totals, "lang string, size int, total long")
        )
        share = F.col("n") / F.col("total")
        frequent_features = feature_counts.join(totals_df, ["lang", "size"]).filter(
            share >= min_share
        )
        if frequent_features.count() > max_entries:
            raise ValueError(
                f"the profiles have more than {max_entries} entries; raise min_share"
            )
        share_floor = max(
            min_share, 1 / max((total for *_, total in totals), default=1)
        )
        gain = F.log(share / (share_floor / 10)).cast("float").alias("gain")
        return _build_profiles(
            frequent_features.select("lang", "feature", gain).toArrow()
        )


def identify_languages(documents: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id`` with the ``lang_pred`` and ``score`` of its full ``text``.

    The score is the predicted language's posterior probability over the model's languages. Ties
    are broken alphabetically. A text that is null or has no letters gets ``und`` and a score of 0,
    as does every text if the model is empty. Input rows are not deduplicated.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], *_predict(block["text"], broadcast_model.value)

    texts = documents.select(id_column(), text_column())
    return map_texts(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose predicted language scores at least ``min_score``, with all columns.

    If the model is empty, only texts with no letters are dropped.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def passes_filter(texts: pa.Array) -> np.ndarray:
        if not broadcast_model.value.profiles:
            return _has_letter(texts)
        languages, scores = _predict(texts, broadcast_model.value)
        return (languages != UNDETERMINED) & (scores >= min_score)

    return filter_texts(documents, passes_filter)


def _count_words(block: pa.RecordBatch) -> Columns:
    words = split_normalized_words(block["text"], digits=False)
    hashes = words.hashes()
    rows = list_parent_indices(np.diff(words.bounds))
    _, unique_indices, codes = distinct(hashes + _encode_languages(block)[rows])
    languages = block["lang"].take(rows[unique_indices])
    return (
        languages,
        words.strings(unique_indices),
        hashes[unique_indices].view(np.int64),
        np.bincount(codes),
    )


def _count_ngrams(block: pa.RecordBatch) -> Columns:
    code_points, word_indices = _to_padded_code_points(block["text"])
    languages = _encode_languages(block)
    word_counts = block["n"].to_numpy()
    parts = []
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        ngrams, rows = _grams(code_points, word_indices, size)
        _, unique_indices, codes = distinct(ngrams + languages[rows])
        counts = np.bincount(codes, word_counts[rows]).astype(np.int64)
        parts.append(
            (
                rows[unique_indices],
                np.full(len(unique_indices), size),
                ngrams[unique_indices],
                counts,
            )
        )
    rows, sizes, ngrams, counts = map(np.concatenate, zip(*parts, strict=True))
    return block["lang"].take(rows), sizes, ngrams.view(np.int64), counts


def _encode_languages(block: pa.RecordBatch) -> np.ndarray:
    return block["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)


def _to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-padded words and the word index of each code point."""
    padded_text = "".join(f" {word} " for word in words.to_pylist())
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    return code_points, list_parent_indices(pc.utf8_length(words).to_numpy() + 2)


def _grams(
    code_points: np.ndarray, word_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and word indices of within-word n-grams, excluding the space unigram."""
    ngrams = hash_ngrams(code_points, size)
    ngram_words = word_indices[: len(ngrams)]
    within_word = (
        ngram_words == word_indices[size - 1 :] if size > 1 else code_points != ord(" ")
    )
    return ngrams[within_word], ngram_words[within_word]


def _build_profiles(entries: pa.Table) -> LanguageProfiles:
    features, feature_indices = np.unique(
        entries["feature"].to_numpy().view(np.uint64), return_inverse=True
    )
    gains, profiles = entries["gain"].to_numpy(), {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        mask = pc.equal(entries["lang"], language).to_numpy()
        profiles[language] = feature_indices[mask].astype(np.int32), gains[mask]
    return LanguageProfiles(features, profiles)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _predict(texts: pa.Array, model: LanguageProfiles) -> tuple[np.ndarray, np.ndarray]:
    if not model.profiles:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    gains = _score_texts(texts, model)
    has_letter = _has_letter(texts)
    predictions = np.array(list(model.profiles), object)[gains.argmax(axis=0)]
    posterior = 1 / np.exp(gains - gains.max(axis=0)).sum(axis=0)
    return np.where(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, posterior, 0.0
    )


def _score_texts(texts: pa.Array, model: LanguageProfiles) -> np.ndarray:
    """Return the summed word gains as a matrix with one row per language and one column per text."""
    words = split_normalized_words(texts, digits=False)
    hashes, unique_indices, codes = distinct(words.hashes())
    word_features = find_sorted_indices(model.features, hashes)
    seen = np.flatnonzero(word_features >= 0)
    unseen = np.flatnonzero(word_features < 0)
    backoff_words, ngram_features = _match_backoff_ngrams(
        words.strings(unique_indices[unseen]), model.features
    )
    word_indices = np.concatenate([seen, unseen[backoff_words]])
    feature_indices = np.concatenate([word_features[seen], ngram_features])
    weights = 1 / np.bincount(word_indices)[word_indices]
    totals = []
    for profile_indices, profile_gains in model.profiles.values():
        gains = np.zeros(len(model.features), np.float32)
        gains[profile_indices] = profile_gains
        word_gains = np.bincount(
            word_indices, gains[feature_indices] * weights, len(hashes)
        )
        totals.append(list_sums(word_gains[codes], words.bounds))
    return np.array(totals)


def _match_backoff_ngrams(
    words: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word and feature indices for each word's longest known n-grams."""
    code_points, word_indices = _to_padded_code_points(words)
    matched_words, matched_features = [], []
    for size in range(MAX_NGRAM_LENGTH, 0, -1):
        ngrams, ngram_words = _grams(code_points, word_indices, size)
        feature_indices = find_sorted_indices(features, ngrams)
        matched_words.append(ngram_words[feature_indices >= 0])
        matched_features.append(feature_indices[feature_indices >= 0])
        unmatched = ~np.isin(word_indices, matched_words[-1])
        code_points = code_points[unmatched]
        word_indices = word_indices[unmatched]
    return np.concatenate(matched_words), np.concatenate(matched_features)

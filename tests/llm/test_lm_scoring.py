"""Tests for the language model: samplers against exact enumeration, scores against direct counts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteyield.llm import lm_scoring
from siteyield.llm.lm_scoring import score_documents
from siteyield.llm.pitman_yor import PitmanYor
from siteyield.llm.seating import sample_gamma, sample_table_counts
from siteyield.llm.work_tables import WorkTables
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, tokenize

N_DRAWS = 40_000
KEYS = np.random.default_rng(0).integers(1 << 63, size=N_DRAWS, dtype=np.uint64)
SINGLE_SAMPLE_CONFIG = PitmanYor(burn_in=0, samples=1)


def enumerate_seatings(n_customers):
    """Yield the table sizes of every Chinese restaurant process seating of ``n_customers``."""
    if not n_customers:
        yield []
        return
    for sizes in enumerate_seatings(n_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:n], size + 1, *sizes[n + 1 :]] for n, size in enumerate(sizes)
        )


def test_sampled_table_counts_match_exact_distribution():
    discount, rate, weights = 0.6, 3.0, np.zeros(7)
    for sizes in enumerate_seatings(6):
        seating_weight = math.prod(
            n_seated - discount for size in sizes for n_seated in range(1, size)
        )
        weights[len(sizes)] += seating_weight * (discount * rate) ** len(sizes)
    samples = sample_table_counts(
        np.full(N_DRAWS, 6), np.full(N_DRAWS, rate), discount, KEYS
    )
    assert np.bincount(samples) / N_DRAWS == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.3, 0.95])
@pytest.mark.parametrize("rate", [1e-9, 5, 100, 300, 5_000])
def test_approximate_sampler_matches_exact_sampler_at_cutoff(rate, discount):
    exact, approximate = (
        sample_table_counts(
            np.full(5_000, n), np.full(5_000, rate), discount, KEYS[:5_000]
        )
        for n in (256, 257)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.06)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.25, abs=0.1)


@pytest.mark.parametrize("shape", [1.0, 7.5, 1e9])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(N_DRAWS, shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.04)


def test_counts_and_base_scores_are_exact_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(300)]
    texts = [" ".join(rng.choices(vocabulary[: 5 * n + 1], k=n)) for n in range(60)]
    texts += [None, "", "W1\tÉ é\xa0x", "never learned", "w2 " * 100_000, None]
    rows = [*enumerate(texts), (5, texts[5]), (None, "w1 nameless")]
    is_train = {doc_id: doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows}
    counts = Counter(
        t for doc_id, text in rows if is_train[doc_id] for t in [*tokenize(text), None]
    )

    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                is_train[doc_id],
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    result_df = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") % 3 > 0, SINGLE_SAMPLE_CONFIG
    )
    assert_rows(result_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < row.score < 0 for row in result_df.collect())

    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_CELL", 2_000)
    monkeypatch.setattr(lm_scoring, "MAX_TOKENS_IN_ONE_WAVE", 0)
    partitioned_df = score_documents(
        make_documents_df(spark, rows[::-1]),
        F.col("doc_id") % 3 > 0,
        SINGLE_SAMPLE_CONFIG,
    )
    assert_rows(partitioned_df, collect_rows(result_df))


def test_sweeps_do_not_shuffle_ngram_counts_or_leak_cached_rdds(
    spark, monkeypatch, plan_of
):
    original_store = WorkTables.store
    plans = []
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def capture_plan_and_store(work_tables, df):
        plans.append(plan_of(df))
        return original_store(work_tables, df)

    monkeypatch.setattr(WorkTables, "store", capture_plan_and_store)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_CELL", 5)
    rows = [(1, "a b a b"), (1, "a b a b"), (2, None), (3, ""), (None, "b c")]
    cached_before = set(get_cached_rdds())
    result_df = score_documents(
        make_documents_df(spark, rows), settings=SINGLE_SAMPLE_CONFIG
    )
    expected = [
        (1, -2.136959),
        (1, -2.136959),
        (2, -0.462867),
        (3, -0.462867),
        (None, -1.938174),
    ]
    assert_rows(result_df.select("doc_id", F.round("score", 6)), expected)
    assert set(get_cached_rdds()) <= cached_before
    sweep_plans = [plan for plan in plans if "sender" in plan]
    assert len(sweep_plans) == 4
    # The n-gram counts are the plan's first input and must be read from cache without a shuffle.
    assert all(
        re.search("Exchange|InMemoryTableScan", plan)[0] != "Exchange"
        for plan in sweep_plans
    )


class ReferencePitmanYorModel:
    """Single-machine Gibbs sampler that tracks every table and reseats one customer at a time."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.rng = random.Random(0)
        self.tables = defaultdict(lambda: defaultdict(list))
        self.customers = [ngram for text in texts for ngram in self.grams(text)]
        self.uniform = 1 / (len({word for _, word in self.customers}) + 1)
        for customer in self.customers:
            self.seat(*customer)

    def grams(self, text):
        tokens = [None, *tokenize(text), None]
        context_size = self.settings.order - 1
        return [
            (tuple(tokens[max(n - context_size, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def choices(self, context, word):
        """Return the sampling weights of the word's existing tables, followed by a new table's."""
        tables_by_word = self.tables[context]
        discount = self.settings.discount
        parent_prob = self.chance(context[1:], word) if context else self.uniform
        backoff_weight = self.settings.strength + discount * sum(
            map(len, tables_by_word.values())
        )
        return [
            *(size - discount for size in tables_by_word[word]),
            backoff_weight * parent_prob,
        ]

    def chance(self, context, word):
        n_customers = sum(map(sum, self.tables[context].values()))
        return sum(self.choices(context, word)) / (self.settings.strength + n_customers)

    def seat(self, context, word):
        sizes = self.tables[context][word]
        [table] = self.rng.choices(range(len(sizes) + 1), self.choices(context, word))
        if table < len(sizes):
            sizes[table] += 1
            return
        sizes.append(1)
        if context:
            self.seat(context[1:], word)

    def unseat(self, context, word):
        sizes = self.tables[context][word]
        [table] = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if context:
                self.unseat(context[1:], word)

    def scores(self, texts, burn_in=10, n_samples=30):
        mean_probs = dict.fromkeys(
            (ngram for text in texts for ngram in self.grams(text)), 0
        )
        for sweep in range(burn_in + n_samples):
            for customer in self.customers:
                self.unseat(*customer)
                self.seat(*customer)
            for ngram in mean_probs if sweep >= burn_in else ():
                mean_probs[ngram] += self.chance(*ngram) / n_samples
        return [
            sum(math.log10(mean_probs[ngram]) for ngram in self.grams(text))
            for text in texts
        ]


def test_scores_match_reference_gibbs_sampler(spark):
    rng = random.Random(3)
    phrases = ["a x b", "c x d", "b", "d a", *(f"w{n}" for n in range(40))]
    texts = [
        " ".join(rng.choices(phrases, [10] * 4 + [1] * 40, k=25)) for _ in range(30)
    ]
    texts += ["new words only", "", "a x b " * 9]
    settings = PitmanYor(order=3, discount=0.6, burn_in=2, samples=2)
    documents_df = make_documents_df(spark, enumerate([*texts, "a x d " * 9]))
    result_df = score_documents(documents_df, F.col("doc_id") < 20, settings)
    *scores, unseen_score = [row.score for row in result_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(
        ReferencePitmanYorModel(texts[:20], settings).scores(texts), rel=0.05
    )
    # For the unseen trigram, the reference sampler scores -27.5 to -21 depending on the seed.
    assert -27.5 < unseen_score < -21


def test_empty_training_set_gives_perplexity_of_one(spark):
    documents_df = make_documents_df(spark, [(1, "a b"), (2, None)])
    result_df = score_documents(documents_df, F.lit(False), SINGLE_SAMPLE_CONFIG)
    assert_rows(
        result_df,
        [(1, False, 3, 0, 0, 0.0, 0.0, 1.0), (2, False, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), settings=SINGLE_SAMPLE_CONFIG
        ).collect()
        == []
    )

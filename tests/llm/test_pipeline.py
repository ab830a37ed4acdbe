"""Tests for the corpus pipeline on synthetic documents. The password in the test data is fake."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from siteyield.llm.queries import read_table
from siteyield.llm.work_tables import store
from siteyield.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, document_rows, benchmark_rows):
    documents_df = with_conflicting_columns(
        create_small_df(spark, document_rows, DOCUMENT_SCHEMA)
    )
    documents_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(0)
    original = generate_words(rng, 300)
    benchmark_item = generate_words(rng, 30)
    cases = {
        1: original,
        2: original,
        3: apply_random_edits(rng, original, 2),
        4: [*generate_words(rng, 50), *benchmark_item, *generate_words(rng, 50)],
        5: ["my", "password:", "madeup-123", *generate_words(rng, 10)],
        6: ["12", "34"],
        7: [],
        8: generate_words(rng, 30_000),
        None: generate_words(rng, 20),
    }
    rows = [
        (n, " ".join(words), "en", "web", len(" ".join(words)))
        for n, words in cases.items()
    ]
    rows += [
        rows[0],
        (9, None, None, None, None),
        (10, " ".join(generate_words(rng, 9)), None, None, None),
    ]
    return write_corpus(spark, tmp_path, rows, [(1, " ".join(benchmark_item))])


def test_each_stage_affects_only_its_target_rows(spark, planted):
    expected_ids_by_stage = [[1, 1, 2, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    input_df = df = read_table(spark, planted, "documents")
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        df = store(stage(spark, df, planted))
        assert df.dtypes == input_df.dtypes
        assert_rows(df.select("doc_id"), [(n,) for n in [*expected_ids, 8, 10, None]])
    (redacted_row,) = df.exceptAll(input_df).collect()
    assert redacted_row.text.startswith("my password: [REDACTED] ")
    assert redacted_row.n_chars == len(redacted_row.text)

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, df, planted)
    assert_rows(
        pieces_df.filter("piece = 0").select("doc_id"),
        [(1,), (5,), (8,), (10,), (None,)],
    )
    assert pieces_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 4_096


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()

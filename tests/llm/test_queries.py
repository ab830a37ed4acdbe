"""Tests for the built-in corpus queries on the sample tables."""

import zlib

import pyarrow.parquet as pq
import pytest

from siteyield.llm import queries, queries_sql
from siteyield.llm.__main__ import main
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.minhash_near_duplicates, queries_sql.SHINGLE_COMPONENTS),
        (queries.embedding_near_duplicates, queries_sql.COSINE_COMPONENTS),
    ],
    ids=["shingles", "cosines"],
)
def test_near_duplicates_match_brute_force_sql_with_broadcast_disabled(
    spark, sample_dir, monkeypatch, side_by_side, query, statement
):
    def check(query, statement):
        assert_matches_sql(query(spark, sample_dir), statement, sample_dir)

    monkeypatch.setattr("siteyield.llm.work_tables.MAX_BROADCAST_ROWS", -1)
    side_by_side(check)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    held_out = [row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    assert held_out == [row for row in scores if row.held_out]
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_cli_writes_balanced_shards_with_sizes_and_checksums(
    spark, sample_dir, tmp_path
):
    main(
        ["shuffled_shards", "--data", sample_dir, "--out", f"{tmp_path}/shards"], spark
    )
    output_df = spark.read.parquet(f"{tmp_path}/shards")
    documents = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet").select(["doc_id", "text"])
    )
    expected = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode())) for n, text in documents
    ]
    assert_rows(output_df.select("doc_id", "size", "text_crc32"), expected)
    assert_rows(
        output_df.select("slot", "shard"),
        [divmod(n, 40) for n in range(len(documents))],
    )


def test_page_texts_keeps_footers_and_strips_scripts(spark, sample_dir):
    texts = [row.text for row in queries.page_texts(spark, sample_dir).collect()]
    assert texts and all(text.startswith("* ") and "\n© " in text for text in texts)
    assert not any("track(" in text or "<" in text for text in texts)


def test_license_scan_detects_sample_notices(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    documents_df = queries.read_table(spark, sample_dir, "documents")
    for row in (
        queries.license_scan(spark, sample_dir).join(documents_df, "doc_id").collect()
    ):
        assert row.licenses == ",".join(
            name for name, notice in notices.items() if notice in row.text
        )

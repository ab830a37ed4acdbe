"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.llm.decontamination import flag_contaminated
from siteyield.llm.embedding_dedup import find_near_duplicate_vectors
from siteyield.llm.html_text import extract_text
from siteyield.llm.language_id import identify_languages, train_language_profiles
from siteyield.llm.licenses import scan_licenses
from siteyield.llm.lm_scoring import score_documents
from siteyield.llm.minhash import MinHashConfig, find_near_duplicates
from siteyield.llm.packing import pack_documents
from siteyield.llm.sharding import assign_shards
from siteyield.llm.tokenizing import resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    profiles = train_language_profiles(documents.filter(~held_out))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a seventh of them from training."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    )
    flagged = scores.withColumn("learned", ~F.col("learned"))
    return flagged.withColumnRenamed("learned", "held_out")


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components by word-bigram Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each chunk."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, resolve_tokenizer_path(TOKENIZER)).drop("ids")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard and slot of every document, with the size and checksum of its text.

    Shards are balanced by row count. Adding a shard would redistribute all rows, so
    ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, maximum coverage and ``license:start:end`` spans."""
    matches = F.col("licenses")
    license_names = F.array_sort(F.array_distinct(matches["license"]))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(license_names).cast("long").alias("n_licenses"),
        F.array_join(license_names, ",").alias("licenses"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list their ``item_id:start:end`` spans."""
    documents = read_table(spark, data_dir, "documents")
    passages = F.col("passages")
    return flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct(passages["item_id"])).cast("long").alias("n_items"),
        F.coalesce(F.array_max(passages["similarity"]), F.lit(0.0)).alias("similarity"),
        _format_spans(passages, "item_id").alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    def format_span(span: Column) -> Column:
        return F.format_string(
            "%s:%d:%d", span[label_field], span["start"], span["end"]
        )

    return F.array_join(F.transform(spans, format_span), ",")

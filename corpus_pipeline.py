"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an
executor never recomputes an earlier stage. Every stage accepts empty input, and all but the last
pass extra document columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.llm.decontamination import drop_contaminated
from siteyield.llm.language_id import filter_by_language_score, train_language_profiles
from siteyield.llm.minhash import drop_near_duplicates
from siteyield.llm.packing import pack_documents
from siteyield.llm.queries import TOKENIZER, read_table
from siteyield.llm.secrets import (
    PLACEHOLDER,
    labelled_samples,
    redact_secrets,
    train_secret_model,
)
from siteyield.llm.tokenizing import resolve_tokenizer_path
from siteyield.llm.work_tables import WorkTables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_by_language_score(docs, train_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(docs, train_secret_model(labelled_samples(docs)))
    n_chars = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn("n_chars", n_chars.otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 4,096-token sequence."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, keeping only the final stage's checkpoint."""
    work_tables = WorkTables(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = work_tables.store(stage(spark, docs, sf_dir))
        work_tables.drop(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs

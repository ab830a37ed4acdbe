"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """block cell component_id count group id kept label length low n node offset place
    row row_key score size spans start weight""".split()
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("theirs")))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``doc_id`` and ``text`` DataFrame, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    ).coalesce(2)


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = generate_words(rng, 1, "vwxyz")[0]
    return edited


def tokenize(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}

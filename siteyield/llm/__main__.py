"""Run a ready-made corpus query and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from siteyield.llm import queries
from siteyield.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.language_model_scores,
        queries.minhash_near_duplicates,
        queries.page_texts,
        queries.best_fit_packing,
        queries.shuffled_shards,
        queries.embedding_near_duplicates,
        queries.license_scan,
        queries.benchmark_contamination,
        queries.secret_scan,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="siteyield.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](spark or build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()

"""Ingest raw responses from the analytics service.

Responses are appended to the tables that the reports read, so the output directory is, or is
part of, a ``ParquetWarehouse``. The tables are partitioned by day so that a daily report reads
only its own partitions. Downstream jobs never call the service.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteyield.functions.dates import to_local_date
from siteyield.functions.payloads import HTTP_OK
from siteyield.session import materialize, create_small_df
from siteyield.sources.analytics_service import (
    AnalyticsService,
    LiveService,
    VisitorQuery,
)
from siteyield.sources.schemas import SCHEMAS, SITE_LISTS, VISITOR_RESPONSES
from siteyield.sources.warehouse import FETCH_DAY, PARQUET_SUFFIX
from siteyield.storage import StoragePath


def _read_landed_responses(out: StoragePath, table: str) -> DataFrame:
    table_dir = out / (table + PARQUET_SUFFIX)
    table_dir.make_folder()
    return (
        out.spark.read.schema(SCHEMAS[table])
        .parquet(str(table_dir))
        .select(SCHEMAS[table].names)
    )


def _append_responses(responses_df: DataFrame, out: StoragePath, table: str) -> None:
    request_cols = sorted(set(responses_df.columns) - {"http_status", "body"})
    keyed_df = responses_df.withColumn("response_id", F.xxhash64(*request_cols)).select(
        SCHEMAS[table].names
    )
    if table == SITE_LISTS:
        keyed_df = keyed_df.withColumn(FETCH_DAY, to_local_date("fetched_at", "UTC"))
    writer = keyed_df.write.partitionBy(
        FETCH_DAY if table == SITE_LISTS else "start_date"
    )
    writer.mode("append").parquet(str(out / (table + PARQUET_SUFFIX)))


def fetch_site_list(
    spark: SparkSession, service: LiveService, account_id: int, out: str
) -> DataFrame:
    """Fetch and store an account's site list, and return all stored responses for the account."""
    output_dir = StoragePath(spark, out)
    response_df = create_small_df(
        spark,
        [(account_id, datetime.now(UTC), *service.list_sites())],
        "account_id bigint, fetched_at timestamp, http_status int, body string",
    )
    _append_responses(response_df, output_dir, SITE_LISTS)
    return _read_landed_responses(output_dir, SITE_LISTS).filter(
        F.col("account_id") == account_id
    )


def fetch_visitors(
    sites: DataFrame,
    service: AnalyticsService,
    query: VisitorQuery,
    out: str,
    retry_failed: bool = False,
) -> DataFrame:
    """Query the service once per domain in ``sites``, and return the query's stored responses.

    Domains with a stored response are skipped, unless the call failed and ``retry_failed`` is
    set. Calls are made and written in batches, so an interrupted run loses at most one batch.
    """
    output_dir = StoragePath(sites.sparkSession, out)
    fetched_df = query.answers_in(_read_landed_responses(output_dir, VISITOR_RESPONSES))
    if retry_failed:
        fetched_df = fetched_df.filter(F.col("http_status") == HTTP_OK)
    pending_df = materialize(
        sites.select("domain").distinct().join(fetched_df, "domain", "left_anti")
    )
    n_pending = pending_df.count()
    n_batches = (
        math.ceil(n_pending / service.calls_per_wave)
        if service.calls_per_wave
        else min(n_pending, 1)
    )
    for batch_index in range(n_batches):
        domains_df = pending_df.filter(
            F.pmod(F.xxhash64("domain"), F.lit(n_batches)) == batch_index
        )
        responses_df = service.answer(domains_df, query).withColumns(query.columns())
        _append_responses(responses_df, output_dir, VISITOR_RESPONSES)
    return query.answers_in(_read_landed_responses(output_dir, VISITOR_RESPONSES))

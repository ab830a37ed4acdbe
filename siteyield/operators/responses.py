"""Shared helpers for tables of raw analytics API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chronological sort key for API calls. IDs are not time-ordered, so they only break ties.
CALL_ORDER = ["fetched_at", "response_id"]


def with_decoded_fields(responses: DataFrame, decoded: Column) -> DataFrame:
    """Add the fields of the ``decoded`` struct to the responses as top-level columns.

    The fields come from a generator, which Spark neither inlines nor pushes filters through, so
    each body is parsed once however often they are referenced. As a side effect, this enables
    duplicate JSON keys for the session: they are valid JSON, but Spark only accepts them through
    a session config.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.select("*", F.inline(F.array(decoded)))


def get_latest_responses(
    responses: DataFrame, key_cols: Sequence[str], tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate responses on ``key_cols``, keeping the row from the latest call."""
    value_cols = [name for name in responses.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*CALL_ORDER, *tie_break))
    return (
        responses.groupBy(*key_cols)
        .agg(latest.alias("latest"))
        .select(*key_cols, "latest.*")
    )

"""Warehouse table schemas and input schema validation."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from siteyield.errors import SchemaMismatch
from siteyield.functions.dates import ntz_to_utc_timestamp

REVENUE = "ad_revenue"
COSTS = "ad_costs"
REQUESTS = "ad_requests"
SITE_LISTS = "site_list_responses"
VISITOR_RESPONSES = "visitor_responses"
ALERT_RUNS = "alert_runs"

# The measure column of each of the three advertising feeds.
MEASURES = {
    REVENUE: "ad_exchange_line_item_level_revenue",
    COSTS: "metrics_cost",
    REQUESTS: "ad_exchange_total_requests",
}
FEEDS = tuple(MEASURES)

# Column aliases used by the source systems. Either name is accepted.
SOURCE_COLUMN_NAMES = {"snapshot_ts": "timestamp", "report_date": "date"}

# Columns not required by the daily alert and reports. Jobs that need one fail if it is missing.
OPTIONAL_COLUMNS = frozenset(
    {
        "ad_unit_id",
        "impressions",
        "campaign_id",
        "campaign_name",
        "metrics_clicks",
        "device_category",
        "loaded_at",
    }
)


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


SCHEMAS = {
    REVENUE: _build_schema(
        site_id=LongType,
        domain=StringType,
        snapshot_ts=TimestampType,
        report_date=DateType,
        ad_exchange_line_item_level_revenue=DoubleType,
        ad_unit_id=LongType,
        impressions=LongType,
        loaded_at=TimestampType,
    ),
    COSTS: _build_schema(
        site_id=LongType,
        snapshot_ts=TimestampType,
        metrics_cost=DoubleType,
        campaign_id=LongType,
        campaign_name=StringType,
        metrics_clicks=LongType,
        loaded_at=TimestampType,
    ),
    REQUESTS: _build_schema(
        site_id=LongType,
        domain=StringType,
        report_date=DateType,
        ad_exchange_total_requests=LongType,
        ad_unit_id=LongType,
        device_category=StringType,
        loaded_at=TimestampType,
    ),
    SITE_LISTS: _build_schema(
        response_id=LongType,
        account_id=LongType,
        fetched_at=TimestampType,
        http_status=IntegerType,
        body=StringType,
    ),
    VISITOR_RESPONSES: _build_schema(
        response_id=LongType,
        domain=StringType,
        period_kind=StringType,
        start_date=DateType,
        end_date=DateType,
        metric_names=StringType,
        page_filter=StringType,
        fetched_at=TimestampType,
        http_status=IntegerType,
        body=StringType,
    ),
    ALERT_RUNS: _build_schema(
        run_id=LongType,
        started_at=TimestampType,
        run_kind=StringType,
        max_revenue=DoubleType,
        lookback_days=IntegerType,
        exclude_site_zero=BooleanType,
        test_mode=BooleanType,
        destination=StringType,
        mention_ids=StringType,
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaMismatch`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; the table has {df.columns}")


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_names: Mapping[str, str] = SOURCE_COLUMN_NAMES,
    optional_columns: Collection[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Select, rename and cast the columns of ``df`` to match ``schema``.

    A missing required column raises immediately; a missing optional column is omitted. A value
    that can't be cast to its declared type fails the action that reads it, regardless of ANSI mode.
    """
    missing = set(schema.names) - set(df.columns)
    renames = {source: name for name, source in source_names.items() if name in missing}
    renamed_df = df.withColumnsRenamed(renames)
    require_columns(
        renamed_df, (name for name in schema.names if name not in optional_columns)
    )
    present_fields = [field for field in schema if field.name in renamed_df.columns]
    return renamed_df.select(
        [
            _cast_to_declared_type(renamed_df.schema[field.name], field)
            for field in present_fields
        ]
    )


def _cast_to_declared_type(
    source_field: StructField, target_field: StructField
) -> Column:
    value = F.col(source_field.name)
    source_type = source_field.dataType
    target_type = target_field.dataType
    if source_type == target_type:
        return value
    if (source_type, target_type) == (TimestampNTZType(), TimestampType()):
        return ntz_to_utc_timestamp(value).alias(target_field.name)
    cast_value = value.try_cast(target_type)
    is_valid = cast_value.isNotNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_valid &= cast_value == value
    error_message = F.concat(
        F.lit(f"{target_field.name} must be {target_type.simpleString()}, found "),
        value.cast("string"),
    )
    validated = F.when(value.isNull() | is_valid, cast_value).otherwise(
        F.raise_error(error_message)
    )
    return validated.alias(target_field.name)

"""Normalize the cost and revenue feeds to a common snapshot schema.

Both feeds are extracted several times a day, and each extract reports the day's running total. A
*snapshot* is the set of rows with the same site, date and timestamp truncated to the second. The
cost and revenue operators take *snapshot rows*, which add these columns to the feed's own:

``report_date``      the reporting date: stored for revenue, the extract's local date for cost
``snapshot_second``  the extract timestamp, truncated to the second
``amount``           the monetary value in the feed's unit; 0 if null, NaN or infinite
``magnitude``        the sum of the absolute amounts aggregated into this row
``n_rows``           the number of source rows aggregated into this row
``n_superseded``     the number of source rows from earlier snapshots that this row supersedes
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import to_local_date, truncate_to_second
from siteyield.functions.numbers import finite, coalesce_zero
from siteyield.settings import DEFAULT_TIMEZONE
from siteyield.sources.schemas import COSTS, MEASURES, REVENUE

SITE_DAY_KEY = ["site_id", "report_date"]
SNAPSHOT_COLUMNS = [
    *SITE_DAY_KEY,
    "snapshot_second",
    "amount",
    "magnitude",
    "n_rows",
    "n_superseded",
]
SNAPSHOT_SCHEMA = (
    "site_id bigint, report_date date, snapshot_second timestamp, "
    "amount double, magnitude double, n_rows bigint, n_superseded bigint"
)


def with_report_date(
    table: str, df: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Derive ``report_date`` for the cost feed. Other feeds already store it and are unchanged."""
    if table == COSTS:
        return df.withColumn("report_date", to_local_date("snapshot_ts", zone))
    return df


def to_cost_snapshots(costs_df: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Convert the cost feed to snapshot rows, dropping rows with a null site ID or timestamp."""
    return _to_snapshot_rows(with_report_date(COSTS, costs_df, zone), MEASURES[COSTS])


def to_revenue_snapshots(revenue_df: DataFrame) -> DataFrame:
    """Convert the revenue feed to snapshot rows, dropping rows with a null site ID or timestamp."""
    return _to_snapshot_rows(revenue_df, MEASURES[REVENUE])


def _to_snapshot_rows(df: DataFrame, measure_col: str) -> DataFrame:
    amount = coalesce_zero(finite(F.col(measure_col)))
    return df.filter(
        F.col("site_id").isNotNull() & F.col("snapshot_ts").isNotNull()
    ).withColumns(
        {
            "snapshot_second": truncate_to_second("snapshot_ts"),
            "amount": amount,
            "magnitude": F.abs(amount),
            "n_rows": F.lit(1).cast("bigint"),
            "n_superseded": F.lit(0).cast("bigint"),
        }
    )

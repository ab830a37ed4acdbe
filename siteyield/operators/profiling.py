"""Profile a warehouse's tables, columns and values."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from siteyield.functions.numbers import finite, coalesce_zero, sum_if
from siteyield.functions.text import preview_cell
from siteyield.session import attempt, run_concurrently, create_small_df
from siteyield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Fact = TypeVar("Fact")

DEFAULT_KEYWORD = "request"
PREVIEW_ROWS = 5


def _inspect_tables(
    warehouse: Warehouse, inspect: Callable[[str], Fact]
) -> dict[str, Fact | None]:
    """Run ``inspect`` on every table concurrently. Unreadable tables are logged and map to None."""
    names = warehouse.table_names()
    tasks = (
        partial(attempt, f"reading table {name}", partial(inspect, name))
        for name in names
    )
    return dict(zip(names, run_concurrently(warehouse.spark, tasks), strict=True))


def count_table_rows(
    warehouse: Warehouse, expected_tables: Collection[str] = ()
) -> DataFrame:
    """Count each table's columns and rows. Missing or unreadable tables get null counts."""
    sizes = _inspect_tables(
        warehouse,
        lambda name: (
            len(warehouse.scan_table(name).columns),
            warehouse.count_rows(name),
        ),
    )
    missing = sorted(set(expected_tables) - sizes.keys())
    if missing:
        log.warning("expected tables are missing: %s", ", ".join(missing))
    return create_small_df(
        warehouse.spark,
        (
            (
                name,
                name in expected_tables,
                name in sizes,
                *(sizes.get(name) or (None, None)),
            )
            for name in [*sizes, *missing]
        ),
        "table_name string, of_interest boolean, found boolean, n_columns int, n_rows bigint",
    )


def build_column_inventory(warehouse: Warehouse) -> DataFrame:
    """List the position, name, type and comment of each column in every readable table."""
    schemas = _inspect_tables(warehouse, lambda name: warehouse.scan_table(name).schema)
    return create_small_df(
        warehouse.spark,
        (
            (
                name,
                position,
                f.name,
                f.dataType.simpleString(),
                f.metadata.get("comment", ""),
            )
            for name, schema in schemas.items()
            for position, f in enumerate(schema or (), start=1)
        ),
        "table_name string, place int, column_name string, column_type string, "
        "column_comment string",
    )


def search_columns(
    inventory: DataFrame, keywords: Sequence[str] = (DEFAULT_KEYWORD,)
) -> DataFrame:
    """Return the columns whose names match each ``keyword``, a case-insensitive regex."""
    candidates = inventory.withColumn(
        "keyword", F.explode(F.array_distinct(F.lit(list(keywords))))
    )
    return candidates.filter(
        F.rlike("column_name", F.concat(F.lit("(?iu)"), "keyword"))
    )


def group_matches_by_table(matches: DataFrame) -> DataFrame:
    """Count the matching columns per keyword and table, and list them in schema order."""
    entry = F.format_string("%s (%s)", "column_name", "column_type").alias("entry")
    entries = F.sort_array(F.collect_list(F.struct("place", entry)))["entry"]
    return matches.groupBy("keyword", "table_name").agg(
        F.count("*").alias("n_matches"),
        F.array_join(entries, ", ").alias("matching_columns"),
    )


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")


def preview_table(table_name: str, df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Preview up to ``n`` arbitrary rows as short strings, with one output row per cell.

    The scan stops as soon as enough rows have been read.
    """
    cells = [preview_cell(_quoted_column(field), field.dataType) for field in df.schema]
    preview_rows = [
        (table_name, row_no, column_name, cell)
        for row_no, row in enumerate(df.select(cells).take(n), start=1)
        for column_name, cell in zip(df.columns, row, strict=True)
    ]
    schema = "table_name string, row_no int, column_name string, cell string"
    return create_small_df(df.sparkSession, preview_rows, schema)


def _typed_value(position: int, field: StructField) -> Column:
    """Wrap a column's value in a struct, using whichever of three typed slots is lossless."""
    value, data_type = _quoted_column(field), field.dataType
    slot_types = {"whole": "bigint", "real": "double", "text": "string"}
    if isinstance(data_type, IntegralType):
        target_slot = "whole"
    elif isinstance(data_type, DateType):
        target_slot, value = "whole", F.unix_date(value)
    elif isinstance(data_type, TimestampType):
        target_slot, value = "whole", F.unix_micros(value)
    elif isinstance(data_type, FloatType | DoubleType):
        target_slot, value = "real", finite(value)
    else:
        target_slot = "text"
    slot_cols = (
        F.lit(value if slot == target_slot else None).cast(slot_type).alias(slot)
        for slot, slot_type in slot_types.items()
    )
    return F.struct(F.lit(position).alias("place"), *slot_cols)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's missing count, exact distinct count, and min/max or maximum length.

    The table is unpivoted in a single scan, and equal values are partially aggregated before the
    shuffle, so a dominant value does not cause skew.
    """
    fields = list(enumerate(df.schema))
    is_missing = (
        F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    )
    numeric_value = F.coalesce("real", "whole")
    stats = (
        df.select(
            F.inline(
                F.array(*(_typed_value(position, field) for position, field in fields))
            )
        )
        .groupBy("place", "whole", "real", "text")
        .agg(F.count("*").alias("n"))
        .groupBy("place")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_if(is_missing, F.col("n")).alias("n_missing"),
            F.count_if(~is_missing).alias("n_distinct"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    numeric_types = IntegralType | FloatType | DoubleType
    column_metadata = create_small_df(
        df.sparkSession,
        (
            (
                position,
                f.name,
                isinstance(f.dataType, numeric_types),
                isinstance(f.dataType, StringType),
            )
            for position, f in fields
        ),
        "place int, column_name string, is_number boolean, is_text boolean",
    )
    return column_metadata.join(stats, "place", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *(
            coalesce_zero(name).alias(name)
            for name in ("n_rows", "n_missing", "n_distinct")
        ),
        *(
            F.when(F.col("is_number"), F.col(n)).alias(n)
            for n in ("min_number", "max_number")
        ),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )

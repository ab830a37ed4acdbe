"""Advertising profitability and site traffic analytics on Apache Spark."""

from siteyield.errors import InvalidSelection, SchemaMismatch
from siteyield.session import build_session
from siteyield.settings import AlertRule, Period
from siteyield.sources.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
)

__all__ = [
    "AlertRule",
    "CatalogWarehouse",
    "DatabaseWarehouse",
    "InvalidSelection",
    "ParquetWarehouse",
    "Period",
    "SchemaMismatch",
    "build_session",
]

"""Read-only access to warehouse tables in Parquet files, a Spark catalog or a JDBC database."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from siteyield.operators.filters import filter_by_local_period
from siteyield.session import create_small_df
from siteyield.settings import DEFAULT_TIMEZONE, Period
from siteyield.sources.feeds import to_cost_snapshots, to_revenue_snapshots
from siteyield.sources.schemas import (
    COSTS,
    FEEDS,
    REQUESTS,
    REVENUE,
    SCHEMAS,
    SITE_LISTS,
    SOURCE_COLUMN_NAMES,
    VISITOR_RESPONSES,
    conform_to_schema,
)
from siteyield.storage import StoragePath

PARQUET_SUFFIX = ".parquet"
SUCCESS_MARKER = "_SUCCESS"
FETCH_DAY = "fetch_day"

# Upper bound on the difference between any two time zones.
_TIMEZONE_MARGIN = timedelta(days=2)

# Each table's date filter column and, where that is a timestamp, its optional date partition column.
DATE_COLUMNS = {
    REVENUE: "report_date",
    REQUESTS: "report_date",
    COSTS: "snapshot_ts",
    VISITOR_RESPONSES: "start_date",
    SITE_LISTS: "fetched_at",
}
_PARTITION_COLUMNS = {COSTS: "report_date", SITE_LISTS: FETCH_DAY}

# Options that make a database session read-only, keyed by JDBC subprotocol.
READ_ONLY_OPTIONS = {
    "clickhouse": {"readonly": "1"},
    "mariadb": {"sessionInitStatement": "SET SESSION TRANSACTION READ ONLY"},
    "mysql": {"sessionInitStatement": "SET SESSION TRANSACTION READ ONLY"},
    "postgresql": {"readOnly": "true", "readOnlyMode": "always"},
}

_IDENTIFIER = r"""(?:[^\W\d]\w*|"[\w -]+"|`[\w -]+`)"""
_TABLE_NAME_PATTERN = re.compile(rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})*")

# Distinct primes prevent correlated columns and evenly spaced IDs from skewing the JDBC partitions.
_SLICE_PRIMES = (1_009, 1_013, 1_019, 1_021)


class Warehouse(ABC):
    """Base class for a collection of source tables.

    ``stored_names`` maps the library's logical table names to their physical names in this
    warehouse, where the two differ.
    """

    def __init__(
        self, spark: SparkSession, stored_names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._stored_names = dict(stored_names or {})

    @abstractmethod
    def table_names(self) -> list[str]:
        """List the names of the existing tables."""

    @abstractmethod
    def scan_table(self, name: str) -> DataFrame:
        """Read any table with its raw schema."""

    def count_rows(self, name: str) -> int:
        """Return the exact row count of any table."""
        return self.scan_table(name).count()

    def stored_name(self, table: str) -> str:
        """Resolve a logical table name to its physical name in this warehouse."""
        return self._stored_names.get(table, table)

    def read(
        self, table: str, period: Period | None = None, zone: str = DEFAULT_TIMEZONE
    ) -> DataFrame:
        """Read a table and conform it to its declared schema.

        If given, ``period`` filters feeds by report date, visitor responses by the query's start
        date, and site lists by fetch date.
        """
        raw_df = self._scan_declared(table)
        schema = SCHEMAS[table]
        if period is None:
            return conform_to_schema(raw_df, schema)
        if table not in DATE_COLUMNS:
            raise ValueError(f"{table} has no report days")
        date_col = DATE_COLUMNS[table]
        if table not in _PARTITION_COLUMNS:
            return _filter_by_period(
                conform_to_schema(
                    _apply_pushdown_filter(raw_df, date_col, period), schema
                ),
                date_col,
                period,
            )
        if _PARTITION_COLUMNS[table] in raw_df.columns:
            # Pad the range for partition pruning, as the partition date may use another time zone.
            padded_period = Period(
                period.start - _TIMEZONE_MARGIN, period.end + _TIMEZONE_MARGIN
            )
            raw_df = _filter_by_period(raw_df, _PARTITION_COLUMNS[table], padded_period)
        conformed_df = conform_to_schema(
            _apply_pushdown_filter(raw_df, date_col, period, zone), schema
        )
        return filter_by_local_period(conformed_df, date_col, period, zone)

    def feeds(
        self, period: Period | None = None, zone: str = DEFAULT_TIMEZONE
    ) -> dict[str, DataFrame]:
        """Read the three advertising feeds, keyed by table name."""
        return {table: self.read(table, period, zone) for table in FEEDS}

    def costs(
        self, period: Period | None = None, zone: str = DEFAULT_TIMEZONE
    ) -> DataFrame:
        """Read the cost feed as snapshot rows."""
        return to_cost_snapshots(self.read(COSTS, period, zone), zone)

    def revenue(self, period: Period | None = None) -> DataFrame:
        """Read the revenue feed as snapshot rows."""
        return to_revenue_snapshots(self.read(REVENUE, period))

    def _scan_declared(self, table: str) -> DataFrame:
        return self.scan_table(self.stored_name(table))


def _filter_by_period(df: DataFrame, day: str, period: Period) -> DataFrame:
    return df.filter(
        F.col(day).between(period.start.isoformat(), period.end.isoformat())
    )


def _apply_pushdown_filter(
    raw_df: DataFrame, column: str, period: Period, zone: str | None = None
) -> DataFrame:
    """Filter a column before it is cast, using bounds of its source type.

    A predicate on the cast column would not be pushed down to the scan. The column is treated as
    a timestamp if ``zone`` is given, and as a date otherwise.
    """
    source_col = column if column in raw_df.columns else SOURCE_COLUMN_NAMES.get(column)
    dtype = dict(raw_df.dtypes).get(source_col)
    if dtype != "timestamp_ntz" and (zone or dtype != "timestamp"):
        return raw_df
    date_bounds = F.lit(period.start.isoformat()), F.date_add(F.lit(period.end), 1)
    start, end = (bound.cast(dtype) for bound in date_bounds)
    if zone:
        start, end = (
            F.convert_timezone(F.lit(zone), F.lit("UTC"), ts) for ts in (start, end)
        )
    return raw_df.filter((F.col(source_col) >= start) & (F.col(source_col) < end))


class ParquetWarehouse(Warehouse):
    """A warehouse backed by a directory with one ``<table>.parquet`` file or subdirectory per table.

    If the directory is shared with other projects, use ``only`` to restrict which tables are listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_names: Mapping[str, str] | None = None,
        only: Collection[str] | None = None,
    ):
        super().__init__(spark, stored_names)
        self._folder = StoragePath(spark, path)
        self._only = only

    def table_names(self) -> list[str]:
        entries = [
            name for name in self._folder.names() if name.endswith(PARQUET_SUFFIX)
        ]
        names = [name.removesuffix(PARQUET_SUFFIX) for name in entries]
        return [name for name in names if self._only is None or name in self._only]

    def scan_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder}/{name}{PARQUET_SUFFIX}")

    def _scan_declared(self, table: str) -> DataFrame:
        try:
            return super()._scan_declared(table)
        except AnalysisException as error:
            # A directory with no data files is an empty table only if it has a success marker.
            marker = (
                self._folder
                / f"{self.stored_name(table)}{PARQUET_SUFFIX}/{SUCCESS_MARKER}"
            )
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not marker.exists():
                raise
            return create_small_df(self.spark, [], SCHEMAS[table].toDDL())


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a database in the Spark session's catalog."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        stored_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, stored_names)
        self._database = database

    def table_names(self) -> list[str]:
        # Unlike listTables, SHOW TABLES doesn't load each table, so a corrupt one can't fail the listing.
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self._database}
        )
        return sorted(
            row.tableName for row in tables_df.filter("NOT isTemporary").collect()
        )

    def scan_table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self._database}.`{name}`")


class DatabaseWarehouse(Warehouse):
    """A warehouse backed by a live JDBC database. Only SELECT queries are issued.

    ``options`` (e.g. ``user``, ``password``) are passed through Spark's JDBC reader to the database.
    Sessions are read-only for the databases in ``READ_ONLY_OPTIONS``; for others, enable read-only
    mode with a driver option or ``sessionInitStatement``. ``list_tables_query`` lists the tables.

    Tables are read in parallel over ``num_connections`` connections, partitioned by a modulo hash
    of their integer columns. This avoids skew from large sites or rows loaded at the same time.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        stored_names: Mapping[str, str] | None = None,
        num_connections: int = 8,
        list_tables_query: str = (
            "SELECT table_name FROM information_schema.tables WHERE table_schema = database()"
        ),
    ):
        super().__init__(spark, stored_names)
        if not url:
            raise ValueError("the database URL is not set")
        read_only_options = READ_ONLY_OPTIONS.get(
            url.removeprefix("jdbc:").partition(":")[0], {}
        )
        self._url = url
        self._options = {"fetchsize": "10000", **read_only_options, **(options or {})}
        self._connections = num_connections
        self._table_listing = list_tables_query

    def table_names(self) -> list[str]:
        return sorted(
            row[0] for row in self._reader().load(query=self._table_listing).collect()
        )

    def scan_table(self, name: str) -> DataFrame:
        unpartitioned_df = self._reader().load(dbtable=_validate_table_name(name))
        integer_cols = [
            field.name
            for field in unpartitioned_df.schema
            if _is_integer_type(field.dataType)
        ]
        if not integer_cols:
            return unpartitioned_df
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({dialect.quoteIdentifier(column)}, 0), {prime}))"
            for column, prime in zip(integer_cols, _SLICE_PRIMES, strict=False)
        )
        predicates = [
            f"MOD({hash_expr}, {self._connections}) = {n}"
            for n in range(self._connections)
        ]
        return self.spark.read.jdbc(
            self._url, name, predicates=predicates, properties=self._options
        )

    def count_rows(self, name: str) -> int:
        query = f"SELECT COUNT(*) AS n FROM {_validate_table_name(name)}"
        return int(self._reader().load(query=query).first()[0])

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options)
            .option("url", self._url)
        )


def _validate_table_name(table_name: str) -> str:
    """Return ``table_name`` if it is a valid identifier, to guard against SQL injection."""
    if not _TABLE_NAME_PATTERN.fullmatch(table_name):
        raise ValueError(f"{table_name!r} is not the name of a table")
    return table_name


def _is_integer_type(data_type: DataType) -> bool:
    unsigned_long = DecimalType(20, 0)
    return isinstance(data_type, IntegralType) or data_type == unsigned_long

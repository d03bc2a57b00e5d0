"""A common interface for reading and loading tables, with Spark catalog and JDBC implementations."""

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from salesmart.runtime import new_scratch_path
from salesmart.schemas import ColumnTypes, to_ddl, quoted
from salesmart.sources import folders

# Multiple threads load tables into the same database concurrently.
_create_database_lock = threading.Lock()


class TableSource(Protocol):
    """Interface for reading warehouse tables by name."""

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""


class Database(TableSource, Protocol):
    """A writable table source. Failed writes raise an exception."""

    def create(self, table: str, schema: ColumnTypes) -> None:
        """Create the table if it does not exist. The database enforces the length of ``varchar(n)`` columns."""

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table, matching columns by name."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Truncate and reload the table, preserving its definition."""


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def append_rows(database: Database, table: str, rows: DataFrame) -> None:
    """Append rows to a table, creating it from the DataFrame's schema if needed."""
    database.create(table, dict(rows.dtypes))
    database.append(table, rows)


def replace_rows(database: Database, table: str, rows: DataFrame) -> None:
    """Overwrite a table's rows, creating it from the DataFrame's schema if needed."""
    database.create(table, dict(rows.dtypes))
    database.replace(table, rows)


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in Spark's catalog whose tables are Parquet folders under ``location``."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "CatalogDatabase":
        """Return a new database in the shared scratch folder."""
        location = new_scratch_path(spark, label)
        return cls(spark, location.rpartition("/")[2], location)

    def create(self, table: str, schema: ColumnTypes) -> None:
        # Qualify the path because the catalog resolves relative locations against its warehouse directory.
        location = folders.qualify_path(self.spark, self.location)
        table_path = f"{location}/{table}"
        folders.create_folder(self.spark, table_path)
        with _create_database_lock:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {_sql_string_literal(location)}"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({to_ddl(schema)}) "
            f"USING parquet LOCATION {_sql_string_literal(table_path)}"
        )

    def append(self, table: str, rows: DataFrame) -> None:
        self._insert(table, rows, overwrite=False)

    def replace(self, table: str, rows: DataFrame) -> None:
        self._insert(table, rows, overwrite=True)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        columns = self.read(table).columns
        if sorted(columns) != sorted(rows.columns):
            raise ValueError(
                f"Table {table} has the columns {columns}, but the rows have {rows.columns}."
            )
        rows.selectExpr(*map(quoted, columns)).write.insertInto(
            self._qualified(table), overwrite=overwrite
        )
        if rows.sparkSession is not self.spark:
            # Streaming micro-batches use a separate session, which leaves this session's cached file listing stale.
            self.spark.catalog.refreshTable(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database such as MySQL. ``properties`` holds ``user``, ``password`` and other JDBC options.

    At most ``connections`` tasks read or write a table at a time. Each task commits its own transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def create(self, table: str, schema: ColumnTypes) -> None:
        varchar_types = {
            name: dtype for name, dtype in schema.items() if dtype.startswith("varchar")
        }
        empty_df = create_empty_df(
            self.spark, {**schema, **dict.fromkeys(varchar_types, "string")}
        )
        self._write(
            table,
            empty_df,
            "ignore",
            **(
                {"createTableColumnTypes": to_ddl(varchar_types)}
                if varchar_types
                else {}
            ),
        )

    def append(self, table: str, rows: DataFrame) -> None:
        self._write(table, rows, "append")

    def replace(self, table: str, rows: DataFrame) -> None:
        self._write(table, rows, "overwrite", truncate="true")

    def read(self, table: str) -> DataFrame:
        """Read in parallel, partitioned on the first integer or date column, or on one connection if there is none."""
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        unpartitioned_df = reader.load()
        column = next(
            (
                name
                for name, dtype in unpartitioned_df.dtypes
                if dtype in ("bigint", "int", "date")
            ),
            None,
        )
        if column is None:
            return unpartitioned_df
        lower_bound, upper_bound = self._extremes(table, column)
        if lower_bound is None:
            return unpartitioned_df
        return reader.options(
            partitionColumn=column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
        ).load()

    def _extremes(self, table: str, column: str) -> Row:
        """Push the min/max query down to the database; Spark would otherwise fetch the whole column."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        quoted_column = dialect.quoteIdentifier(column)
        query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}) extremes"
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(query))
            .load()
            .first()
        )

    def _write(self, table: str, rows: DataFrame, mode: str, **options: str) -> None:
        rows.write.format("jdbc").options(**self._options(table), **options).mode(
            mode
        ).save()

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
            **self.properties,
        }


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

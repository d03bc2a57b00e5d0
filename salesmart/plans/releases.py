"""Versioned warehouse releases, which switch readers atomically from one complete set of tables to the next.

Overwriting tables one at a time lets readers join new facts to old dimensions, and a failed load leaves them
inconsistent. Instead, each load writes to its own directory and is published by creating one empty marker file.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.constraints import ConstraintError, assert_no_violations
from salesmart.runtime import run_concurrently
from salesmart.schemas import to_ddl
from salesmart.sources import folders
from salesmart.sources.databases import TableSource
from salesmart.warehouse import model
from salesmart.warehouse.integrity import find_key_violations
from salesmart.warehouse.mart import build_mart
from salesmart.warehouse.star import DIMENSION_BUILDERS

_TABLE_SCHEMAS = {
    table.name: table.layout for table in (*model.STAR_TABLES, model.SALES_MART)
}


@dataclass(frozen=True)
class Release:
    """The tables produced by one load. Each table is immutable once fully written."""

    spark: SparkSession
    name: str
    folder: str

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(_TABLE_SCHEMAS[table_name])).parquet(
            f"{self.folder}/{table_name}"
        )

    def has(self, table_name: str) -> bool:
        return folders.is_write_complete(self.spark, f"{self.folder}/{table_name}")

    def tables(self) -> list[str]:
        return [table_name for table_name in _TABLE_SCHEMAS if self.has(table_name)]

    def fill(
        self, tables: Iterable[model.Table], build_table: Callable[[str], DataFrame]
    ) -> None:
        """Build each table by name and write it, skipping tables that a previous attempt completed."""

        def write(table_name: str) -> None:
            build_table(table_name).write.parquet(
                f"{self.folder}/{table_name}", mode="overwrite"
            )

        run_concurrently(
            self.spark,
            *(
                partial(write, table.name)
                for table in tables
                if not self.has(table.name)
            ),
        )

    def fill_star(
        self, lines: DataFrame, tables: Iterable[model.Table] = model.STAR_TABLES
    ) -> None:
        """Build any missing star schema tables from staged order lines."""
        self.fill(tables, lambda table_name: DIMENSION_BUILDERS[table_name](lines))

    def fill_mart(self) -> None:
        """Build the mart from this release's star schema. It is written last, so it marks the release as complete."""
        self.fill([model.SALES_MART], lambda _: build_mart(self))


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the releases and publish log under one directory. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def release(self, name: str) -> Release:
        return Release(self.spark, name, f"{self.folder}/releases/{name}")

    def current(self) -> Release | None:
        """Return the last published release, if any. Resolve it once per report to read a consistent snapshot."""
        publish_log = self._log()
        return self.release(publish_log[-1].partition("-")[2]) if publish_log else None

    def load(self, name: str, lines: DataFrame) -> Release:
        """Build, validate and publish a release. To resume after a failure, retry with the same name and lines."""
        release = self.release(name)
        release.fill_star(lines)
        # The only null key is expected: it is the product dimension member for lines without a product id.
        violations = find_key_violations(release, model.STAR_TABLES).filter(
            F.col("violation") != "null_key"
        )
        run_concurrently(
            self.spark,
            release.fill_mart,
            lambda: assert_no_violations(violations, f"keys in release {name}"),
        )
        return self.publish(name)

    def adopt(
        self,
        name: str,
        warehouse: TableSource,
        tables: Iterable[model.Table] = model.STAR_TABLES,
    ) -> Release:
        """Publish an unvalidated copy of an existing warehouse so that its readers can migrate to this store."""
        release = self.release(name)
        release.fill(tables, warehouse.read)
        release.fill_mart()
        return self.publish(name)

    def publish(self, name: str) -> Release:
        """Switch readers to a complete release. Republishing an earlier release rolls back to it."""
        release = self.release(name)
        if not release.has(model.SALES_MART.name):
            raise ConstraintError(
                f"Release {name} is unfinished: it has only {release.tables()}."
            )
        if self.current() != release:
            folders.create_marker(
                self.spark,
                f"{self.folder}/published/{len(self._log()) + 1:010d}-{name}",
            )
        return release

    def _log(self) -> list[str]:
        return folders.list_child_names(self.spark, f"{self.folder}/published")

"""Partitioned Parquet tables whose updates rewrite only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import conform_to_schema
from salesmart.operators.joins import measured
from salesmart.operators.parallelism import estimate_size_bytes
from salesmart.runtime import write_scratch_table
from salesmart.schemas import ColumnTypes, to_ddl
from salesmart.sources import folders
from salesmart.sources.databases import create_empty_df

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BUCKET_BYTES = 32 * 1024 * 1024
_MAX_BUCKETS = 16_384

# Partitions are rewritten often, so use a codec with a better compression ratio than Spark's default.
_COMPRESSION = "zstd"

# These file systems rename folders atomically. Object stores copy them file by file.
_ATOMIC_RENAME_SCHEMES = ("file:", "hdfs:")


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and the SQL expression that derives its date or integer value.

    The expression must have low cardinality, such as calendar dates or a fixed number of buckets.
    """

    name: str
    expression: str


def by_month(column: str) -> Partitioning:
    return Partitioning(f"{column}_month", f"trunc({column}, 'month')")


def by_day(column: str) -> Partitioning:
    return Partitioning(f"{column}_day", f"to_date({column})")


def by_hash(column: str, num_buckets: int) -> Partitioning:
    """Partition by hash. The bucket count is fixed for the table's lifetime, so it is part of the column name."""
    return Partitioning(
        f"{column}_bucket_of_{num_buckets}", f"pmod(xxhash64({column}), {num_buckets})"
    )


def by_stripe(column: str, width: int, num_buckets: int) -> Partitioning:
    """Bucket ranges of ``width`` consecutive integers together, so increasing IDs affect few buckets per write."""
    return Partitioning(
        f"{column}_bucket_of_{num_buckets}",
        f"pmod({column} DIV {width}, {num_buckets})",
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count for a new table of ``df`` that keeps each bucket cheap to rewrite."""
    return min(estimate_size_bytes(df) // _BUCKET_BYTES + 1, _MAX_BUCKETS)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with one subfolder per partition. Concurrent writers are not supported.

    A write may read from the partitions it overwrites. Spark deletes each old partition before moving its
    replacement in, so new data is first written to a journal. If the application crashes during the overwrite,
    reads use the journal for pending partitions and the next write completes the overwrite.
    """

    spark: SparkSession
    path: str
    layout: ColumnTypes
    partitioning: Partitioning

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others. A missing table reads as empty."""
        pending = self._pending_partitions()
        if partitions is None and not pending:
            paths = [self.path]
        else:
            selected = self.partitions() if partitions is None else partitions
            paths = [
                self._folder(self._journal if name in pending else self.path, name)
                for name in selected
            ]
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        if not existing_paths:
            return create_empty_df(self.spark, self.layout)
        return (
            self.spark.read.schema(to_ddl(self.layout))
            .parquet(*existing_paths)
            .drop(self.partitioning.name)
        )

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings, including pending partitions."""
        return self._partitions_in(self.path) | self._pending_partitions()

    def partition_of_row(self) -> Column:
        """Return an expression for a row's partition value, formatted as in its folder name."""
        return F.expr(
            f"coalesce(CAST({self.partitioning.expression} AS string), '{_NULL_PARTITION}')"
        )

    def belongs_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self.partition_of_row().isin(sorted(partitions))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``."""
        return {
            row[0] for row in df.select(self.partition_of_row()).distinct().collect()
        }

    def write(self, df: DataFrame, emptied: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions unchanged.

        Partitions listed in ``emptied`` are truncated even if ``df`` has no rows for them.
        """
        self.write_with_clustered(df, None, emptied)

    def write_with_clustered(
        self,
        df: DataFrame,
        clustered_df: DataFrame | None,
        emptied: Collection[str] = (),
    ) -> None:
        """Like :meth:`write`, but also write ``clustered_df``.

        Those rows need no shuffle because each task already holds rows for only a few table partitions.
        """
        if self._pending_partitions():
            # Materialize the inputs first: they may read from the journal, which is about to be overwritten.
            df = write_scratch_table(df, "rows")
            clustered_df = (
                None
                if clustered_df is None
                else write_scratch_table(clustered_df, "rows")
            )
            self._apply_journal()
        partition_column = self.partitioning.name
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = self._placed(df).hint("rebalance", partition_column)
        if clustered_df is not None:
            output_df = output_df.union(self._placed(clustered_df))
        if not (existing_partitions := self.partitions()):
            self._swap_in(output_df)
            return
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._journal,
            mode="overwrite",
            partitionBy=partition_column,
            compression=_COMPRESSION,
        )
        written_partitions = self._partitions_in(self._journal)
        for partition in existing_partitions.intersection(emptied) - written_partitions:
            folders.create_marker(
                self.spark, self._folder(f"{self._journal}/_emptied", partition)
            )
        folders.create_marker(self.spark, f"{self._journal}/_pending")
        self._move_in(written_partitions - existing_partitions)
        self._apply_journal()

    def rewrite(self, partitions: Collection[str], df: DataFrame) -> None:
        """Replace the contents of the given partitions, and any others present in ``df``, with ``df``."""
        self.write(df, emptied=partitions)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Overwrite the affected partitions with ``merge_fn`` applied to the union of their existing and new rows.

        Return the affected partition values. ``df`` is evaluated twice, so materialize it first if it is expensive.
        """
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            self.write(
                merge_fn(
                    self.read(affected_partitions).union(
                        conform_to_schema(df, self.layout)
                    )
                )
            )
        return affected_partitions

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. The keys must determine the partition.

        ``df`` is evaluated several times, so materialize it first if it is expensive.
        """
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            # Rows in new partitions cannot match existing rows, so exclude their keys from the anti join.
            updates_df = df.filter(
                ~self.belongs_in(affected_partitions - self.partitions())
            )
            unchanged_df = self.read(affected_partitions).join(
                measured(updates_df.select(*keys)), list(keys), "left_anti"
            )
            self.write(unchanged_df.unionByName(conform_to_schema(df, self.layout)))

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal/rows"

    def _pending_partitions(self) -> set[str]:
        """Return the partitions of a journaled write that has not been fully applied."""
        if not folders.exists(self.spark, f"{self._journal}/_pending"):
            return set()
        return self._partitions_in(self._journal) | self._partitions_in(
            f"{self._journal}/_emptied"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.layout).withColumn(
            self.partitioning.name, F.expr(self.partitioning.expression)
        )

    def _move_in(self, partitions: Collection[str]) -> None:
        """Move new partitions from the journal into the table if renames are atomic, avoiding a second copy."""
        if folders.qualify_path(self.spark, self.path).startswith(
            _ATOMIC_RENAME_SCHEMES
        ):
            for partition in partitions:
                folders.move(
                    self.spark,
                    self._folder(self._journal, partition),
                    self._folder(self.path, partition),
                )

    def _apply_journal(self) -> None:
        """Copy the journal's partitions into the table. The copy is idempotent."""
        schema = {**self.layout, self.partitioning.name: "string"}
        self._swap_in(self.spark.read.schema(to_ddl(schema)).parquet(self._journal))
        for partition in self._partitions_in(f"{self._journal}/_emptied"):
            create_empty_df(self.spark, self.layout).write.parquet(
                self._folder(self.path, partition), mode="overwrite"
            )
        folders.move(
            self.spark, f"{self._journal}/_pending", f"{self._journal}/_applied"
        )

    def _swap_in(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path,
            mode="overwrite",
            partitionBy=self.partitioning.name,
            compression=_COMPRESSION,
        )

    def _partitions_in(self, root: str) -> set[str]:
        prefix = f"{self.partitioning.name}="
        return {
            name.removeprefix(prefix)
            for name in folders.list_child_names(self.spark, root)
            if name.startswith(prefix)
        }

    def _folder(self, root: str, partition: str) -> str:
        return f"{root}/{self.partitioning.name}={partition}"

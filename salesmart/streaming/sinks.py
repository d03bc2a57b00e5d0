"""Idempotent sinks that apply each micro-batch once, even when Spark retries the last one after a failure.

Retries are detected by batch id, so a sink must belong to a single stream and checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.operators.columns import conform_to_schema
from salesmart.runtime import cached
from salesmart.schemas import ColumnTypes, to_ddl
from salesmart.sources import folders
from salesmart.sources.databases import create_empty_df
from salesmart.sources.partitioned import PartitionedTable


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Like ``foreachBatch``, but cache each batch so it is read and decoded only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            handler(cached_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def merge_idempotently(
    table: PartitionedTable,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into a table exactly once, even if ``merge_fn`` is not idempotent (such as a sum).

    Rows in a rewritten partition are tagged with the batch id, so a retried batch skips that partition.
    """
    versioned_table = replace(table, layout={**table.layout, "batch_id": "bigint"})
    affected_partitions = table.partitions_of(batch_df)
    if not affected_partitions:
        return
    stored = versioned_table.read(affected_partitions)
    merged = merge_fn(
        stored.drop("batch_id").union(conform_to_schema(batch_df, table.layout))
    )
    if committed_partitions := table.partitions_of(
        stored.filter(F.col("batch_id") == batch_id)
    ):
        merged = merged.filter(~table.partition_of_row().isin(committed_partitions))
    versioned_table.write(merged.withColumn("batch_id", F.lit(batch_id)))


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch id. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    layout: ColumnTypes

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        conform_to_schema(batch_df, self.layout).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches by default. Return an empty DataFrame if the path doesn't exist."""
        path = self.path if batch_id is None else self._folder(batch_id)
        if not folders.exists(self.spark, path):
            return create_empty_df(self.spark, self.layout)
        return (
            self.spark.read.schema(to_ddl(self.layout)).parquet(path).drop("batch_id")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

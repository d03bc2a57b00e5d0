"""Deduplicate messages by source line, no matter how late retries and replays arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.numbers import parse_integer
from salesmart.ingest.messages import decode_messages
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import get_earliest_per_key
from salesmart.runtime import run_concurrently
from salesmart.schemas import MESSAGE_SCHEMA, MESSAGE_HEADER_SCHEMA
from salesmart.sources.partitioned import PartitionedTable, by_stripe
from salesmart.streaming.sinks import BatchLog, for_each_batch, merge_idempotently


@dataclass(frozen=True)
class DeduplicationSink:
    """Stores the earliest sent message and the number of copies for each row id.

    ``dropDuplicates`` would keep whichever copy arrives first and hold every id in the state store, so the table
    holds the state instead. Row ids mostly increase, so bucketing by id range means a batch touches few buckets.
    """

    spark: SparkSession
    path: str
    stripe_width: int = 250_000
    buckets: int = 65_536

    @property
    def table(self) -> PartitionedTable:
        schema = (
            {"row_id": "bigint"}
            | MESSAGE_HEADER_SCHEMA
            | {"order_id": "string", "copy_count": "bigint"}
        )
        partitioning = by_stripe("row_id", self.stripe_width, self.buckets)
        return PartitionedTable(self.spark, f"{self.path}/lines", schema, partitioning)

    @property
    def unidentified(self) -> BatchLog:
        """Dead-letter table of raw messages without a valid row id."""
        return BatchLog(self.spark, f"{self.path}/unidentified", MESSAGE_SCHEMA)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        decoded = decode_messages(messages, ["row_id", "order_id"]).withColumn(
            "row_id", parse_integer("row_id")
        )
        pruned = decoded.withColumn(
            "payload", F.when(F.isnull("row_id"), F.col("payload"))
        )
        return for_each_batch(pruned, self.add_batch)

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        valid_messages = drop_null_keys(messages, "row_id").withColumn(
            "copy_count", F.lit(1)
        )
        run_concurrently(
            self.spark,
            lambda: merge_idempotently(
                self.table, valid_messages, batch_id, _deduplicate_messages
            ),
            lambda: self.unidentified.append(
                messages.filter(F.isnull("row_id")), batch_id
            ),
        )


def _deduplicate_messages(rows: DataFrame) -> DataFrame:
    sort_columns = ["sent_at", "topic_partition", "msg_offset", "order_id"]
    return get_earliest_per_key(
        rows, ["row_id"], sort_columns, F.sum("copy_count").alias("copy_count")
    )

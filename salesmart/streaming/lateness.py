"""Detect late-arriving messages within each topic partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.dates import minute_interval
from salesmart.operators.joins import HotKeys, lookup_join
from salesmart.runtime import run_concurrently
from salesmart.schemas import MESSAGE_HEADER_SCHEMA
from salesmart.sources.topics import partition_series
from salesmart.streaming.sinks import BatchLog, for_each_batch


@dataclass(frozen=True)
class LateMessagesSink:
    """Flags messages sent more than ``tolerance_minutes`` before their partition's event-time high-water mark.

    That mark, ``partition_clock``, is the maximum ``sent_at`` at any lower offset. Unlike a Spark watermark, it
    advances per message rather than per batch, so the result doesn't depend on batch boundaries.
    """

    spark: SparkSession
    path: str
    tolerance_minutes: int = 10

    @property
    def table(self) -> BatchLog:
        schema = MESSAGE_HEADER_SCHEMA | {
            "partition_clock": "timestamp_ntz",
            "late_seconds": "bigint",
        }
        return BatchLog(self.spark, f"{self.path}/late", schema)

    @property
    def clocks(self) -> BatchLog:
        """The high-water mark of every topic partition at the end of each batch."""
        return BatchLog(
            self.spark,
            f"{self.path}/clocks",
            {"topic_partition": "bigint", "clock": "timestamp_ntz"},
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return for_each_batch(messages.select(*MESSAGE_HEADER_SCHEMA), self.add_batch)

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        prior_max = self.clocks.read(batch_id - 1)
        event_times = prior_max.union(messages.select("topic_partition", "sent_at"))
        updated_max = event_times.groupBy("topic_partition").agg(
            F.max("clock").alias("clock")
        )
        run_concurrently(
            self.spark,
            lambda: self.table.append(self._late(messages, prior_max), batch_id),
            lambda: self.clocks.append(updated_max, batch_id),
        )

    def _late(self, messages: DataFrame, prior_max: DataFrame) -> DataFrame:
        delay = F.col("partition_clock") - F.col("sent_at")
        with_batch_max = partition_series().with_max_before(
            messages, "batch_clock", F.col("sent_at")
        )
        return (
            lookup_join(
                with_batch_max,
                prior_max,
                ["topic_partition"],
                hot_keys=HotKeys.of(messages, "topic_partition"),
            )
            .withColumn("partition_clock", F.greatest("clock", "batch_clock"))
            .filter(delay > minute_interval(self.tolerance_minutes))
            .withColumn("late_seconds", delay.cast("bigint"))
        )

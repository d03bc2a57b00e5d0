"""Sessionize streamed order lines. A session groups an order's messages until an inactivity gap."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions import ColumnOrName
from salesmart.functions.dates import minute_of_day, minute_interval
from salesmart.functions.text import is_blank
from salesmart.ingest.cleaning import clean_order_lines
from salesmart.ingest.messages import decode_messages
from salesmart.operators.columns import conform_to_schema
from salesmart.operators.groups import sum_by
from salesmart.schemas import to_ddl
from salesmart.sources import folders
from salesmart.sources.partitioned import PartitionedTable, by_day
from salesmart.streaming.sinks import for_each_batch

SESSION_SCHEMA = {
    "order_id": "string",
    "first_sent_at": "timestamp_ntz",
    "last_sent_at": "timestamp_ntz",
    "message_count": "bigint",
    "sales": "double",
}
_SESSION_CHANGE_SCHEMA = SESSION_SCHEMA | {"is_current": "boolean"}


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge an order's sessions that overlap or are at most ``gap_minutes`` apart."""
    # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them limits the
    # window to a few rows per order and day, regardless of the order's message count.
    time_bucket = [
        F.to_date("first_sent_at"),
        F.floor(minute_of_day("first_sent_at") / gap_minutes),
    ]
    order_window = Window.partitionBy("order_id").orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        _aggregate_sessions(sessions, time_bucket)
        .withColumn(
            "follows_silence",
            F.col("first_sent_at") - previous_end > minute_interval(gap_minutes),
        )
        .withColumn("burst_no", F.count_if("follows_silence").over(order_window))
    )
    return _aggregate_sessions(numbered, ["burst_no"])


@dataclass(frozen=True)
class OrderSessionSink:
    """Maintains order sessions, partitioned by end date. A late message may extend or merge stored sessions.

    Spark's session windows can't reopen a session once it is emitted, so the table itself holds the state.
    """

    spark: SparkSession
    path: str
    quiet_minutes: int = 30

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/orders", SESSION_SCHEMA, by_day("last_sent_at")
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        lines = clean_order_lines(
            decode_messages(messages, ["order_id", "sales"]).filter(
                ~is_blank("order_id")
            )
        )
        sent_at = F.col("sent_at")
        sessions = lines.withColumns(
            {
                "first_sent_at": sent_at,
                "last_sent_at": sent_at,
                "message_count": F.lit(1),
            }
        )
        return for_each_batch(
            conform_to_schema(sessions, SESSION_SCHEMA), self.add_batch
        )

    def add_batch(self, incoming: DataFrame, batch_id: int) -> None:
        """Write the batch's changes to a write-ahead log, then apply them.

        A session can move between date partitions, so the changes can't be recomputed from a partially
        updated table. A retried batch applies the logged changes instead.
        """
        wal_path = f"{self.path}/last_changes"
        marker_path = f"{wal_path}/_batch_{batch_id}"
        if not folders.exists(self.spark, marker_path):
            self._changes(incoming).write.parquet(wal_path, mode="overwrite")
            folders.create_marker(self.spark, marker_path)

        changes = self.spark.read.schema(to_ddl(_SESSION_CHANGE_SCHEMA)).parquet(
            wal_path
        )
        days = self.table.partitions_of(changes)
        unchanged = self.table.read(days).join(
            changes, ["order_id", "last_sent_at"], "left_anti"
        )
        self.table.rewrite(
            days, unchanged.unionByName(changes.filter("is_current").drop("is_current"))
        )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return the stored sessions the batch may affect and their replacements, distinguished by ``is_current``."""
        first_day = incoming.select(
            F.to_date(F.min("first_sent_at") - minute_interval(self.quiet_minutes))
        ).first()[0]
        recent_days = [
            day
            for day in self.table.partitions()
            if first_day and day >= first_day.isoformat()
        ]
        candidates = self.table.read(recent_days).join(
            incoming.select("order_id").distinct(), "order_id", "left_semi"
        )
        merged = merge_sessions(candidates.unionByName(incoming), self.quiet_minutes)
        return candidates.withColumn("is_current", F.lit(False)).union(
            merged.withColumn("is_current", F.lit(True))
        )


def _aggregate_sessions(sessions: DataFrame, keys: list[ColumnOrName]) -> DataFrame:
    time_bounds = F.min("first_sent_at").alias("first_sent_at"), F.max(
        "last_sent_at"
    ).alias("last_sent_at")
    return sum_by(
        sessions, ["order_id", *keys], ["message_count", "sales"], *time_bounds
    ).select(*SESSION_SCHEMA)

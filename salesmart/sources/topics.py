"""Message topics backed by Kafka or, without a broker, a shared folder. Both return ``MESSAGE_SCHEMA`` rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import conform_to_schema
from salesmart.operators.joins import lookup_join
from salesmart.operators.series import Series
from salesmart.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    ColumnTypes,
    to_ddl,
)
from salesmart.sources import folders

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def partition_series() -> Series:
    """Define a series per topic partition, ordered by offset and scanned in chunks of 8,192 offsets."""
    return Series("topic_partition", "msg_offset", F.shiftright("msg_offset", 13))


class Topic(Protocol):
    """A partitioned log of messages."""

    def publish(self, payloads: DataFrame, delivery_id: str) -> None:
        """Publish each binary ``payload`` as a keyless message. ``delivery_id`` identifies the batch."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, e.g. ``kafka.*`` security settings, ``maxOffsetsPerTrigger`` to limit
    batch size, or ``minPartitions``. Delivery is at-least-once, so retrying a publish can duplicate messages.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame, delivery_id: str) -> None:
        writer = payloads.select(F.col("payload").alias("value")).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def reader_options(self) -> dict[str, str]:
        # Without minPartitions, a hot topic partition would be read by a single task.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``, with ``sent_at`` in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    messages = records.withColumns(
        {
            "topic_partition": F.col("partition"),
            "msg_offset": F.col("offset"),
            "sent_at": F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch,
            "payload": F.col("value"),
        }
    )
    return conform_to_schema(messages, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class DeliveryFolder:
    """A folder that receives rows in named batches (deliveries). Each becomes visible to readers atomically."""

    spark: SparkSession
    path: str
    layout: ColumnTypes

    def deliver(self, df: DataFrame, delivery_id: str) -> None:
        """Stage and commit the rows, unless a delivery with this ID already exists."""
        if not folders.exists(self.spark, f"{self.path}/{delivery_id}"):
            conform_to_schema(df, self.layout).write.parquet(
                self.incoming(delivery_id), mode="overwrite"
            )
            self.accept(self.incoming(delivery_id), delivery_id)

    def incoming(self, name: str) -> str:
        """Return a staging path. Spark's readers skip folders whose name starts with an underscore."""
        return f"{self.path}/_incoming/{name}"

    def accept(self, staging_path: str, delivery_id: str) -> None:
        """Commit a folder staged under :meth:`incoming`, making it visible to readers."""
        folders.move(self.spark, staging_path, f"{self.path}/{delivery_id}")

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def _load(self, reader) -> DataFrame:
        folders.create_folder(self.spark, self.path)
        return (
            reader.schema(to_ddl(self.layout))
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )


@dataclass(frozen=True)
class FolderTopic(DeliveryFolder):
    """A topic backed by Parquet files. Publishing is idempotent per delivery ID."""

    layout: ColumnTypes = field(default_factory=lambda: MESSAGE_SCHEMA, init=False)

    def publish(self, payloads: DataFrame, delivery_id: str) -> None:
        """Write each Spark partition to the topic partition with the same ID, continuing from its end offset."""
        messages = payloads.withColumns(
            {
                "topic_partition": F.spark_partition_id().cast("bigint"),
                "msg_offset": F.monotonically_increasing_id().bitwiseAND(
                    _ROW_NUMBER_MASK
                ),
                "sent_at": F.localtimestamp(),
            }
        )
        if existing_ids := {
            name
            for name in folders.list_child_names(self.spark, self.path)
            if name[0] not in "_."
        }:
            joined_df = lookup_join(
                messages, self._end_offsets(existing_ids), ["topic_partition"]
            )
            messages = joined_df.withColumn(
                "msg_offset", F.zeroifnull("next_offset") + F.col("msg_offset")
            )
        self.deliver(messages, delivery_id)

    def _end_offsets(self, delivery_ids: set[str]) -> DataFrame:
        """Return each partition's ``next_offset``. Offset snapshots are saved so each delivery is scanned only once."""
        snapshots_dir = f"{self.path}/_offsets/after"
        markers_dir = f"{self.path}/_offsets/counted"
        reader = self.spark.read.schema(to_ddl(MESSAGE_POSITION_SCHEMA))
        snapshot_path = f"{snapshots_dir}/{len(delivery_ids):012d}"
        unprocessed_ids = delivery_ids.difference(
            folders.list_child_names(self.spark, markers_dir)
        )
        if not folders.is_write_complete(self.spark, snapshot_path):
            snapshots_desc = (
                f"{snapshots_dir}/{name}"
                for name in reversed(
                    folders.list_child_names(self.spark, snapshots_dir)
                )
            )
            latest_snapshot = islice(
                (
                    path
                    for path in snapshots_desc
                    if folders.is_write_complete(self.spark, path)
                ),
                1,
            )
            offsets = reader.parquet(
                *latest_snapshot, *(f"{self.path}/{name}" for name in unprocessed_ids)
            )
            max_offsets = offsets.groupBy("topic_partition").agg(
                F.max("msg_offset").alias("msg_offset")
            )
            max_offsets.write.parquet(snapshot_path, mode="overwrite")
        for name in unprocessed_ids:
            folders.create_marker(self.spark, f"{markers_dir}/{name}")
        return reader.parquet(snapshot_path).selectExpr(
            "topic_partition", "msg_offset + 1 AS next_offset"
        )

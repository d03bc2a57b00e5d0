"""Sales aggregates maintained incrementally from the order stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.dates import hour_start
from salesmart.ingest.cleaning import STANDARD_RULES, CleaningRules
from salesmart.ingest.messages import clean_messages
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.groups import sum_by
from salesmart.sources.partitioned import PartitionedTable, by_day, by_month
from salesmart.streaming.sinks import for_each_batch, merge_idempotently

_HOUR_KEY_SCHEMA = {"hour_start": "timestamp_ntz", "market": "string"}
_MART_KEY_SCHEMA = {
    "order_date": "date",
    "customer_id": "string",
    "product_id": "string",
}
_MART_MEASURE_SCHEMA = {
    "line_count": "bigint",
    "quantity": "bigint",
    "sales": "double",
    "profit": "double",
}


@dataclass(frozen=True)
class HourlyMarketSalesSink:
    """Aggregates line count and sales by market and ``sent_at`` hour.

    State grows with the time range rather than message volume, so it is kept in Spark's state store. Each batch
    upserts the updated hourly totals, which is idempotent. On a large cluster, read the messages with the
    session from :func:`salesmart.streaming.running.session_for_small_state`.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> PartitionedTable:
        schema = _HOUR_KEY_SCHEMA | {"line_count": "bigint", "sales": "double"}
        return PartitionedTable(self.spark, self.path, schema, by_month("hour_start"))

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        lines = clean_messages(messages, ["market", "sales"]).filter("is_object")
        with_hour = lines.withColumn("hour_start", hour_start("sent_at"))
        totals = sum_by(
            with_hour, _HOUR_KEY_SCHEMA, ["sales"], F.count("*").alias("line_count")
        )
        writer = for_each_batch(
            totals,
            lambda updates, _: self.table.upsert(updates, list(_HOUR_KEY_SCHEMA)),
        )
        return writer.outputMode("update")


@dataclass(frozen=True)
class SalesMartSink:
    """Aggregates line count, quantity, sales and profit by order date, customer and product.

    There are almost as many rows as messages, so the stored table is the only state: each batch is merged
    into the affected order date partitions.
    """

    spark: SparkSession
    path: str
    rules: CleaningRules = STANDARD_RULES

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.path,
            _MART_KEY_SCHEMA | _MART_MEASURE_SCHEMA,
            by_day("order_date"),
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        columns = [*_MART_KEY_SCHEMA, "quantity", "sales", "profit"]
        lines = clean_messages(messages, columns, self.rules).select(*columns)
        return for_each_batch(lines, self.add_batch)

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        deltas = drop_null_keys(lines, "order_date").withColumn("line_count", F.lit(1))
        merge_idempotently(
            self.table,
            deltas,
            batch_id,
            lambda df: sum_by(df, _MART_KEY_SCHEMA, _MART_MEASURE_SCHEMA),
        )

"""Streaming sinks that enrich order lines with dimension lookups and upsert the product dimension."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.text import all_known
from salesmart.ingest.messages import clean_messages
from salesmart.operators.columns import conform_to_schema
from salesmart.operators.groups import get_latest_per_key
from salesmart.operators.joins import star_join
from salesmart.runtime import working_tables
from salesmart.schemas import MESSAGE_POSITION_SCHEMA
from salesmart.sources.databases import TableSource
from salesmart.sources.partitioned import PartitionedTable, by_hash
from salesmart.streaming.sinks import BatchLog, for_each_batch
from salesmart.warehouse.model import DIM_CUSTOMER, DIM_PRODUCT

ENRICHED_LINE_SCHEMA = MESSAGE_POSITION_SCHEMA | {
    "customer_id": "string",
    "product_id": "string",
    "customer_found": "boolean",
    "product_found": "boolean",
    "segment": "string",
    "category": "string",
    "sub_category": "string",
}

# Columns that order a product's versions by recency, most significant first.
_MESSAGE_RECENCY_SCHEMA = {
    "last_order_date": "date",
    "sent_at": "timestamp_ntz",
} | MESSAGE_POSITION_SCHEMA
_PRODUCT_RECENCY_SCHEMA = {"from_stream": "boolean"} | _MESSAGE_RECENCY_SCHEMA


@dataclass(frozen=True)
class EnrichedLinesSink:
    """Enriches every message with customer and product attributes, rereading the dimensions for each batch."""

    spark: SparkSession
    path: str
    warehouse: TableSource

    @property
    def table(self) -> BatchLog:
        return BatchLog(self.spark, self.path, ENRICHED_LINE_SCHEMA)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        keys = ["customer_id", "product_id"]
        return for_each_batch(
            clean_messages(messages, keys).select(*MESSAGE_POSITION_SCHEMA, *keys),
            self.add_batch,
        )

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        customers = self.warehouse.read(DIM_CUSTOMER.name)
        products = self.warehouse.read(DIM_PRODUCT.name)
        lookups = {
            "customer_id": customers.selectExpr(
                "customer_id", "segment", "true AS customer_found"
            ),
            "product_id": products.selectExpr(
                "product_id", "category", "sub_category", "true AS product_found"
            ),
        }
        self.table.append(
            star_join(lines, lookups).fillna(
                False, ["customer_found", "product_found"]
            ),
            batch_id,
        )


@dataclass(frozen=True)
class ProductDimensionSink:
    """Upserts each product with the attributes from its message with the latest order date.

    Each row tracks its source message, so backdated orders and retried batches don't change it.
    Only buckets with changed rows are rewritten.
    """

    spark: SparkSession
    path: str
    buckets: int

    @property
    def table(self) -> PartitionedTable:
        schema = DIM_PRODUCT.layout | _PRODUCT_RECENCY_SCHEMA
        return PartitionedTable(
            self.spark, self.path, schema, by_hash(DIM_PRODUCT.key, self.buckets)
        )

    def seed(self, products: DataFrame) -> None:
        """Seed the table from an existing dimension. Any streamed message takes precedence over a seeded row."""
        null_recency_columns = {name: F.lit(None) for name in _MESSAGE_RECENCY_SCHEMA}
        self.table.write(
            products.withColumns({"from_stream": F.lit(False), **null_recency_columns})
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        lines = clean_messages(messages, [*DIM_PRODUCT.columns, "order_date"]).filter(
            all_known(DIM_PRODUCT.key)
        )
        versions = lines.withColumns(
            {"from_stream": F.lit(True), "last_order_date": F.col("order_date")}
        )
        return for_each_batch(
            conform_to_schema(versions, self.table.layout),
            lambda df, _: self.add_batch(df),
        )

    def add_batch(self, versions: DataFrame) -> None:
        key = DIM_PRODUCT.key
        order_by = [*_PRODUCT_RECENCY_SCHEMA, *DIM_PRODUCT.attributes]
        stored = self.table.read(self.table.partitions_of(versions)).select(
            key, F.struct(*order_by).alias("stored")
        )
        latest = get_latest_per_key(versions, [key], order_by).join(stored, key, "left")
        with working_tables(self.spark, "changed_products") as materialise:
            changed = latest.filter(
                F.isnull("stored") | (F.struct(*order_by) > F.col("stored"))
            ).drop("stored")
            self.table.upsert(materialise(changed), [key])

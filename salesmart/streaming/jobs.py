"""Streaming jobs over a data directory. Each replays a stored table; stateful jobs restart between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.ingest.landing import read_landing
from salesmart.runtime import new_scratch_path
from salesmart.schemas import BAR_SCHEMA, MESSAGE_POSITION_SCHEMA
from salesmart.sources.partitioned import estimate_bucket_count
from salesmart.sources.topics import DeliveryFolder, FolderTopic
from salesmart.streaming.bars import HourlyBarsSink
from salesmart.streaming.bursts import OrderSessionSink
from salesmart.streaming.dedupe import DeduplicationSink
from salesmart.streaming.dimensions import EnrichedLinesSink, ProductDimensionSink
from salesmart.streaming.landing import land_messages
from salesmart.streaming.lateness import LateMessagesSink
from salesmart.streaming.replay import (
    assign_bar_batches,
    deliver_replay_batches,
    assign_message_batches,
    replay,
)
from salesmart.streaming.running import run_available, session_for_small_state
from salesmart.streaming.totals import HourlyMarketSalesSink, SalesMartSink
from salesmart.warehouse.model import DIM_PRODUCT

NUM_REPLAY_BATCHES = 3


def stream_clean_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned JSON line per order message to the landing zone and return the landed lines."""
    base_path = new_scratch_path(spark, "landed")
    topic = FolderTopic(spark, f"{base_path}/topic")
    landing_path = f"{base_path}/landing"
    topic.deliver(read_table(spark, data_dir, "order_messages"), "archive")
    run_available(
        land_messages(topic.stream(), landing_path), f"{base_path}/checkpoint"
    )
    return read_landing(spark, landing_path)


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in two runs, restart once more with no new data, and tag each message with its run number."""
    base_path = new_scratch_path(spark, "resumed")
    topic = FolderTopic(spark, f"{base_path}/topic")
    landing_path = f"{base_path}/landing"
    batches = deliver_replay_batches(
        assign_message_batches(read_table(spark, data_dir, "order_messages"), 2), topic
    )
    lineage_schema = MESSAGE_POSITION_SCHEMA | {"run_no": "int"}
    for run_no in (1, 2, 3):
        next(batches, None)
        messages = topic.stream().withColumn("run_no", F.lit(run_no))
        run_available(
            land_messages(messages, landing_path, keep=list(lineage_schema)),
            f"{base_path}/checkpoint",
        )
    return read_landing(spark, landing_path, lineage_schema | {"order_id": "string"})


def stream_dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, keeping each source line's earliest message and counting its copies."""
    sink = DeduplicationSink(spark, new_scratch_path(spark, "first_messages"))
    _replay_orders(spark, data_dir, sink.writer)
    return sink.table.read()


def stream_hourly_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate line counts and sales by market and hour from the order stream."""
    sink = HourlyMarketSalesSink(spark, new_scratch_path(spark, "hourly_sales"))
    _replay_orders(spark, data_dir, sink.writer, session_for_small_state(spark))
    return sink.table.read()


def stream_maintain_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the order stream by order date, customer and product."""
    sink = SalesMartSink(spark, new_scratch_path(spark, "streamed_mart"))
    _replay_orders(spark, data_dir, sink.writer)
    return sink.table.read()


def stream_flag_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order messages more than ten minutes behind the maximum event time seen in their topic partition."""
    sink = LateMessagesSink(spark, new_scratch_path(spark, "late_messages"))
    _replay_orders(spark, data_dir, sink.writer)
    return sink.table.read()


def stream_enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed lines from the customer and product dimensions, keeping unmatched lines."""
    sink = EnrichedLinesSink(
        spark,
        new_scratch_path(spark, "enriched_lines"),
        StoredWarehouse(spark, data_dir),
    )
    _replay_orders(spark, data_dir, sink.writer)
    return sink.table.read()


def stream_upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order stream into a copy of the product dimension. Backdated orders don't overwrite newer ones."""
    products = read_table(spark, data_dir, "dw_products")
    sink = ProductDimensionSink(
        spark, new_scratch_path(spark, "products"), estimate_bucket_count(products)
    )
    sink.seed(products)
    _replay_orders(spark, data_dir, sink.writer)
    return sink.table.read().select(
        *DIM_PRODUCT.columns, "last_order_date", "from_stream"
    )


def stream_assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed lines by order, using a 30-minute inactivity gap."""
    sink = OrderSessionSink(spark, new_scratch_path(spark, "assembled_orders"))
    _replay_orders(spark, data_dir, sink.writer)
    return sink.table.read()


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly bars from a stream of five-minute bars and their revisions."""
    sink = HourlyBarsSink(spark, new_scratch_path(spark, "hourly_bars"))
    batches = assign_bar_batches(
        read_table(spark, data_dir, "staged_bars"), NUM_REPLAY_BATCHES
    )
    feed = DeliveryFolder(spark, new_scratch_path(spark, "bar_feed"), BAR_SCHEMA)
    replay(batches, feed, sink.writer, new_scratch_path(spark, "progress"))
    return sink.table.read()


def _replay_orders(
    spark: SparkSession,
    data_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    stream_session: SparkSession | None = None,
) -> None:
    batches = assign_message_batches(
        read_table(spark, data_dir, "order_messages"), NUM_REPLAY_BATCHES
    )
    topic = FolderTopic(stream_session or spark, new_scratch_path(spark, "order_topic"))
    replay(batches, topic, build_writer, new_scratch_path(spark, "progress"))

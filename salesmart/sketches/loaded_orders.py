"""Bloom filter checks that separate definitely new orders from possibly loaded ones without a fact table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import all_known
from salesmart.operators.key_filter import build_bloom_filter, with_might_contain


def build_loaded_orders_filter(facts: DataFrame) -> DataFrame:
    """Build a Bloom filter of the fact table's order IDs, using three bytes per order."""
    return build_bloom_filter(facts.filter(all_known("order_id")), "order_id")


def flag_maybe_loaded_orders(lines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each staged order with a ``maybe_loaded`` flag. If false, the order can be appended without a lookup."""
    orders = (
        lines.filter(all_known("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"))
    )
    return with_might_contain(orders, "maybe_loaded", "order_id", bloom_filter)

"""Approximate query jobs that read from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.data_folder import read_table
from salesmart.runtime import write_scratch_table
from salesmart.sketches import estimates, loaded_orders


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per market and month, then estimate distinct customers at each rollup level."""
    sketches = estimates.build_monthly_customer_sketches(
        read_table(spark, data_dir, "staged_lines")
    )
    return estimates.estimate_distinct_customers(
        write_scratch_table(sketches, "customer_sketches")
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line sales per category and segment."""
    return estimates.estimate_sales_quantiles(
        read_table(spark, data_dir, "staged_lines")
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products, orders and countries that account for at least one percent of staged lines."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "staged_lines"))


def approx_screen_loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of loaded orders, then check staged orders against it."""
    bloom_filter = loaded_orders.build_loaded_orders_filter(
        read_table(spark, data_dir, "dw_facts")
    )
    stored_filter = write_scratch_table(bloom_filter, "loaded_orders")
    return loaded_orders.flag_maybe_loaded_orders(
        read_table(spark, data_dir, "staged_lines"), stored_filter
    )

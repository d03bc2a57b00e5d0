"""Reporting jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.reports import customers, products, sales, shipping
from salesmart.warehouse.mart import aggregate_facts


def mart_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart by every combination of year, category and segment, for use in a dashboard."""
    return sales.build_sales_cube(
        aggregate_facts(
            read_table(spark, data_dir, "dw_facts"), StoredWarehouse(spark, data_dir)
        )
    )


def geography_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by market, country, state and city, with each location's share of its parent's sales."""
    return sales.build_geography_rollup(read_table(spark, data_dir, "staged_lines"))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per market and category month over month and year over year."""
    return sales.compute_monthly_growth(read_table(spark, data_dir, "staged_lines"))


def discount_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report losses by sub-category and discount band, which the mart masks by using absolute profit."""
    return sales.compute_discount_losses(read_table(spark, data_dir, "order_export"))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products per market and year."""
    return products.get_top_products(read_table(spark, data_dir, "staged_lines"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative share of sales."""
    return products.assign_abc_classes(read_table(spark, data_dir, "staged_lines"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in three or more orders, with their lift."""
    return products.compute_pair_affinity(read_table(spark, data_dir, "staged_lines"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products ordered together."""
    return products.frequent_sets(read_table(spark, data_dir, "staged_lines"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spending."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "staged_lines"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by month for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        read_table(spark, data_dir, "staged_lines")
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct customers and sales over the trailing 30 days, per market and order date."""
    return customers.compute_rolling_activity(
        read_table(spark, data_dir, "staged_lines")
    )


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from order to shipment per market, ship mode and priority."""
    return shipping.compute_lead_times(read_table(spark, data_dir, "staged_lines"))

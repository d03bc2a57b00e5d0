"""Entity resolution jobs that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.data_folder import read_table
from salesmart.identity import matching
from salesmart.runtime import write_scratch_table


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids in the same city whose names are within edit distance 1."""
    return matching.find_similar_customers(read_table(spark, data_dir, "staged_lines"))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from product ids to master ids, linking relisted and renamed products."""
    clusters_df = matching.cluster_product_ids(
        read_table(spark, data_dir, "staged_lines")
    )
    return write_scratch_table(clusters_df, "product_masters")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from customer ids to master ids, linking customers across location and name changes."""
    clusters_df = matching.cluster_customer_ids(
        read_table(spark, data_dir, "staged_lines")
    )
    return write_scratch_table(clusters_df, "customer_masters")

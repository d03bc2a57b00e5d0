"""Match ids by normalised name: products globally, customers within the same city and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import total
from salesmart.functions.text import all_known, normalise_name
from salesmart.operators.components import group_linked_members
from salesmart.operators.groups import sum_by
from salesmart.operators.joins import lookup_join
from salesmart.operators.near_names import find_similar_name_pairs
from salesmart.runtime import materialise

TOWN_COLUMNS = ("city", "country")


def find_similar_customers(lines_df: DataFrame) -> DataFrame:
    """Find pairs of customer ids in the same city whose names are within edit distance 1."""
    pairs_df = find_similar_name_pairs(
        _get_normalised_names(lines_df, "customer_id", "customer_name", *TOWN_COLUMNS),
        "customer_id",
        "name",
        TOWN_COLUMNS,
    )
    return pairs_df.toDF("customer_a", "customer_b", "edit_distance")


def cluster_product_ids(lines_df: DataFrame) -> DataFrame:
    """Map each product id to the lowest id in its connected component, linking ids that share a name."""
    products_df = (
        lines_df.filter(all_known("product_id")).select("product_id").distinct()
    )
    return _assign_clusters(
        products_df,
        _get_normalised_names(lines_df, "product_id", "product_name"),
        "product_id",
    )


def cluster_customer_ids(lines_df: DataFrame) -> DataFrame:
    """Map each customer id to the lowest id and total sales of its connected component, linking on name and city."""
    customers_df = (
        lines_df.filter(all_known("customer_id"))
        .groupBy("customer_id")
        .agg(total("sales").alias("cluster_sales"))
    )
    return _assign_clusters(
        customers_df,
        _get_normalised_names(lines_df, "customer_id", "customer_name", *TOWN_COLUMNS),
        "customer_id",
    )


def _get_normalised_names(
    lines_df: DataFrame, id_col: str, name_col: str, *location_cols: str
) -> DataFrame:
    """Return each id's normalised ``name`` per location. Deduplicating first normalises each spelling only once."""
    distinct_names_df = (
        lines_df.filter(all_known(id_col, name_col, *location_cols))
        .select(id_col, name_col, *location_cols)
        .distinct()
    )
    return distinct_names_df.filter(F.trim(name_col) != "").select(
        id_col, *location_cols, normalise_name(name_col).alias("name")
    )


def _assign_clusters(
    entities_df: DataFrame, names_df: DataFrame, id_col: str
) -> DataFrame:
    """Add ``master_id`` and ``cluster_size``, and replace each non-id column with its sum over the cluster."""
    sum_cols = [
        "cluster_size",
        *(col_name for col_name in entities_df.columns if col_name != id_col),
    ]
    cluster_exprs = {"master_id": F.coalesce("root", id_col), "cluster_size": F.lit(1)}
    labelled_df = materialise(
        entities_df.join(
            group_linked_members(names_df, id_col), id_col, "left"
        ).withColumns(cluster_exprs)
    )
    cluster_totals_df = sum_by(labelled_df, ["master_id"], sum_cols)
    return lookup_join(
        labelled_df.select(id_col, "master_id"), cluster_totals_df, ["master_id"]
    ).select(id_col, "master_id", *sum_cols)

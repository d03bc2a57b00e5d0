"""Warehouse jobs that read from a data folder. Jobs that modify existing tables operate on copies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.ingest.export import read_export, write_export
from salesmart.operators import constraints
from salesmart.operators.columns import union_all
from salesmart.operators.joins import lookup_join, measured
from salesmart.runtime import run_concurrently, new_scratch_path, write_scratch_table
from salesmart.schemas import ADDRESS_COLUMNS, LINE_COLUMNS
from salesmart.sources.databases import CatalogDatabase, replace_rows
from salesmart.sources.partitioned import estimate_bucket_count
from salesmart.warehouse import history, mart, model, normalised, rekeying, star, upkeep
from salesmart.warehouse.incremental import IncrementalWarehouse, with_existing_ids

_DENORMALISED_FACT_COLUMNS = (
    *model.DIM_ORDER.columns,
    "order_date",
    *model.DIM_CUSTOMER.columns,
    *model.DIM_PRODUCT.columns,
    *ADDRESS_COLUMNS,
    *model.FACT_MEASURES,
)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension from the order dates and ship dates in staging."""
    return _load_dimension(spark, data_dir, model.DIM_DATE)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension, with the name and segment of each customer's latest line."""
    return _load_dimension(spark, data_dir, model.DIM_CUSTOMER)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension, with the name and categories of each product's latest line."""
    return _load_dimension(spark, data_dir, model.DIM_PRODUCT)


def build_dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order dimension, with the priority and ship mode of each order's latest line."""
    return _load_dimension(spark, data_dir, model.DIM_ORDER)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension from the distinct addresses in staging, and check that ids are unique."""
    locations = _load_dimension(spark, data_dir, model.DIM_LOCATION)
    constraints.assert_no_violations(
        constraints.find_primary_key_violations(locations, "location_id"),
        "location ids",
    )
    return locations


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sales fact table, with five dimension keys and five measures per staged order line."""
    lines = read_table(spark, data_dir, "staged_lines")
    return star.load_table(
        lines, model.FACT_SALES, CatalogDatabase.scratch(spark, "warehouse")
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five dimensions and the fact table from staging, and return the denormalised facts."""
    warehouse = CatalogDatabase.scratch(spark, "warehouse")
    star.fill_star(read_table(spark, data_dir, "staged_lines"), warehouse)
    facts, _ = run_concurrently(
        spark,
        partial(star.described_facts, warehouse),
        partial(star.check_star, warehouse),
    )
    return facts.select("fact_id", *_DENORMALISED_FACT_COLUMNS)


def load_warehouse_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the existing star schema, refresh the mart, and return the denormalised facts."""
    source = StoredWarehouse(spark, data_dir)
    num_buckets = estimate_bucket_count(source.read(model.DIM_ORDER.name))
    warehouse = IncrementalWarehouse(
        spark, new_scratch_path(spark, "warehouse"), num_buckets
    )
    warehouse.adopt(source)
    warehouse.load(read_table(spark, data_dir, "staged_lines"))
    mart.refresh_mart(warehouse, CatalogDatabase.scratch(spark, "mart"))

    fact_table = model.FACT_SALES.name
    location_table = model.DIM_LOCATION.name
    location_ids = source.read(location_table).selectExpr(
        "location_id", "location_id AS stored_location_id"
    )
    enriched_tables = {
        fact_table: with_existing_ids(
            warehouse.read(fact_table), "fact_id", source.read(fact_table)
        ),
        location_table: measured(
            warehouse.read(location_table).join(location_ids, "location_id", "left")
        ),
    }
    denormalised_facts = star.described_facts(warehouse, enriched_tables)
    return denormalised_facts.select(
        "fact_id", "stored_fact_id", "stored_location_id", *_DENORMALISED_FACT_COLUMNS
    )


def rekey_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the warehouse to consecutive ids and valid keys, and return both migrated and rejected facts."""
    target = CatalogDatabase.scratch(spark, "warehouse")
    rekeying.rekey_warehouse(StoredWarehouse(spark, data_dir), target)
    id_map = target.read(rekeying.get_id_map_table_name(model.FACT_SALES)).toDF(
        "stored_fact_id", "fact_id"
    )
    migrated = target.read(model.FACT_SALES.name).join(id_map, "fact_id")
    rejected = target.read(rekeying.REJECTED_FACTS).withColumnRenamed(
        "fact_id", "stored_fact_id"
    )
    facts = union_all([migrated, rejected.drop(*model.NATURAL_KEYS)])
    return facts.select("stored_fact_id", "rejected_for", *model.FACT_SALES.columns)


def refresh_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart from the stored warehouse, then refresh it in place, and return it."""
    warehouse = StoredWarehouse(spark, data_dir)
    target = CatalogDatabase.scratch(spark, "mart")
    mart.refresh_mart(warehouse, target)
    return mart.refresh_mart(warehouse, target)


def refresh_mart_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the lower half of the fact id range, then incrementally merge the remaining facts."""
    warehouse = StoredWarehouse(spark, data_dir)
    min_id, max_id = (
        warehouse.read(model.FACT_SALES.name)
        .agg(F.min("fact_id"), F.max("fact_id"))
        .first()
    )
    midpoint_id = 0 if min_id is None else (min_id + max_id) // 2
    incremental_mart = mart.IncrementalMart(spark, new_scratch_path(spark, "mart"))
    incremental_mart.refresh(warehouse, up_to_fact_id=midpoint_id)
    incremental_mart.refresh(warehouse)

    merge_action = (
        F.when(F.col("last_fact_id") <= midpoint_id, "kept")
        .when(F.col("first_fact_id") > midpoint_id, "inserted")
        .otherwise("updated")
    )
    return incremental_mart.table.read().select(
        *model.SALES_MART.attributes, merge_action.alias("merge_action")
    )


def load_normalised_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order export into the five normalised tables, and return the union of their rows."""
    export_dir = new_scratch_path(spark, "export")
    database = CatalogDatabase.scratch(spark, "normalised")
    write_export(read_table(spark, data_dir, "order_export"), export_dir)
    normalised.load_normalised(read_export(spark, export_dir), database)
    tables = (
        database.read(table.name).withColumn("table_name", F.lit(table.name))
        for table in model.NORMALISED
    )
    return union_all(tables).select("table_name", *LINE_COLUMNS)


def upsert_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged customers into the customer dimension, and return each member with its ``merge_action``."""
    existing = read_table(spark, data_dir, "dw_customers")
    table = upkeep.dimension_table(
        spark,
        new_scratch_path(spark, "customers"),
        model.DIM_CUSTOMER,
        estimate_bucket_count(existing),
    )
    table.write(existing)
    merge_actions = upkeep.upsert_members(
        table, model.DIM_CUSTOMER, read_table(spark, data_dir, "staged_lines")
    )
    return (
        table.read()
        .join(merge_actions, "customer_id", "left")
        .fillna({"merge_action": "kept"})
    )


def extend_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly staged dates to the date dimension; ``stored_date_id`` is null on the added rows."""
    dates = read_table(spark, data_dir, "dw_dates")
    warehouse = CatalogDatabase.scratch(spark, "warehouse")
    replace_rows(warehouse, model.DIM_DATE.name, dates)
    upkeep.extend_dates(warehouse, read_table(spark, data_dir, "staged_lines"))
    existing_ids = dates.selectExpr("date_id", "date_id AS stored_date_id")
    extended_dates = warehouse.read(model.DIM_DATE.name).join(
        existing_ids, "date_id", "left"
    )
    return extended_dates.select(
        "date_id", "stored_date_id", "full_date", "order_type", "year", "month", "day"
    )


def infer_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return inferred dimension members for the fact table's orphan customer and product keys."""
    source = StoredWarehouse(spark, data_dir)
    warehouse = CatalogDatabase.scratch(spark, "warehouse")
    facts = source.read(model.FACT_SALES.name)
    lines = read_table(spark, data_dir, "staged_lines")

    def backfill(dimension: model.Table) -> DataFrame:
        replace_rows(warehouse, dimension.name, source.read(dimension.name))
        name_column, group_column, *_ = dimension.attributes
        return upkeep.add_missing_members(warehouse, dimension, facts, lines).select(
            F.lit(dimension.name.removeprefix("dim_")).alias("dimension_name"),
            F.col(dimension.key).alias("member_id"),
            F.col(name_column).alias("member_name"),
            F.col(group_column).alias("member_group"),
            "is_placeholder",
            "fact_count",
        )

    return union_all(
        run_concurrently(
            spark,
            partial(backfill, model.DIM_CUSTOMER),
            partial(backfill, model.DIM_PRODUCT),
        )
    )


def merge_restated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged lines into the fact table by order id, and return each resulting row with its ``origin``."""
    warehouse = IncrementalWarehouse(
        spark, new_scratch_path(spark, "restated"), buckets=1
    )
    warehouse.adopt(
        StoredWarehouse(spark, data_dir), [model.DIM_DATE, model.FACT_SALES]
    )
    origins = warehouse.restate_orders(read_table(spark, data_dir, "staged_lines"))
    return lookup_join(
        warehouse.stored(model.FACT_SALES).read(), origins, ["order_id"]
    ).selectExpr(
        "coalesce(origin, 'kept') AS origin",
        "IF(origin IS NULL, fact_id, NULL) AS stored_fact_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        *model.FACT_MEASURES,
    )


def product_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 product dimension, with a validity period for each product version."""
    versions = history.build_scd2_versions(
        read_table(spark, data_dir, "staged_lines"), model.DIM_PRODUCT
    )
    return write_scratch_table(versions, "product_versions")


def customers_as_of_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each staged line with the customer's name and segment as of its ship date."""
    lines = read_table(spark, data_dir, "staged_lines")
    columns = ("row_id", "order_id", "customer_id", "ship_date", "sales")
    return history.with_attributes_as_of(
        lines.select(*columns), "ship_date", lines, model.DIM_CUSTOMER
    ).selectExpr(
        *columns,
        "as_of.customer_name AS name_at_ship",
        "as_of.segment AS segment_at_ship",
        "as_of.order_date AS known_since",
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: model.Table
) -> DataFrame:
    lines = read_table(spark, data_dir, "staged_lines")
    return star.load_table(
        lines, dimension, CatalogDatabase.scratch(spark, "warehouse")
    )

"""Full load of the star schema from staged order lines."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.columns import drop_null_keys
from salesmart.operators.joins import star_join
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import run_concurrently
from salesmart.sources.databases import Database, TableSource
from salesmart.warehouse import dimensions, integrity, model


def sales_facts(lines: DataFrame) -> DataFrame:
    """Build one fact row for each line with a non-null order id.

    ``date_id`` is null when the order date is missing; ``location_id`` is always set. Fact ids are assigned by
    sorting on all other columns, so they are deterministic regardless of how staging is stored. The same sort
    also clusters the fact table by date.
    """
    order_date_id = dimensions.date_key(
        "order_date", F.lit(model.DATE_ROLES["order_date"])
    )
    keys = {
        "date_id": F.when(F.isnotnull("order_date"), order_date_id),
        "location_id": dimensions.location_key(),
    }
    facts = dimensions.with_typed_address(
        drop_null_keys(lines, "order_id")
    ).withColumns(keys)
    columns = model.FACT_SALES.attributes
    return rank_rows(facts.select(*columns), columns, "fact_id").select(
        "fact_id", *columns
    )


DIMENSION_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    model.DIM_DATE.name: dimensions.date_dimension,
    model.DIM_CUSTOMER.name: dimensions.customer_dimension,
    model.DIM_PRODUCT.name: dimensions.product_dimension,
    model.DIM_LOCATION.name: dimensions.location_dimension,
    model.DIM_ORDER.name: dimensions.order_dimension,
    model.FACT_SALES.name: sales_facts,
}


def load_table(lines: DataFrame, table: model.Table, warehouse: Database) -> DataFrame:
    """Rebuild one star schema table, creating it if it doesn't exist, and return the written table."""
    warehouse.create(table.name, table.layout)
    warehouse.replace(table.name, DIMENSION_BUILDERS[table.name](lines))
    return warehouse.read(table.name)


def fill_star(lines: DataFrame, warehouse: Database) -> None:
    """Rebuild all six tables. Use a columnar source for ``lines`` so that each load benefits from column pruning."""
    # Submit the fact table first because it takes the longest to load.
    run_concurrently(
        lines.sparkSession,
        *(
            partial(load_table, lines, table, warehouse)
            for table in reversed(model.STAR_TABLES)
        )
    )


def check_star(warehouse: Database) -> DataFrame:
    """Validate the key constraints of all six tables, then record and return the violations."""
    return integrity.record(
        integrity.find_key_violations(warehouse, model.STAR_TABLES), warehouse
    )


def load_star(lines: DataFrame, warehouse: Database) -> DataFrame:
    """Rebuild all six tables, validate their key constraints, and return the violations."""
    fill_star(lines, warehouse)
    return check_star(warehouse)


def described_facts(
    warehouse: TableSource, extended: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Denormalise the fact table by left joining its five dimensions. Unmatched keys get null attributes.

    ``extended`` overrides tables by name with DataFrames that have extra columns. Joining those columns
    afterwards would shuffle the wide, fully denormalised rows.
    """
    tables = {
        table.name: warehouse.read(table.name) for table in model.STAR_TABLES
    } | dict(extended or {})
    join_order = sorted(model.DIMENSIONS, key=lambda table: len(table.columns))
    dimensions_by_key = {table.key: tables[table.name] for table in join_order}
    facts = star_join(
        tables[model.FACT_SALES.name],
        dimensions_by_key,
        key_source=warehouse.read(model.FACT_SALES.name),
    )
    return facts.withColumnRenamed("full_date", "order_date")

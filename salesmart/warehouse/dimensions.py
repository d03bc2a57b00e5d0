"""Build the five dimension tables from staged lines.

Surrogate keys are derived from the natural key. They are deterministic across runs and clusters, so the
fact load computes them directly instead of joining to the dimensions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName
from salesmart.functions.dates import date_parts
from salesmart.functions.numbers import parse_integer
from salesmart.operators.columns import unpivot_distinct, drop_null_keys
from salesmart.operators.groups import get_latest_per_key
from salesmart.schemas import ADDRESS_COLUMNS
from salesmart.warehouse.model import (
    DATE_ROLES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER,
    DIM_PRODUCT,
    Table,
)

# Sort columns that determine the latest line for a customer, product or order.
RECENCY_COLUMNS = ("order_date", "row_id")

MAX_ID = 2**63 - 1


def date_key(date: ColumnOrName, role: Column) -> Column:
    """Build a key of yyyymmdd followed by one digit for the role. A null date yields only the role digit."""
    yyyymmdd = (
        F.year(date).cast("bigint") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )
    return F.zeroifnull(yyyymmdd) * 10 + F.array_position(
        F.lit(list(DATE_ROLES.values())), role
    )


def location_key() -> Column:
    """Return a positive 63-bit hash of the typed address. Loads check the dimension for collisions."""
    # xxhash64 skips nulls, so include null flags to distinguish the same value in different columns.
    return (
        F.pmod(
            F.xxhash64(*ADDRESS_COLUMNS, *map(F.isnull, ADDRESS_COLUMNS)), F.lit(MAX_ID)
        )
        + 1
    )


def with_typed_address(lines: DataFrame) -> DataFrame:
    """Parse the postal code as an integer, so that ``05408`` and ``5408.0`` compare equal."""
    return lines.withColumn("postal_code", parse_integer("postal_code", "int"))


def get_latest_members(lines: DataFrame, dimension: Table) -> DataFrame:
    """Return one row per key, including the null key, with the attributes of its latest line."""
    return get_latest_per_key(
        lines, [dimension.key], [*RECENCY_COLUMNS, *dimension.attributes]
    ).drop(*RECENCY_COLUMNS)


def deduplicate_members(members: DataFrame, dimension: Table) -> DataFrame:
    """Drop null keys and deduplicate a dimension by key, keeping the row whose attributes sort highest."""
    return get_latest_per_key(
        drop_null_keys(members, dimension.key), [dimension.key], dimension.attributes
    )


def date_dimension(lines: DataFrame) -> DataFrame:
    """Return one row per date and role in the input, including null dates. This is not a full calendar."""
    dates = unpivot_distinct(lines, DATE_ROLES, "order_type", "full_date")
    derived_columns = {
        "date_id": date_key("full_date", F.col("order_type")),
        **date_parts("full_date"),
    }
    return dates.withColumns(derived_columns).select(*DIM_DATE.columns)


def customer_dimension(lines: DataFrame) -> DataFrame:
    """Return one row per customer with the name and segment from their latest line."""
    return get_latest_members(drop_null_keys(lines, DIM_CUSTOMER.key), DIM_CUSTOMER)


def product_dimension(lines: DataFrame) -> DataFrame:
    """Return each product's latest attributes. Null product ids collapse into one row, which the key check reports."""
    return get_latest_members(lines, DIM_PRODUCT)


def order_dimension(lines: DataFrame) -> DataFrame:
    """Return one row per order with the priority and ship mode from its latest line."""
    return get_latest_members(drop_null_keys(lines, DIM_ORDER.key), DIM_ORDER)


def location_dimension(lines: DataFrame) -> DataFrame:
    """Return each distinct address with its surrogate key, including partially or entirely null addresses."""
    addresses = with_typed_address(lines.select(*ADDRESS_COLUMNS)).distinct()
    return addresses.select(location_key().alias("location_id"), *ADDRESS_COLUMNS)

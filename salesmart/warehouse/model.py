"""Definitions of the star schema, the mart and the normalised tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from salesmart.operators import constraints
from salesmart.schemas import ADDRESS_COLUMNS, ColumnTypes


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key; each parent's key is a foreign key of the same name."""

    name: str
    columns: ColumnTypes
    parents: tuple["Table", ...] = ()
    required: tuple[str, ...] = ()
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def layout(self) -> dict[str, str]:
        """The storage schema, with ``varchar`` columns widened to ``string``."""
        return {
            name: "string" if dtype.startswith("varchar") else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def depth(self) -> int:
        """The length of the longest foreign key dependency chain from this table."""
        return max((parent.depth + 1 for parent in self.parents), default=0)

    @property
    def domains(self) -> dict[str, list[constraints.ValueRule]]:
        """Domain constraints on non-null values: maximum lengths, decimal ranges and allowed values."""
        rules = {
            name: [constraints.OneOf(values)] for name, values in self.choices.items()
        }
        for name, dtype in self.columns.items():
            if varchar_match := re.fullmatch(r"varchar\((\d+)\)", dtype):
                rules.setdefault(name, []).append(
                    constraints.MaxLength(int(varchar_match[1]))
                )
            elif dtype.startswith("decimal"):
                rules.setdefault(name, []).append(constraints.FitsDecimal(dtype))
        return rules


# Maps each date column of an order line to its role in the date dimension.
DATE_ROLES = {"order_date": "Order", "ship_date": "Ship"}

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "order_type": "string",
    },
    choices={"order_type": tuple(DATE_ROLES.values())},
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "varchar(50)",
        "customer_name": "varchar(100)",
        "segment": "varchar(50)",
    },
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_id": "varchar(50)",
        "product_name": "varchar(200)",
        "category": "varchar(50)",
        "sub_category": "varchar(50)",
    },
)
DIM_LOCATION = Table(
    "dim_location",
    {
        "location_id": "bigint",
        "city": "varchar(100)",
        "state": "varchar(100)",
        "country": "varchar(100)",
        "postal_code": "int",
        "market": "varchar(50)",
        "region": "varchar(50)",
    },
)
DIM_ORDER = Table(
    "dim_order",
    {
        "order_id": "varchar(50)",
        "order_priority": "varchar(50)",
        "ship_mode": "varchar(20)",
    },
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION, DIM_ORDER)

# Maps each dimension surrogate key to its natural key columns.
NATURAL_KEYS = {
    DIM_DATE.key: ("full_date", "order_type"),
    DIM_LOCATION.key: ADDRESS_COLUMNS,
}

FACT_MEASURES = {
    "quantity": "int",
    "discount": "double",
    "profit": "double",
    "shipping_cost": "double",
    "sales": "double",
}
FACT_SALES = Table(
    "fact_sales",
    {"fact_id": "bigint"}
    | {table.key: table.columns[table.key] for table in DIMENSIONS}
    | FACT_MEASURES,
    parents=DIMENSIONS,
)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)

SALES_MART = Table(
    "sales_summary",
    {
        "id": "bigint",
        "date_id": "bigint",
        "customer_id": "varchar(50)",
        "product_id": "varchar(50)",
        "category": "varchar(50)",
        "segment": "varchar(50)",
        "quantity": "bigint",
        "sales": "double",
        "profit": "double",
    },
)

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "varchar(20)",
        "customer_name": "varchar(100)",
        "segment": "varchar(50)",
    },
    required=("customer_name",),
)
CUSTOMER_LOCATIONS = Table(
    "customer_locations",
    {
        "customer_id": "varchar(20)",
        "city": "varchar(50)",
        "state": "varchar(50)",
        "country": "varchar(50)",
        "postal_code": "varchar(10)",
        "market": "varchar(50)",
        "region": "varchar(50)",
    },
    parents=(CUSTOMERS,),
)
PRODUCTS = Table(
    "products",
    {
        "product_id": "varchar(20)",
        "product_name": "varchar(100)",
        "category": "varchar(50)",
        "sub_category": "varchar(50)",
    },
    required=("product_name",),
)
ORDERS = Table(
    "orders",
    {
        "order_id": "varchar(20)",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "varchar(50)",
        "customer_id": "varchar(20)",
        "order_priority": "varchar(20)",
    },
    parents=(CUSTOMERS,),
)
ORDER_DETAILS = Table(
    "order_details",
    {
        "row_id": "bigint",
        "order_id": "varchar(20)",
        "product_id": "varchar(20)",
        "quantity": "int",
        "sales": "decimal(10,2)",
        "discount": "decimal(5,2)",
        "profit": "decimal(10,2)",
        "shipping_cost": "decimal(10,2)",
    },
    parents=(ORDERS, PRODUCTS),
)
NORMALISED = (CUSTOMERS, CUSTOMER_LOCATIONS, PRODUCTS, ORDERS, ORDER_DETAILS)

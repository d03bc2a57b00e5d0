"""Schemas shared between pipeline stages, each declared once.

A schema maps column names to Spark SQL type names, in column order.
"""

import re
from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Placeholder that replaces blank strings during cleaning. It acts as the "unknown" member of a dimension.
UNKNOWN = "NULL"

# Order line column names as they appear in the shops' source files, in file order.
SOURCE_COLUMNS = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "City",
    "State",
    "Country",
    "Postal Code",
    "Market",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
    "Shipping Cost",
    "Order Priority",
)
SOURCE_NAME_BY_COLUMN = {
    re.sub("[ -]", "_", name).lower(): name for name in SOURCE_COLUMNS
}
LINE_COLUMNS = tuple(SOURCE_NAME_BY_COLUMN)

MEASURES = ("sales", "quantity", "discount", "profit", "shipping_cost")
ADDRESS_COLUMNS = ("city", "state", "country", "postal_code", "market", "region")

# Date formats used in the source data, by column.
SOURCE_DATE_PATTERNS = {"order_date": ("d-M-yyyy",), "ship_date": ("d/M/yyyy",)}
ISO_DATE_PATTERN = "yyyy-MM-dd"

RAW_LINE_SCHEMA = dict.fromkeys(LINE_COLUMNS, "string")
LINE_NUMERIC_TYPES = (
    {"row_id": "bigint"} | dict.fromkeys(MEASURES, "double") | {"quantity": "int"}
)
TYPED_LINE_SCHEMA = (
    RAW_LINE_SCHEMA | LINE_NUMERIC_TYPES | dict.fromkeys(SOURCE_DATE_PATTERNS, "date")
)
STAGED_LINE_SCHEMA = TYPED_LINE_SCHEMA | {"landed_at": "timestamp_ntz"}

MESSAGE_POSITION_SCHEMA = {"topic_partition": "bigint", "msg_offset": "bigint"}
MESSAGE_HEADER_SCHEMA = MESSAGE_POSITION_SCHEMA | {"sent_at": "timestamp_ntz"}
MESSAGE_SCHEMA = MESSAGE_HEADER_SCHEMA | {"payload": "binary"}

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "endpoint": "string",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY_SCHEMA = {"symbol": "string", "bar_time": "timestamp_ntz"}
BAR_VALUE_SCHEMA = dict.fromkeys(PRICE_COLUMNS, "double") | {"volume": "bigint"}
BAR_SCHEMA = BAR_KEY_SCHEMA | BAR_VALUE_SCHEMA | {"fetched_at": "timestamp_ntz"}

# Holds each record's source file when loading files with an unknown schema.
SOURCE_FILE_COLUMN = "_source_file"


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to a DDL string for readers, parsers and CREATE TABLE."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in schema.items()
    )

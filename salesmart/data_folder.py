"""Schemas and readers for a data folder, which holds the Parquet input tables of the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.parallelism import repartition_if_small
from salesmart.schemas import (
    BAR_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    STAGED_LINE_SCHEMA,
    RAW_LINE_SCHEMA,
    to_ddl,
)
from salesmart.warehouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_ORDER,
    DIM_PRODUCT,
    FACT_SALES,
)

_FILE_LINE_SCHEMA = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}

TABLE_SCHEMAS = {
    "order_export": RAW_LINE_SCHEMA,
    "csv_lines": _FILE_LINE_SCHEMA | {"dataset": "string"},
    "order_messages": MESSAGE_SCHEMA,
    "landed_lines": _FILE_LINE_SCHEMA | {"is_committed": "boolean"},
    "staged_lines": STAGED_LINE_SCHEMA,
    "dw_facts": FACT_SALES.layout,
    "dw_dates": DIM_DATE.layout,
    "dw_customers": DIM_CUSTOMER.layout,
    "dw_products": DIM_PRODUCT.layout,
    "dw_locations": DIM_LOCATION.layout,
    "dw_orders": DIM_ORDER.layout,
    "symbol_list": {"symbol": "string", "company_name": "string", "sector": "string"},
    "api_responses": RESPONSE_SCHEMA,
    "staged_bars": BAR_SCHEMA,
}

# These tables hold one document per row, which is far more expensive to parse than to read.
_DOCUMENT_TABLES = ("csv_lines", "order_messages", "landed_lines", "api_responses")

_STORED_TABLE_NAMES = {
    FACT_SALES.name: "dw_facts",
    DIM_DATE.name: "dw_dates",
    DIM_CUSTOMER.name: "dw_customers",
    DIM_PRODUCT.name: "dw_products",
    DIM_LOCATION.name: "dw_locations",
    DIM_ORDER.name: "dw_orders",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a Spark job for schema inference."""
    df = spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )
    return repartition_if_small(df) if table_name in _DOCUMENT_TABLES else df


@dataclass(frozen=True)
class StoredWarehouse:
    """Reader that looks up a data folder's warehouse tables by their star schema names."""

    spark: SparkSession
    data_dir: str

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, _STORED_TABLE_NAMES[table])

"""The landing zone, where a stream appends cleaned order lines as JSON Lines with source field names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import finite_or_null
from salesmart.operators.columns import parse_dates
from salesmart.operators.json_objects import (
    quote_numbers,
    to_struct_ddl,
    with_parsed_json,
)
from salesmart.runtime import run_concurrently, working_tables
from salesmart.schemas import (
    ISO_DATE_PATTERN,
    LINE_NUMERIC_TYPES,
    SOURCE_NAME_BY_COLUMN,
    RAW_LINE_SCHEMA,
    TYPED_LINE_SCHEMA,
    ColumnTypes,
    quoted,
)
from salesmart.sources.files import read_json_lines, write_parquet
from salesmart.sources.partitioned import PartitionedTable, by_month

_LANDING_DATE_PATTERNS = {
    name: (ISO_DATE_PATTERN,)
    for name, dtype in TYPED_LINE_SCHEMA.items()
    if dtype == "date"
}


def read_landing(
    spark: SparkSession, folder: str, schema: ColumnTypes = TYPED_LINE_SCHEMA
) -> DataFrame:
    """Read the committed lines in a landing folder. ``schema`` may include extra columns written with each line."""
    return read_json_lines(spark, folder, _to_source_schema(schema)).toDF(*schema)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed order line columns and add an ``is_object`` flag.

    A field with the wrong JSON type becomes null without affecting the others. Malformed lines yield all-null fields.
    """
    json_text = quote_numbers(
        "line_text", except_under=_to_source_schema(LINE_NUMERIC_TYPES)
    )
    parsed = with_parsed_json(
        lines,
        "_line",
        json_text,
        to_struct_ddl(_to_source_schema(RAW_LINE_SCHEMA | LINE_NUMERIC_TYPES)),
    )
    field_exprs = (
        f"_line.{quoted(source_name)} AS {name}"
        for name, source_name in SOURCE_NAME_BY_COLUMN.items()
    )
    flattened = parsed.selectExpr(
        "* EXCEPT (_line)", "_line IS NOT NULL AS is_object", *field_exprs
    )
    finite_doubles = {
        name: finite_or_null(name)
        for name, dtype in LINE_NUMERIC_TYPES.items()
        if dtype == "double"
    }
    return parse_dates(flattened.withColumns(finite_doubles), _LANDING_DATE_PATTERNS)


def compact_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite and return a Parquet table of the landed lines and their ``file_id``, partitioned by order month.

    Lines that are not JSON objects are quarantined unchanged.
    """
    spark = lines.sparkSession
    schema = TYPED_LINE_SCHEMA | {"file_id": dict(lines.dtypes)["file_id"]}
    table = PartitionedTable(spark, table_path, schema, by_month("order_date"))
    is_malformed = ~F.col("is_object")
    with working_tables(spark, "parsed_lines") as write_temp_table:
        parsed = write_temp_table(
            parse_landed_lines(lines).withColumn(
                "line_text", F.when(is_malformed, F.col("line_text"))
            )
        )
        run_concurrently(
            spark,
            lambda: table.rewrite(table.partitions(), parsed.filter(~is_malformed)),
            lambda: write_parquet(
                parsed.filter(is_malformed).select(*lines.columns), quarantine_path
            ),
        )
    return table.read()


def _to_source_schema(schema: ColumnTypes) -> ColumnTypes:
    return {
        SOURCE_NAME_BY_COLUMN.get(name, name): dtype for name, dtype in schema.items()
    }

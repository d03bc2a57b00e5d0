"""Load the raw order export into five normalised tables."""

from functools import partial

from pyspark.sql import DataFrame

from salesmart.functions.text import empty_to_null
from salesmart.operators.columns import parse_dates, parse_numbers, drop_null_keys
from salesmart.runtime import run_concurrently, working_tables
from salesmart.schemas import LINE_NUMERIC_TYPES, SOURCE_DATE_PATTERNS
from salesmart.sources.databases import Database
from salesmart.warehouse import integrity, model


def select_raw_columns(export: DataFrame, table: model.Table) -> DataFrame:
    """Select the table's columns from the export without casting, converting empty strings to null."""
    return export.select(*table.columns).withColumns(
        {name: empty_to_null(name) for name in table.columns}
    )


def cast_export_columns(export: DataFrame) -> DataFrame:
    """Cast the export to the normalised tables' column types. Empty and unparsable strings become null."""
    numeric_types = {
        name: dtype
        for table in model.NORMALISED
        for name, dtype in table.layout.items()
        if name in LINE_NUMERIC_TYPES
    }
    cleaned = export.withColumns({name: empty_to_null(name) for name in export.columns})
    return parse_dates(parse_numbers(cleaned, numeric_types), SOURCE_DATE_PATTERNS)


def extract_table_rows(typed_lines: DataFrame, table: model.Table) -> DataFrame:
    """Return the table's distinct rows with a non-null primary key. Order details also require a product id.

    Conflicting rows with the same key are all retained, and are later reported as violations.
    """
    required_keys = (
        [table.key, model.PRODUCTS.key] if table is model.ORDER_DETAILS else [table.key]
    )
    return drop_null_keys(typed_lines, *required_keys).select(*table.columns).distinct()


def load_normalised(export: DataFrame, database: Database) -> DataFrame:
    """Append the export to the five tables in dependency order, then record and return constraint violations.

    The export is parsed once and written to Parquet, from which each table reads only its own columns. A failed
    write raises before any child table is written.
    """
    spark = export.sparkSession
    with working_tables(spark, "parsed_export") as checkpoint:
        create_tasks = (
            partial(database.create, table.name, table.layout)
            for table in model.NORMALISED
        )
        lines, *_ = run_concurrently(
            spark, lambda: checkpoint(cast_export_columns(export)), *create_tasks
        )
        for depth in sorted({table.depth for table in model.NORMALISED}):
            tables_at_depth = (
                table for table in model.NORMALISED if table.depth == depth
            )
            run_concurrently(
                spark,
                *(
                    partial(
                        database.append, table.name, extract_table_rows(lines, table)
                    )
                    for table in tables_at_depth
                )
            )
    return integrity.record(
        integrity.find_all_violations(database, model.NORMALISED), database
    )

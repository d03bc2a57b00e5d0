"""Read and write the shops' order export: CSV with source column names in the header and raw string fields."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.columns import select_renamed
from salesmart.schemas import SOURCE_COLUMNS, SOURCE_NAME_BY_COLUMN
from salesmart.sources.files import read_csv, stream_csv, write_csv

_EXPORT_SCHEMA = dict.fromkeys(SOURCE_COLUMNS, "string")


def read_export(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read exported order lines with internal column names. Files without quoted ``line_breaks`` are splittable."""
    return read_csv(spark, path, _EXPORT_SCHEMA, line_breaks=line_breaks).toDF(
        *SOURCE_NAME_BY_COLUMN
    )


def stream_export(
    spark: SparkSession, folder: str, line_breaks: bool = True
) -> DataFrame:
    """Stream order lines from export files as they arrive in the folder, processing each file once."""
    return stream_csv(spark, folder, _EXPORT_SCHEMA, line_breaks=line_breaks).toDF(
        *SOURCE_NAME_BY_COLUMN
    )


def write_export(lines_df: DataFrame, folder: str) -> None:
    """Write order lines as CSV files in the shops' export format."""
    write_csv(select_renamed(lines_df, SOURCE_NAME_BY_COLUMN), folder)

"""Load staged files into database tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.columns import conform_to_schema
from salesmart.operators.constraints import MaxLength
from salesmart.runtime import run_concurrently
from salesmart.schemas import quoted
from salesmart.sources.databases import Database, append_rows
from salesmart.sources.files import (
    QuarantineResult,
    read_csv,
    read_csv_inferred,
    read_json_documents,
)

_READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "csv": read_csv,
    "typed-csv": read_csv_inferred,
    "json": read_json_documents,
}
FILE_FORMATS = tuple(_READERS)


def read_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a dataset, deriving the schema from its files.

    ``csv`` reads all columns as strings, so ``007`` stays ``007``. ``typed-csv`` infers types and reads it as 7.
    """
    return _READERS[file_format](spark, path)


def copy_files(
    spark: SparkSession, path: str, file_format: str, database: Database, table: str
) -> None:
    """Append a dataset to a table unchanged, creating the table if it doesn't exist."""
    append_rows(database, table, read_files(spark, path, file_format))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, row count and null count, computed in a single pass."""
    column_stats = [
        F.struct(
            F.lit(col_name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(quoted(col_name))).alias("null_count"),
        )
        for position, col_name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def land_as_text(
    df: DataFrame, database: Database, table: str, width: int = 15
) -> QuarantineResult:
    """Append any dataset to a table with one ``varchar(width)`` column per input column.

    Values are never truncated: a row with a longer value is quarantined intact in ``<table>_rejected``, where
    ``too_wide`` lists the columns that exceed the limit. Returns both tables.
    """
    string_df = conform_to_schema(df, dict.fromkeys(df.columns, "string"))
    length_violations = (
        F.when(MaxLength(width).is_broken_by(F.col(quoted(col_name))), col_name)
        for col_name in df.columns
    )
    validated_df = string_df.withColumn(
        "too_wide", F.concat_ws(",", *length_violations)
    )
    is_valid = F.col("too_wide") == ""
    quarantine_table = f"{table}_rejected"

    database.create(table, dict.fromkeys(df.columns, f"varchar({width})"))
    run_concurrently(
        df.sparkSession,
        lambda: database.append(table, validated_df.filter(is_valid).drop("too_wide")),
        lambda: append_rows(database, quarantine_table, validated_df.filter(~is_valid)),
    )
    return QuarantineResult(database.read(table), database.read(quarantine_table))

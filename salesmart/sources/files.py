"""CSV, JSON and Parquet I/O, with shared read and write options so that strings round-trip."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators.json_objects import STRICT_JSON_OPTIONS
from salesmart.operators.parallelism import coalesce_small_files
from salesmart.schemas import ColumnTypes, to_ddl, quoted

# CSV with a header. Quotes are escaped by doubling, backslashes are literal and quoted fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    # If unset, U+0000 acts as an escape character and is dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable (one task reads each file), so keep output files small.
CSV_RECORDS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    layout: ColumnTypes | None = None,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV, validating the header against ``layout``. If omitted, read the header's columns as strings.

    Pass ``line_breaks=False`` for large files with no line breaks in quoted fields, so Spark can split them.
    """
    schema = to_ddl(layout) if layout else None
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, multiLine=line_breaks
    )


def read_csv_inferred(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read CSV with a header, inferring the schema from all rows at the cost of an extra pass."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, inferSchema=True, multiLine=line_breaks
    )


def stream_csv(
    spark: SparkSession,
    folder: str,
    layout: ColumnTypes,
    *,
    line_breaks: bool = True,
    **options: object,
) -> DataFrame:
    """Stream CSV files from a folder, reading each once. ``options`` override the :func:`read_csv` defaults."""
    # With the default maxFileAge, Spark silently skips files modified over a week before the newest one.
    reader = spark.readStream.schema(to_ddl(layout)).options(
        **CSV_OPTIONS | options, maxFileAge="36500d"
    )
    return reader.csv(folder, multiLine=line_breaks)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with CSV, including headers, and read it back. Empty strings are read back as null."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_RECORDS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return read_csv(df.sparkSession, path, dict(df.dtypes))


def read_json_lines(spark: SparkSession, path: str, layout: ColumnTypes) -> DataFrame:
    """Read JSON Lines with the given schema. Fields with mismatched types become null.

    For streaming output, pass the folder path rather than a glob; otherwise uncommitted files are included.
    """
    return spark.read.schema(to_ddl(layout)).options(**STRICT_JSON_OPTIONS).json(path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON object or array of objects, inferring the schema from all files.

    Mixed-type fields are read as strings. Empty strings count as string values, although Spark's inference
    ignores them.
    """
    schema = _infer_json_schema(spark, path)
    if probe_schema := {
        field.name: "string" for field in schema if field.dataType != StringType()
    }:
        string_df = coalesce_small_files(
            spark.read.json(path, to_ddl(probe_schema), multiLine=True)
        )
        is_mixed = dict(
            zip(
                probe_schema,
                string_df.agg(
                    *(F.bool_or(F.col(quoted(name)) == "") for name in probe_schema)
                ).first(),
            )
        )
        fields = [
            StructField(field.name, StringType()) if is_mixed.get(field.name) else field
            for field in schema
        ]
        schema = StructType(fields)
    return coalesce_small_files(spark.read.json(path, schema, multiLine=True))


def _infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the JSON schema from the full text of every file.

    The multiline reader's own inference would inspect the files one by one on the driver and then rebuild
    the Hadoop configuration for each file, often in a single task.
    """
    text_df = coalesce_small_files(spark.read.text(path, wholetext=True)).select(
        "value"
    )
    # The Python reader only accepts JSON strings as an RDD, which is decoded without handling a byte-order mark.
    json_dataset = getattr(text_df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    schema = DataFrame(spark._jsparkSession.read().json(json_dataset), spark).schema
    return (
        spark.read.json(path, multiLine=True).schema
        if not schema.fields and text_df.isEmpty()
        else schema
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``line_text`` with the file name as ``file_id``, skipping uncommitted streaming output."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_id"), F.col("value").alias("line_text")
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Overwrite or append to a Parquet folder and read it back."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class QuarantineResult(NamedTuple):
    """Rows that passed validation and rows that were quarantined."""

    accepted: DataFrame
    rejected: DataFrame


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, path: str
) -> QuarantineResult:
    """Overwrite the ``verdict=accepted`` and ``verdict=rejected`` Parquet partitions under ``path`` in one pass."""
    labeled_df = df.withColumn(
        "verdict", F.when(is_rejected, "rejected").otherwise("accepted")
    )
    labeled_df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="verdict"
    )
    stored_df = df.sparkSession.read.schema(labeled_df.schema).parquet(path)
    return QuarantineResult(
        *(
            stored_df.filter(F.col("verdict") == verdict).drop("verdict")
            for verdict in QuarantineResult._fields
        )
    )

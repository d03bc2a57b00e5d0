"""Stage folders of JSON files, one document per file, as Parquet with an inferred schema."""

from collections.abc import Iterable
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from salesmart.schemas import SOURCE_FILE_COLUMN, quoted
from salesmart.sources import folders
from salesmart.sources.files import read_json_documents, write_parquet

FIELD_REPORT_SCHEMA = {
    "column_name": "string",
    "column_kind": "string",
    "record_count": "bigint",
    "value_count": "bigint",
    "file_count": "bigint",
}

_JSON_TYPE_NAMES = {
    NumericType: "number",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType: "object",
}


def write_documents(documents_df: DataFrame, folder: str, partition_col: str) -> None:
    """Write each ``document`` to its own file, in a ``<partition_col>=<value>`` partition of a new folder.

    On a mounted file system, tasks write the files directly, since Hadoop would spawn two ``chmod`` processes per file.
    """
    spark = documents_df.sparkSession
    local_root = folders.get_local_path(spark, folder)
    if local_root is None:
        documents_df.select(partition_col, "document").write.partitionBy(
            partition_col
        ).option("maxRecordsPerFile", 1).text(folder)
        return

    def write_partition(rows: Iterable[Row]) -> None:
        task_context = TaskContext.get()
        for partition_value, group in groupby(rows, lambda row: row[0]):
            partition_dir = Path(
                local_root,
                f"{partition_col}={quote(partition_value or '__HIVE_DEFAULT_PARTITION__', safe=' ')}",
            )
            partition_dir.mkdir(exist_ok=True)
            # Write to a hidden temp file, then rename. Readers skip hidden files, so they never see a partial write.
            temp_path = partition_dir / f".draft-{task_context.taskAttemptId()}"
            for file_index, (_, document) in enumerate(group):
                temp_path.write_bytes((document or b"") + b"\n")
                temp_path.replace(
                    partition_dir
                    / f"part-{task_context.partitionId():05}-{file_index}.json"
                )

    Path(local_root).mkdir(parents=True)
    binary_df = documents_df.select(
        F.col(partition_col).cast("string"), F.col("document").cast("binary")
    )
    # Sorting keeps file names deterministic across task retries.
    binary_df.sortWithinPartitions(partition_col, "document").foreachPartition(
        write_partition
    )


def stage_documents(spark: SparkSession, folder: str, staging_path: str) -> DataFrame:
    """Overwrite Parquet staging with the folder's records, including nested values and ``_source_file``; return it."""
    records_df = read_json_documents(spark, folder)
    return write_parquet(
        records_df.withColumn(
            SOURCE_FILE_COLUMN, records_df.metadataColumn("_metadata").file_path
        ),
        staging_path,
    )


def profile_fields(staged_df: DataFrame) -> DataFrame:
    """Return each staged field's JSON type, record count, non-null count and number of files with a non-null value."""
    field_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(_get_json_type(field.dataType)).alias("column_kind"),
            F.count(quoted(field.name)).alias("filled"),
        )
        for field in staged_df.schema
    )
    file_stats_df = staged_df.groupBy(SOURCE_FILE_COLUMN).agg(
        F.count("*").alias("records"), F.array(*field_stats).alias("fields")
    )
    exploded_df = file_stats_df.select("records", F.inline("fields")).filter(
        F.col("column_name") != SOURCE_FILE_COLUMN
    )
    return exploded_df.groupBy("column_name", "column_kind").agg(
        F.sum("records").alias("record_count"),
        F.sum("filled").alias("value_count"),
        F.count_if(F.col("filled") > 0).alias("file_count"),
    )


def _get_json_type(data_type: DataType) -> str:
    return next(
        (
            json_type
            for spark_type, json_type in _JSON_TYPE_NAMES.items()
            if isinstance(data_type, spark_type)
        ),
        "text",
    )

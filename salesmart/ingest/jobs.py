"""Ingestion jobs that read from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.data_folder import read_table, table_path
from salesmart.functions.dates import month_start
from salesmart.functions.numbers import total
from salesmart.ingest import (
    cleaning,
    copies,
    documents,
    landing,
    messages,
    staging,
    uploads,
)
from salesmart.ingest.drop_folder import load_drop_folders
from salesmart.market.answers import build_response_documents
from salesmart.operators.columns import union_all
from salesmart.runtime import new_scratch_path, write_scratch_table
from salesmart.schemas import (
    LINE_COLUMNS,
    MEASURES,
    MESSAGE_POSITION_SCHEMA,
    SOURCE_FILE_COLUMN,
    quoted,
)
from salesmart.sources import folders
from salesmart.sources.databases import CatalogDatabase, append_rows, create_empty_df
from salesmart.sources.files import write_csv, write_parquet
from salesmart.sources.market_service import ENDPOINT_PARAMETERS
from salesmart.sources.topics import FolderTopic


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each uploaded order record as a JSON message and return the topic's decoded messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "order_topic"))
    records = uploads.order_records(read_table(spark, data_dir, "csv_lines"))
    topic.publish(messages.encode_messages(records), "uploads")
    return messages.decode_messages(topic.read()).select(*LINE_COLUMNS)


def clean_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streaming cleaning rules to archived order messages in one batch, preserving topic positions."""
    lines = messages.clean_messages(read_table(spark, data_dir, "order_messages"))
    return lines.select(*MESSAGE_POSITION_SCHEMA, *LINE_COLUMNS)


def stage_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the committed landing files to staging CSV and return the staged rows."""
    path = new_scratch_path(spark, "staging")
    staging.stage_lines(_read_committed_lines(spark, data_dir), path)
    return staging.read_staging(spark, path)


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the committed landing files into Parquet partitioned by order month and return monthly totals."""
    folder = new_scratch_path(spark, "compacted")
    compacted = landing.compact_lines(
        _read_committed_lines(spark, data_dir),
        f"{folder}/lines",
        f"{folder}/quarantine",
    )
    return compacted.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_id").alias("source_files"),
        total("sales").alias("sales"),
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded CSV file to expose schema drift within a dataset."""
    return uploads.infer_column_types(read_table(spark, data_dir, "csv_lines"))


def recover_dates_by_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's dates with all known patterns and flag lines that a single pattern would fail to parse."""
    export = read_table(spark, data_dir, "order_export").select(
        "row_id", "order_id", "order_date", "ship_date"
    )
    return cleaning.recover_dates(export).select(
        "row_id",
        "order_id",
        "order_date",
        "order_pattern",
        "ship_date",
        "ship_pattern",
        "is_recovered",
    )


def preview_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five staged lines in a deterministic order, independent of storage layout."""
    return staging.preview(read_table(spark, data_dir, "staged_lines"))


def dedupe_replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of staging, keeping the latest version of each line."""
    lines = staging.deduplicate_lines(read_table(spark, data_dir, "staged_lines"))
    return write_scratch_table(lines, "deduplicated")


def backfill_late_months(
    spark: SparkSession, data_dir: str, *, batch_start: str = "2024-12-01"
) -> DataFrame:
    """Partition history by order month, backfill lines landed since ``batch_start``, and summarise each month."""
    lines = read_table(spark, data_dir, "staged_lines")
    in_batch = F.col("landed_at") >= F.lit(batch_start).cast("timestamp_ntz")
    table = staging.monthly_lines_table(spark, new_scratch_path(spark, "monthly_lines"))
    staging.add_batch(table, lines.filter(~in_batch), "history")
    staging.add_batch(table, lines.filter(in_batch), batch_start)

    is_added = F.col("batch_name") == batch_start
    monthly_groups = table.read().groupBy(
        month_start("order_date").alias("order_month")
    )
    return monthly_groups.agg(
        F.count_if(~is_added).alias("lines_before"),
        F.count_if(is_added).alias("lines_added"),
        total("sales").alias("sales"),
        F.bool_or(is_added).alias("was_rewritten"),
    )


def scale_staged_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the five measures to [0, 1], writing the ranges as Parquet and the scaled lines as CSV."""
    folder = new_scratch_path(spark, "scaled")
    lines = read_table(spark, data_dir, "staged_lines").select(
        "row_id", "order_id", "product_id", *MEASURES
    )
    measure_ranges = write_parquet(
        staging.compute_measure_ranges(lines), f"{folder}/extremes"
    )
    scaled = staging.scale_measures(lines, measure_ranges)
    write_csv(scaled, f"{folder}/lines")
    return scaled


def inspect_staged_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged bars before loading, listing the stored columns with row and null counts."""
    return copies.profile_columns(
        copies.read_files(spark, table_path(data_dir, "staged_bars"), "parquet")
    )


def copy_parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged bars to a new table in two loads: the earliest fetch date, then the remaining rows."""
    bars = copies.read_files(spark, table_path(data_dir, "staged_bars"), "parquet")
    fetch_day = F.unix_date(F.to_date("fetched_at"))
    is_first_load = fetch_day.eqNullSafe(bars.agg(F.min(fetch_day)).first()[0])
    database = CatalogDatabase.scratch(spark, "copies")
    append_rows(database, "bars", bars.filter(is_first_load))
    append_rows(database, "bars", bars.filter(~is_first_load))
    return database.read("bars")


def copy_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded roster files to a new table, and return the table."""
    folder = new_scratch_path(spark, "roster")
    database = CatalogDatabase.scratch(spark, "copies")
    # Write parsed records: in the raw text, an unclosed quote would merge subsequent records into one field.
    write_csv(uploads.roster_records(read_table(spark, data_dir, "csv_lines")), folder)
    copies.copy_files(spark, folder, "csv", database, "lecturers")
    return database.read("lecturers")


def load_csv_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads through a drop folder in two incremental batches and return loaded and rejected records."""
    folder = new_scratch_path(spark, "uploads")
    database = CatalogDatabase.scratch(spark, "uploads")
    lines = read_table(spark, data_dir, "csv_lines")
    for batch_index in range(2):
        uploads.write_as_files(
            lines.filter(F.pmod("file_id", F.lit(2)) == batch_index), f"{folder}/files"
        )
        load_results = load_drop_folders(
            spark, f"{folder}/files", database, f"{folder}/progress"
        )

    schema = {
        "file_id": "bigint",
        "dataset": "string",
        "is_loaded": "boolean",
        "field_values": "array<string>",
    }
    file_id = F.regexp_extract(SOURCE_FILE_COLUMN, r"/file_id=(-?\d+)/[^/]*$", 1).cast(
        "bigint"
    )
    records = create_empty_df(spark, schema)
    for dataset, (loaded, rejected) in load_results.items():
        values = F.array(*map(quoted, loaded.drop(SOURCE_FILE_COLUMN).columns))
        records = records.union(
            loaded.select(file_id, F.lit(dataset), F.lit(True), values)
        )
        records = records.union(
            rejected.select(file_id, F.lit(dataset), F.lit(False), F.lit(None))
        )
    return records


def stage_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid market-data response as a JSON file, stage the files as Parquet, and profile their fields."""
    folder = new_scratch_path(spark, "documents")
    documents.write_documents(
        build_response_documents(read_table(spark, data_dir, "api_responses")),
        folder,
        "endpoint",
    )
    reports = [
        create_empty_df(spark, {"endpoint": "string"} | documents.FIELD_REPORT_SCHEMA)
    ]
    for endpoint in ENDPOINT_PARAMETERS:
        if folders.exists(spark, endpoint_path := f"{folder}/endpoint={endpoint}"):
            staged = documents.stage_documents(
                spark, endpoint_path, f"{folder}/staging/{endpoint}"
            )
            reports.append(
                documents.profile_fields(staged).withColumn("endpoint", F.lit(endpoint))
            )
    return union_all(reports)


def land_as_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol list into a generated table of short text columns and return loaded and rejected rows."""
    symbols = read_table(spark, data_dir, "symbol_list")
    loaded, rejected = copies.land_as_text(
        symbols, CatalogDatabase.scratch(spark, "copies"), "symbols"
    )
    return union_all(
        [
            loaded.withColumn("is_loaded", F.lit(True)),
            rejected.withColumn("is_loaded", F.lit(False)),
        ]
    )


def _read_committed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "landed_lines")
        .filter("is_committed")
        .drop("is_committed")
    )

"""Data quality jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.data_folder import StoredWarehouse, read_table
from salesmart.operators.constraints import find_value_violations
from salesmart.quality import export, landing, reconciliation, topic
from salesmart.runtime import new_scratch_path
from salesmart.schemas import MESSAGE_HEADER_SCHEMA
from salesmart.warehouse.integrity import find_all_violations
from salesmart.warehouse.model import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, STAR_TABLES


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the export that would violate the five normalised tables' primary keys."""
    return export.find_key_conflicts(read_table(spark, data_dir, "order_export"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date, customer and product keys in the stored fact table that have no matching dimension row."""
    return reconciliation.find_orphan_fact_keys(
        StoredWarehouse(spark, data_dir), [DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT]
    )


def check_required_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products whose name is missing on any export line."""
    return export.find_members_missing_names(
        read_table(spark, data_dir, "order_export")
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values that exceed their declared length or decimal range, and stored dates with an invalid role."""
    role_violations = find_value_violations(
        read_table(spark, data_dir, "dw_dates"), DIM_DATE.domains
    )
    return export.find_domain_violations(
        read_table(spark, data_dir, "order_export")
    ).union(role_violations)


def cleaning_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export values that each cleaning rule would replace or change."""
    return export.compute_cleaning_impact(read_table(spark, data_dir, "order_export"))


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw export to help choose data types, lengths and keys."""
    return export.profile_text_columns(read_table(spark, data_dir, "order_export"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cleaning would silently distort, and list them with their rejection reason."""
    messages = read_table(spark, data_dir, "order_messages")
    result = topic.quarantine_messages(
        messages, new_scratch_path(spark, "screened_messages")
    )
    return result.rejected.select(*MESSAGE_HEADER_SCHEMA, "reason")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order message fields by day to detect schema drift: new, misspelt or missing fields and type changes."""
    return topic.profile_message_fields(read_table(spark, data_dir, "order_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the order topic."""
    return topic.find_offset_gaps(read_table(spark, data_dir, "order_messages"))


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landing file's malformed lines, and the lines that exist only in uncommitted files."""
    return landing.audit_files(read_table(spark, data_dir, "landed_lines"))


def audit_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored warehouse against all its key, string length and allowed-value constraints."""
    return find_all_violations(StoredWarehouse(spark, data_dir), STAR_TABLES)


def reconcile_staging_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged lines that reach the mart or are dropped, by drop reason, and the replays among them."""
    return reconciliation.count_line_outcomes(
        read_table(spark, data_dir, "staged_lines")
    )


def diff_staging_against_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging with the stored fact table by order to show what a reload would change."""
    lines = read_table(spark, data_dir, "staged_lines")
    facts = read_table(spark, data_dir, "dw_facts")
    return reconciliation.diff_orders(lines, facts)

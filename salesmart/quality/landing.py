"""File-level audit of the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.operators.json_objects import with_parsed_json


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's total lines, ``broken_lines`` (not a valid JSON object) and ``stranded_lines``.

    ``stranded_lines`` counts valid lines in an uncommitted file that appear in no committed file. Staging never
    reads them, so an uncommitted file is only safe to delete if this count is zero.
    """
    flagged = with_parsed_json(lines, "document", "line_text", "struct<>").select(
        "file_id",
        "is_committed",
        F.isnull("document").alias("is_broken"),
        F.sha2("line_text", 256).alias("digest"),
    )
    committed_hashes = (
        lines.filter("is_committed")
        .select(F.sha2("line_text", 256).alias("digest"))
        .distinct()
    )
    unmatched = lookup_join(
        flagged.filter("NOT is_committed AND NOT is_broken"),
        committed_hashes,
        ["digest"],
        "left_anti",
    )
    file_stats = flagged.groupBy("file_id", "is_committed").agg(
        F.count("*").alias("line_count"), F.count_if("is_broken").alias("broken_lines")
    )
    unmatched_counts = unmatched.groupBy("file_id", "is_committed").agg(
        F.count("*").alias("stranded_lines")
    )
    return file_stats.join(
        unmatched_counts, ["file_id", "is_committed"], "left"
    ).fillna({"stranded_lines": 0})

"""Encode and decode order line messages: UTF-8 JSON objects that map source field names to strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ingest.cleaning import STANDARD_RULES, CleaningRules, clean_order_lines
from salesmart.operators.columns import select_renamed
from salesmart.operators.json_objects import (
    quote_numbers,
    to_struct_ddl,
    with_parsed_json,
)
from salesmart.schemas import LINE_COLUMNS, SOURCE_NAME_BY_COLUMN, quoted


def encode_messages(lines: DataFrame) -> DataFrame:
    """Serialise each order line's string fields to a binary JSON ``payload``."""
    json_text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return select_renamed(lines, SOURCE_NAME_BY_COLUMN).select(
        json_text.cast("binary").alias("payload")
    )


def payload_text() -> Column:
    """Return the message payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Decode ``columns`` as strings and add ``is_object``. Fields are null if the payload is not a JSON object."""
    source_names = {name: SOURCE_NAME_BY_COLUMN[name] for name in columns}
    schema_ddl = to_struct_ddl(dict.fromkeys(source_names.values(), "string"))
    parsed = with_parsed_json(
        messages, "_line", quote_numbers(payload_text()), schema_ddl
    )
    field_exprs = (
        f"_line.{quoted(source_name)} AS {name}"
        for name, source_name in source_names.items()
    )
    return parsed.selectExpr(
        "* EXCEPT (_line)", "_line IS NOT NULL AS is_object", *field_exprs
    )


def clean_messages(
    messages: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Decode and clean ``columns`` and add ``is_object``. No rows are dropped."""
    return clean_order_lines(decode_messages(messages, columns), rules)

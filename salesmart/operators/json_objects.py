"""Strict parsing and flattening of JSON documents stored in a string column."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column
from salesmart.schemas import ColumnTypes, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"


def to_struct_ddl(schema: ColumnTypes) -> str:
    """Return the DDL type string for a struct with the schema's fields."""
    return f"struct<{to_ddl(schema)}>"


def quote_numbers(text: ColumnOrName, except_under: Collection[str] = ()) -> Column:
    """Quote the numeric literals in a JSON string, except for the values of the keys in ``except_under``.

    When read as a string, an unquoted ``20000001.0`` is first parsed as a double and becomes ``2.0000001E7``.
    Malformed JSON remains malformed.
    """
    skip_patterns = [r'[^"\d-]++', _STRING_PATTERN]
    if keys := "|".join(map(_json_key_pattern, except_under)):
        skip_patterns[1:1] = [
            rf"{_STRING_PATTERN}(?!\s*+:\s*+[\d-])",
            rf'"(?:{keys})"\s*+:\s*+{_NUMBER_PATTERN}',
        ]
    quoted_text = F.regexp_replace(
        text, rf"\G((?:{'|'.join(skip_patterns)})*+)({_NUMBER_PATTERN})", '$1"$2"'
    )
    # Scanning a document's string literals costs as much as parsing it, so skip documents with nothing to quote.
    return F.when(_may_have_unquoted_number(text, except_under), quoted_text).otherwise(
        as_column(text)
    )


def with_parsed_json(
    df: DataFrame, name: str, text: ColumnOrName, type_name: str
) -> DataFrame:
    """Parse ``text`` into the struct or map column ``name``; null unless it is exactly one complete JSON object.

    On its own, ``from_json`` ignores trailing content after the first value, and returns the same all-null row
    for malformed input as for ``{}``. The text is therefore parsed inside a wrapper object whose last field is only
    reached if the text is well formed. To read numbers as strings, apply :func:`quote_numbers` first.
    """
    wrapped = F.concat(F.lit('{"body":['), name, F.lit('],"closed":true}'))
    schema = f"body array<{type_name}>, closed boolean, suspect string"
    parsed = F.from_json(
        wrapped, schema, STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "suspect"}
    )
    # A generator blocks predicate pushdown, so each document is parsed once however often its fields are referenced.
    parsed_df = df.withColumn(name, as_column(text)).withColumn(
        name, F.explode(F.array(F.when(_keeps_wrapper_array_open(F.col(name)), parsed)))
    )
    # Spark keeps parsing after a type mismatch, but also after some invalid escapes; a second parse tells them apart.
    is_valid = f"{name}.closed AND ({name}.suspect IS NULL OR try_parse_json({name}.suspect) IS NOT NULL)"
    return parsed_df.withColumn(
        name, F.expr(f"IF({is_valid} AND size({name}.body) = 1, {name}.body[0], NULL)")
    )


def flatten_entries(
    df: DataFrame, text: str, path: Sequence[str], key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode the object at ``path`` into one row per entry, with the entry's key and its fields as strings.

    ``fields`` maps output columns to JSON keys. Other input columns are kept.
    """
    documents, entries = _parse_at_path(df, text, path, "map<string,string>")
    return _with_parsed_fields(
        documents.select("*", F.explode(entries).alias(key, "_record")), fields
    )


def flatten_records(
    df: DataFrame,
    text: str,
    path: Sequence[str],
    position_col: str,
    fields: Mapping[str, str],
) -> DataFrame:
    """Explode the array at ``path`` into one row per element, with its 1-based position and its fields as strings.

    ``fields`` maps output columns to JSON keys. Other input columns are kept.
    """
    documents, records = _parse_at_path(df, text, path, "array<string>")
    exploded = documents.select(
        "*", F.posexplode(records).alias(position_col, "_record")
    )
    return _with_parsed_fields(
        exploded.withColumn(position_col, F.col(position_col) + 1), fields
    )


def _may_have_unquoted_number(
    text: ColumnOrName, except_under: Collection[str]
) -> Column:
    """Check whether a number follows a colon, bracket or comma, other than directly after an excluded key.

    This holds for every unquoted number in an object or array. False positives inside strings only cost time.
    """
    not_after_key = "".join(rf'(?<![{{,]"{re.escape(key)}":)' for key in except_under)
    return F.regexp_like(
        text, F.lit(rf"[:\[,](?=\s*+{_NUMBER_PATTERN}){not_after_key}")
    )


def _keeps_wrapper_array_open(text: Column) -> Column:
    """Check that the text doesn't close its wrapper array early. Only text containing ``]`` needs to be parsed.

    The text can't contain its own hash, so the hash is appended as a sentinel that must parse as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return ~text.contains("]") | (F.get_json_object(wrapped, "$[1]") == sentinel)


def _json_key_pattern(key: str) -> str:
    """Build a regex that matches the key with each character either literal or Unicode-escaped."""
    return "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)


def _parse_at_path(
    df: DataFrame, text: str, path: Sequence[str], type_name: str
) -> tuple[DataFrame, Column]:
    value = F.col("_document")
    for key in path:
        value = value[key]
    for key in reversed(path):
        type_name = to_struct_ddl({key: type_name})
    return (
        with_parsed_json(df, "_document", quote_numbers(text), type_name).drop(text),
        value,
    )


def _with_parsed_fields(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract the fields of each record separately, so that a non-object record doesn't null out the others."""
    values = F.json_tuple("_record", *fields.values()).alias(*fields)
    return records.select("*", values).drop("_document", "_record")

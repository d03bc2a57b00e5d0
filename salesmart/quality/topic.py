"""Data quality checks on the order topic: invalid messages, schema drift and offset gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date
from salesmart.functions.numbers import parse_double
from salesmart.functions.text import is_blank
from salesmart.ingest.messages import decode_messages, payload_text
from salesmart.operators.columns import drop_null_keys
from salesmart.operators.joins import lookup_join
from salesmart.operators.json_objects import with_parsed_json
from salesmart.runtime import materialise
from salesmart.schemas import (
    MESSAGE_HEADER_SCHEMA,
    SOURCE_DATE_PATTERNS,
    SOURCE_COLUMNS,
)
from salesmart.sources.files import QuarantineResult, write_with_quarantine
from salesmart.sources.topics import partition_series

_ID_COLUMNS = ("order_id", "customer_id", "product_id")
_AMOUNT_COLUMNS = ("sales", "quantity", "profit")


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add the first ``reason`` cleaning would distort the message's order line in the mart, or null if it is valid."""
    reason = (
        F.when(~F.col("is_object"), "no_object")
        .when(F.greatest(*map(is_blank, _ID_COLUMNS)), "missing_id")
        .when(
            F.isnull(parse_date("order_date", SOURCE_DATE_PATTERNS["order_date"])),
            "bad_date",
        )
        .when(
            F.greatest(*(F.isnull(parse_double(name)) for name in _AMOUNT_COLUMNS)),
            "bad_number",
        )
        .when(parse_double("sales") < 0, "negative_sales")
    )
    return decode_messages(
        messages, [*_ID_COLUMNS, "order_date", *_AMOUNT_COLUMNS]
    ).select(*messages.columns, reason.alias("reason"))


def quarantine_messages(messages: DataFrame, path: str) -> QuarantineResult:
    """Write accepted and rejected messages separately, preserving their raw bytes."""
    return write_with_quarantine(
        with_rejection_reason(messages), F.isnotnull("reason"), path
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count the JSON objects in which each top-level field is present, absent or non-string, per send date."""
    parsed = drop_null_keys(
        with_parsed_json(messages, "fields", payload_text(), "map<string,variant>"),
        "fields",
    )
    exploded = parsed.select(
        F.to_date("sent_at").alias("sent_date"),
        F.posexplode_outer("fields").alias("position", "field_name", "value"),
    )
    # Each object yields exactly one row at position 0 (null if empty), so counting those rows counts the objects.
    field_stats = materialise(
        exploded.groupBy("sent_date", "field_name").agg(
            F.count("*").alias("present_count"),
            F.count_if(~F.schema_of_variant("value").isin("STRING", "VOID")).alias(
                "non_text_count"
            ),
            F.count_if(F.zeroifnull("position") == 0).alias("first_entries"),
        )
    )
    daily_counts = field_stats.groupBy("sent_date").agg(
        F.sum("first_entries").alias("object_count")
    )
    return lookup_join(
        drop_null_keys(field_stats, "field_name"), daily_counts, ["sent_date"]
    ).select(
        "sent_date",
        "field_name",
        F.col("field_name").isin(*SOURCE_COLUMNS).alias("is_expected"),
        "present_count",
        (F.col("object_count") - F.col("present_count")).alias("absent_count"),
        "non_text_count",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps between consecutive messages in each partition, with the send times of both messages."""
    offset_and_time = F.struct("msg_offset", "sent_at")
    return (
        partition_series()
        .with_max_before(
            messages.select(*MESSAGE_HEADER_SCHEMA), "before", offset_and_time
        )
        .filter("msg_offset - 1 > before.msg_offset")
        .selectExpr(
            "topic_partition",
            "before.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - before.msg_offset - 1 AS missing_count",
            "before.sent_at AS sent_before",
            "sent_at AS sent_after",
        )
    )

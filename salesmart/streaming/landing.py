"""Streaming ingestion: publish export lines to the topic and write its messages to the landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salesmart.ingest.cleaning import STANDARD_RULES, CleaningRules
from salesmart.ingest.messages import clean_messages, encode_messages
from salesmart.operators.columns import select_renamed
from salesmart.schemas import SOURCE_NAME_BY_COLUMN
from salesmart.sources.topics import Topic


def publish_lines(
    lines: DataFrame, topic: Topic, producer_id: str = "export"
) -> DataStreamWriter:
    """Publish each line of string fields as one message. Streams that share a topic need distinct producer ids."""
    return encode_messages(lines).writeStream.foreachBatch(
        lambda payloads, batch_id: topic.publish(payloads, f"{producer_id}-{batch_id}")
    )


def land_messages(
    messages: DataFrame,
    path: str,
    rules: CleaningRules = STANDARD_RULES,
    keep: Sequence[str] = (),
) -> DataStreamWriter:
    """Append one cleaned JSON line per message to the landing zone, passing through the ``keep`` columns.

    Spark records each committed batch's files in a metadata log, and readers of the directory see only those.
    """
    column_mapping = {name: name for name in keep} | SOURCE_NAME_BY_COLUMN
    lines = select_renamed(clean_messages(messages, rules=rules), column_mapping)
    return lines.writeStream.format("json").option("path", path)

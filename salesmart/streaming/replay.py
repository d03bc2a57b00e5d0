"""Replay a stored table as a stream, in batches, to rebuild streaming output from an archive."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.operators.joins import lookup_join, measured
from salesmart.sources import folders
from salesmart.sources.topics import DeliveryFolder
from salesmart.streaming.running import run_available


def assign_replay_batches(
    df: DataFrame, arrival_order: Column, num_batches: int, keys: Sequence[str]
) -> DataFrame:
    """Add the 1-based batch number ``instalment`` by splitting each key's ``arrival_order`` range evenly.

    ``arrival_order`` must be an integer. A row exactly on a boundary goes to the earlier batch.
    """
    with_arrival = df.withColumn("_arrival", arrival_order.cast("decimal(20,0)"))
    ranges = with_arrival.groupBy(*keys).agg(
        F.min("_arrival").alias("_first"), F.max("_arrival").alias("_last")
    )
    past_boundary = (
        f"int((_arrival - _first) * {num_batches} > (_last - _first) * {i})"
        for i in range(1, num_batches)
    )
    batch_number = F.expr(" + ".join(["1", *past_boundary]))
    return lookup_join(with_arrival, measured(ranges), keys).select(
        *df.columns, batch_number.alias("instalment")
    )


def assign_message_batches(messages: DataFrame, num_batches: int) -> DataFrame:
    """Assign replay batches, preserving offset order within each topic partition."""
    return assign_replay_batches(
        messages, F.col("msg_offset"), num_batches, ["topic_partition"]
    )


def assign_bar_batches(bars: DataFrame, num_batches: int) -> DataFrame:
    """Assign replay batches, preserving fetch date order within each symbol."""
    return assign_replay_batches(
        bars, F.unix_date(F.to_date("fetched_at")), num_batches, ["symbol"]
    )


def deliver_replay_batches(batches: DataFrame, feed: DeliveryFolder) -> Iterator[int]:
    """Stage all batches in one pass, then publish one to the feed per iteration and yield its number."""
    staging_path = feed.incoming("instalments")
    batches.write.parquet(staging_path, partitionBy="instalment")
    partition_values = (
        name.partition("instalment=")[2]
        for name in folders.list_child_names(feed.spark, staging_path)
    )
    for batch_number in sorted(int(value) for value in partition_values if value):
        feed.accept(
            f"{staging_path}/instalment={batch_number}", f"instalment-{batch_number}"
        )
        yield batch_number


def replay(
    batches: DataFrame,
    feed: DeliveryFolder,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
) -> None:
    """Run a streaming job over the batches, stopping after each and restarting from its checkpoint."""
    writer = build_writer(feed.stream())
    for _ in deliver_replay_batches(batches, feed):
        run_available(writer, checkpoint)

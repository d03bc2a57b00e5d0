"""Document sharding that balances shard sizes in bytes and co-locates linked documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.label_propagation import partition_graph
from salesmart.llm.prefix_sums import add_prefix_sum
from salesmart.llm.rows import digest, join_source_rows, row_key, text_or_empty
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import write_scratch_table


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_passes: int = 10,
) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from :func:`plan_shards`, overwriting any columns with those names."""
    return join_source_rows(
        plan_shards(docs, num_shards, links, max_passes).select(
            "row_key", "shard", "slot"
        ),
        docs,
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write sharded documents to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def plan_shards(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_passes: int = 10,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a shard using balanced label propagation.

    Rows with identical text are linked, as are the id pairs in ``links`` (e.g. citations). A group that exceeds a
    shard's available capacity is split. No shard exceeds the mean size by more than the largest document.

    Returns ``row_key``, ``doc_id``, ``size`` (the text's UTF-8 bytes plus a separator), the ``carry`` expressions,
    ``shard`` and ``slot``. Slots are consecutive from 0 within each shard, in a deterministic pseudo-random order.

    Null text is treated as empty, with size 1. Each duplicate row gets its own slot. Null ids are passed through,
    and links to null or unknown ids are ignored. Empty input gives empty output. A text larger than the target shard
    size is not split. Other columns, regardless of name, only contribute to the row key.
    """
    text = text_or_empty("text")
    size = (F.octet_length(text).cast("bigint") + 1).alias("size")
    doc_sizes = write_scratch_table(
        docs.select(
            row_key(docs), "doc_id", size, *carry, digest(text).alias("text_key")
        ),
        "sizes",
    )
    nodes = write_scratch_table(
        rank_rows(doc_sizes, ["text_key", "doc_id", "row_key"], "node"), "nodes"
    )

    # Connect duplicate texts in a star around their first row, which needs only one edge per duplicate.
    text_groups = nodes.groupBy("text_key").agg(
        F.min("node").alias("hub"), F.count("*").alias("copies")
    )
    hubs = write_scratch_table(text_groups.filter("copies > 1").drop("copies"), "hubs")
    edges = lookup_join(
        nodes.select("text_key", "node"), hubs, ["text_key"], "inner"
    ).select("node", "hub")
    if links is not None:
        edges = edges.union(_map_links_to_nodes(links, nodes))

    assignments = partition_graph(
        nodes.select("node", "size"), edges, num_shards, max_passes
    ).select("node", "shard")
    slots = add_prefix_sum(
        assignments, "slot", F.lit(1), ["shard"], [F.xxhash64("node", "shard"), "node"]
    )
    return nodes.join(slots, "node").drop("node", "text_key")


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Convert document id pairs to graph edges, using the lowest-numbered node for each id."""
    first_nodes = nodes.groupBy("doc_id").agg(F.min("node"))
    links = links.toDF("one_id", "other_id")
    for endpoint in ("one", "other"):
        links = lookup_join(
            links,
            first_nodes.toDF(f"{endpoint}_id", endpoint),
            [f"{endpoint}_id"],
            "inner",
        )
    return links.select("one", "other")

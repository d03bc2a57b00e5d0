import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart.llm.label_propagation import partition_graph
from salesmart.llm.sharding import plan_shards, shard_documents, write_shards
from tests.llm.support import (
    collect_by_id,
    documents,
    create_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, create_df, collect_sorted_rows, settings

EDGE_SCHEMA = {"one": "bigint", "other": "bigint"}


def assert_shards_balanced_and_contiguous(plan_rows, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in plan_rows:
        shard_sizes[row.shard] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) == set(range(num_shards))
    assert max(shard_sizes.values()) <= shard_sizes.total() / num_shards + max(
        row["size"] for row in plan_rows
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_plan_colocates_duplicates_and_is_deterministic(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "é" * int(rng.lognormvariate(4, 1)) for i in range(600)]
    texts += [text for text in texts[:40] for _ in range(rng.randint(1, 4))]
    plan_df = plan_shards(create_documents_from_texts(spark, texts), 6)
    assert_shards_balanced_and_contiguous(plan_df.collect(), 6)
    assert collect_by_id(plan_df, "size") == {
        doc_id: len(text.encode()) + 1 for doc_id, text in enumerate(texts)
    }
    assert (
        len(
            {
                (texts[doc_id], shard)
                for doc_id, shard in collect_by_id(plan_df, "shard").items()
            }
        )
        == 600
    )
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_shards(create_documents_from_texts(spark, texts).coalesce(1), 6)
    )


def test_oversized_group_is_split_across_shards(spark):
    with settings(spark, NO_BROADCAST):
        plan_rows = plan_shards(
            create_documents_from_texts(
                spark, ["same"] * 500 + [f"{i:04}" for i in range(300)]
            ),
            8,
        ).collect()
    assert_shards_balanced_and_contiguous(plan_rows, 8)
    assert (
        len(plan_rows) == 800
        and max(Counter(row.shard for row in plan_rows if row.doc_id < 500).values())
        >= 90
    )


def test_label_propagation_reduces_edge_cut_with_shards_at_capacity(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(3)
    ]
    nodes_df = spark.range(400).selectExpr("id AS node", "1L AS size")
    edges_df = create_df(spark, EDGE_SCHEMA, edges)

    def count_cut_edges(num_iterations):
        shard_by_node = collect_by_id(
            partition_graph(nodes_df, edges_df, 4, num_iterations), "shard", "node"
        )
        assert (
            len(shard_by_node) == 400
            and max(Counter(shard_by_node.values()).values()) <= 101
        )
        return sum(shard_by_node[src] != shard_by_node[dst] for src, dst in edges)

    assert count_cut_edges(4) < 0.5 * count_cut_edges(0)


def test_edge_case_rows_get_unique_slots_and_linked_documents_are_colocated(spark):
    rows = [
        (1, "twin"),
        (1, "twin"),
        (None, None),
        (2, ""),
        (3, "x" * 500_000),
        (4, "cites"),
        (5, "cited"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    edges_df = create_df(
        spark, EDGE_SCHEMA, [(4, 5), (5, 4), (4, 4), (4, None), (4, 99)]
    )
    sharded_df = shard_documents(
        docs_df.withColumn("shard", F.lit("old")), 16, edges_df
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    assert sharded_df.select("shard", "slot").distinct().count() == len(rows)
    shard_by_id = collect_by_id(sharded_df, "shard")
    assert shard_by_id[4] == shard_by_id[5] and shard_by_id[None] == shard_by_id[2]


def test_shard_plan_handles_single_shard_and_empty_input(spark):
    assert collect_sorted_rows(
        plan_shards(create_documents_from_texts(spark, ["a", "b", "b"]), 1).select(
            "shard", "slot"
        )
    ) == [(0, 0), (0, 1), (0, 2)]
    assert plan_shards(documents(spark, []), 4).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(90).selectExpr("int(id % 2) AS shard", "44 - id DIV 2 AS slot"),
        f"{tmp_path}/out",
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(45))

import random
from collections import Counter

import pytest

from salesmart.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    round_robin_weights,
    weights_from_table,
    mix_sources,
    plan_mix,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import NO_BROADCAST, create_df, collect_sorted_rows, settings

SOURCE_SCHEMA = {"source": "string", "source_size": "bigint", "weight": "double"}
MIX = MixConfig(round_robin_weights([5, 2, 1]))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = ["B"] * 8 + ["a"] * 300 + ["b"] * 60 + ["é"] * 90 + [None] * 40
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources_df = create_df(
        spark,
        SOURCE_SCHEMA,
        [("a", 10, 5.0), ("b", 100, 2.0), ("c", 890, 1.0), ("d", 0, 5.0)],
    )
    assert collect_sorted_rows(allocate_capped_targets(sources_df, 1.0, 3)) == [
        ("a", 10, 30),
        ("b", 100, 300),
        ("c", 890, 670),
        ("d", 0, 0),
    ]


def test_targets_are_capped_when_budget_exceeds_total_capacity(spark):
    sources_df = create_df(
        spark,
        SOURCE_SCHEMA,
        [("a", 10, 1.0), ("b", 20, 9.0), ("c", 70, None), ("d", 5, -1.0)],
    )
    assert [
        row[2]
        for row in collect_sorted_rows(allocate_capped_targets(sources_df, 1.0, 2))
    ] == [20, 40, 0, 0]


def test_each_source_is_within_one_document_of_its_target(spark, corpus):
    with settings(spark, NO_BROADCAST):
        plan = plan_mix(documents(spark, corpus), MIX).collect()
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(
        sum(len(text.split()) for _, text, _ in corpus)
    )
    assert {row.source for row in plan if row.target == 3 * row.source_size} == {
        "B",
        "é",
    }
    assert [targets["a"], targets[None]] == pytest.approx([2 * targets["b"]] * 2)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = target / source_rows[0].source_size
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row["size"] for row in source_rows) - target) < max(
            row["size"] for row in source_rows
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, corpus):
    docs = documents(spark, corpus)
    plan = collect_sorted_rows(plan_mix(docs, MIX))
    assert plan == collect_sorted_rows(plan_mix(docs.coalesce(1), MIX))
    assert plan != collect_sorted_rows(plan_mix(docs, MixConfig(MIX.weighting, seed=1)))


def test_edge_case_rows_are_emitted_as_planned(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c\u00a0d\x0be", "x"),
        (2, None, "x"),
        (3, "", "silent"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, "w " * 200_000, None), (5, "a", "unlisted")])
    )
    weights_df = create_df(
        spark,
        {"source": "string", "weight": "double"},
        [("x", 1.0), ("silent", 1.0), (None, 1.0)],
    )
    mixed_df = mix_sources(docs, MixConfig(weights_from_table(weights_df), budget=5.0))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 6,
        None: 3,
        2: 3,
        4: 3,
    }
    assert set(collect_sorted_rows(mixed_df)) <= set(collect_sorted_rows(docs))


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MIX).isEmpty()

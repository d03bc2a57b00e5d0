"""Tests for row digests, prefix sums and span helpers."""

import random
import re
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from salesmart.llm import bloom
from salesmart.llm.arrays import iter_batch_slices
from salesmart.llm.linking import SpanningForest
from salesmart.llm.optimise import minimise
from salesmart.llm.prefix_sums import add_prefix_sum
from salesmart.llm.rows import join_source_rows, row_key, anti_join_rows
from salesmart.llm.spans import find_matches, redact
from salesmart.operators.joins import can_broadcast
from salesmart.runtime import write_scratch_table
from tests.llm.support import (
    collect_by_id,
    reference_connected_components,
    create_documents_from_texts,
)
from tests.support import (
    NO_BROADCAST,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
)


def test_only_identical_rows_share_a_row_key(spark):
    df = spark.sql(
        """VALUES ('a', NULL, array(1, NULL), map('k', 1)), (NULL, 'a', array(1, NULL), map('k', 1)),
        ('a', NULL, array(NULL, 1), map('k', 1)), ('a', NULL, array(1, NULL), map('k', 2)),
        ('a', '', array(1, NULL), map('k', 1)), ('a', NULL, array(1, NULL), map('k', 1))"""
    )
    assert df.select(row_key(df)).distinct().count() == 5


def test_join_raises_when_source_rows_change_between_reads(spark):
    before_df = create_documents_from_texts(spark, ["old"])
    after_df = create_documents_from_texts(spark, ["new"])
    with pytest.raises(SparkRuntimeException, match="read again"):
        join_source_rows(before_df.select(row_key(before_df)), after_df).collect()


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + [None, None, "rare"]), position, rng.randint(0, 9))
        for position in range(600)
    ]
    df = create_df(spark, {"group": "string", "place": "int", "amount": "bigint"}, rows)
    expected = {}
    for group in ("hot", None, "rare"):
        group_rows = [row for row in rows if row[0] == group]
        expected |= dict(
            zip(
                (row[1] for row in group_rows),
                accumulate((row[2] for row in group_rows), initial=0),
            )
        )
    assert (
        collect_by_id(
            add_prefix_sum(df, "before", "amount", ["group"], ["place"]),
            "before",
            "place",
        )
        == expected
    )


def test_prefix_sums_preserve_decimal_scale(spark):
    df = spark.range(9).selectExpr(
        "id", "0 AS group", "CAST(0.000000000001 AS decimal(18, 12)) AS amount"
    )
    result_df = add_prefix_sum(df, "before", "amount", ["group"], ["id"])
    assert collect_by_id(result_df, "before", "id") == {
        i: Decimal(i).scaleb(-12) for i in range(9)
    }


def test_match_offsets_count_code_points(spark):
    texts = ["12 é😀 345😀6", "", "none", "7" * 3, " ".join(map(str, range(70)))]
    matches_by_id = collect_by_id(
        create_documents_from_texts(spark, texts).withColumn(
            "found", find_matches(F.col("text"), "[0-9]+")
        ),
        "found",
    )
    for doc_id, text in enumerate(texts):
        expected = [(match[0], *match.span()) for match in re.finditer("[0-9]+", text)]
        assert [
            (match["value"], match["start"], match["end"])
            for match in matches_by_id[doc_id]
        ] == expected
    assert (matches_by_id[0][1]["before"], matches_by_id[0][1]["after"]) == (
        " é😀 ",
        "😀",
    )


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        (
            "😀bcdefghij",
            [
                ("late", 8, 10),
                ("outer", 1, 5),
                ("inner", 2, 3),
                ("tail", 4, 6),
                ("next", 6, 7),
            ],
        ),
        ("whole", [("all", 0, 5)]),
        ("untouched", []),
        (None, []),
    ]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    redacted = collect_sorted_rows(df.select(redact(F.col("text"), F.col("spans"))))
    assert redacted == [
        (None,),
        ("[all]",),
        ("untouched",),
        ("😀[outer][next]h[late]",),
    ]


def test_batch_slices_cover_every_row_once():
    assert list(iter_batch_slices(np.array([3, 3, 50, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(iter_batch_slices(np.array([], int), 5)) == []


def test_spanning_forest_matches_reference_connected_components():
    rng = np.random.default_rng(0)
    left = rng.permutation(90)[:60]
    right = rng.permutation(90)[:60]
    rows, columns = rng.integers(0, 60, (2, 70))
    forest = SpanningForest(left, right)
    forest.link(rows[:30], columns[:30])
    forest.link(rows[30:], columns[30:])
    roots = reference_connected_components(
        range(90), zip(left[rows].tolist(), right[columns].tolist())
    )
    edges = forest.edges().to_pydict()
    assert dict(zip(edges["node"], edges["parent"])) == {
        node: root for node, root in roots.items() if node != root
    }


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(50, 6)) * [1, 10, 100, 1, 0.1, 5]
    targets = rng.normal(size=50)

    def loss(weights):
        residuals = inputs @ weights - targets
        return residuals @ residuals, 2 * residuals @ inputs

    assert minimise(loss, np.zeros(6), tolerance=1e-14) == pytest.approx(
        np.linalg.lstsq(inputs, targets)[0], abs=1e-5
    )


def test_join_source_rows_emits_one_row_per_decision(spark):
    docs = create_documents_from_texts(spark, ["kept twice", "dropped"])
    decisions_df = docs.filter("doc_id = 0").select(
        row_key(docs), F.explode(F.lit(["x", "y"])).alias("source")
    )
    assert collect_sorted_rows(join_source_rows(decisions_df, docs)) == [
        (0, "kept twice", "x"),
        (0, "kept twice", "y"),
    ]


def test_highly_compressed_texts_are_not_broadcast(spark):
    docs = write_scratch_table(
        spark.range(200).selectExpr(
            "id", "concat(id, repeat(' again', 20000)) AS text"
        ),
        "copies",
    )
    joined_df = join_source_rows(docs.select(row_key(docs)), docs)
    assert can_broadcast(docs) and "Broadcast" not in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df.select("id")) == [(i,) for i in range(200)]


@pytest.mark.parametrize("filter_bytes", [64, bloom.MAX_FILTER_BYTES])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    df = spark.range(1000).selectExpr("least(id, 700) AS id")
    with settings(spark, NO_BROADCAST):
        result_df = anti_join_rows(df, df.filter("id % 7 = 0").select(row_key(df)))
    assert collect_sorted_rows(result_df) == [(i,) for i in range(700) if i % 7]

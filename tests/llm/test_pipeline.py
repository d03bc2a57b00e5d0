"""Test the pipeline on synthetic documents with injected low-quality text, duplicates and benchmark contamination."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.corpus_folder import is_held_out, train_corpus_quality_model
from salesmart.runtime import write_scratch_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_clean_text,
    generate_junk_text,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, collect_sorted_rows

CLEAN_DOCS = [
    (doc_id, generate_clean_text(doc_id), ["a", "b", None][doc_id % 3])
    for doc_id in range(150)
]
JUNK_DOCS = [(doc_id, generate_junk_text(doc_id), "a") for doc_id in range(150, 210)]
LABELS = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + JUNK_DOCS]
BENCHMARK_ITEM = generate_sentence(30, "benchmark")


def write_corpus_folder(folder, docs, labels):
    tables = {
        "documents": create_arrow_table(DOCUMENT_SCHEMA, docs),
        "labels": create_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        "benchmark": create_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(0, BENCHMARK_ITEM), (None, None)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_clean_text(999, lines=4000)
    empty_docs = [(300, None, "a"), (301, "", "b")]
    duplicates = [
        CLEAN_DOCS[0],
        (302, CLEAN_DOCS[1][1], "a"),
        (304, f"{long_text} More.", "b"),
    ]
    contaminated = [(305, f"{generate_clean_text(305)}\n{BENCHMARK_ITEM}", "a")]
    edge_cases = [(303, long_text, "b"), (None, generate_clean_text(306), None)]
    docs = with_conflicting_columns(
        documents(
            spark,
            CLEAN_DOCS
            + JUNK_DOCS
            + empty_docs
            + duplicates
            + contaminated
            + edge_cases,
        )
    )
    folder = write_corpus_folder(tmp_path, [], [*LABELS, (None, 1), (300, None)])

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_scratch_table(
                stage(spark, outputs[-1] if outputs else docs, folder), name
            )
        )
    assert [output.columns for output in outputs] == [docs.columns] * 4 + [
        [*docs.columns, "shard", "slot"]
    ]
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(collect_sorted_rows(output.select(*DOCUMENT_SCHEMA)))
        for output in outputs
    )
    assert filtered == Counter(CLEAN_DOCS + edge_cases + contaminated + duplicates)
    assert deduplicated == Counter(CLEAN_DOCS + edge_cases + contaminated)
    assert decontaminated == Counter(CLEAN_DOCS + edge_cases)
    assert set(mixed) < set(decontaminated) and {
        mixed[row] for row in CLEAN_DOCS if row[2] == "a"
    } == {3}
    assert (
        sharded == mixed
        and outputs[-1].select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_corpus_folder(tmp_path, [], []))
    assert (
        sharded_df.columns == [*DOCUMENT_SCHEMA, "shard", "slot"]
        and sharded_df.isEmpty()
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = documents(spark, CLEAN_DOCS + JUNK_DOCS)
    held_out_ids = set(
        docs.filter(is_held_out()).agg(F.collect_list("doc_id")).first()[0]
    )
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_ids)) for doc_id, quality in LABELS
    ]
    baseline_model, flipped_model = (
        train_corpus_quality_model(docs, write_corpus_folder(tmp_path, [], labels))
        for labels in (LABELS, flipped_labels)
    )
    assert held_out_ids and baseline_model.weights == pytest.approx(
        flipped_model.weights
    )

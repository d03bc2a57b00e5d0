"""PII detection tests. All names, numbers and addresses in this file are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.pii import estimate_reliabilities, detect_pii, train_span_classifier
from salesmart.llm.pii_labelers import STRICT_PATTERNS
from tests.llm.plain import plain_personal_data
from tests.llm.support import (
    collect_by_id,
    documents,
    create_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def collect_pii_spans(spark, texts):
    docs = create_documents_from_texts(spark, texts)
    spans_by_id = collect_by_id(
        detect_pii(docs, train_span_classifier(docs)), "personal_data"
    )
    return [
        [tuple(span.values()) for span in spans_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_strict_patterns_match_reference_scan(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "1.2",
        "0255.",
        "256",
        "+",
        "+49 ",
        "(30)",
        "-",
        " ",
        "_",
        "é😀",
    ]
    texts = [
        "".join(rng.choices([*fragments, "%", "12345", "4111 1111-1111 1111"], k=40))
        for _ in range(1500)
    ]
    expected = list(map(plain_personal_data, texts))
    assert {span[0] for spans in expected for span in spans} == set(STRICT_PATTERNS)
    assert [
        [span for span in spans if span[0] in STRICT_PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ] == expected


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    y_true = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < reliabilities, y_true, -y_true) * (
        rng.random((40_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    base_rates, estimated = estimate_reliabilities(
        np.ones((len(patterns), 1)), patterns, counts
    )
    assert estimated == pytest.approx(
        reliabilities, abs=0.02
    ) and base_rates == pytest.approx([0.3], abs=0.02)


def test_classifier_flags_only_spans_supported_by_labelers(spark):
    positive_cases = {
        "Please write to Dr. Maria Schneider about it.": ("name", "Maria Schneider"),
        "and so said John Smith, twice.": ("name", "John Smith"),
        "Call me at (415) 555-0134 today.": ("local_phone", "(415) 555-0134"),
        "Or phone +1 (415) 555-0134.": ("phone", "+1 (415) 555-0134"),
        "It came from 192.168.10.25 again.": ("ip", "192.168.10.25"),
        "Their ssn is 123-45-6789.": ("ssn", "123-45-6789"),
        "The tenant lives at 12 Maple Street now.": ("address", "12 Maple Street"),
        "Contact: kim [at] example [dot] org": (
            "spelled_email",
            "kim [at] example [dot] org",
        ),
    }
    negative_cases = [
        "Licensed under the Apache License, as in New York.",
        "Loud Loud Loud words",
        "It ships with part 415-555-0134 inside.",
        "From 2021-04-05 to 000-00-0000.",
        "There were 12 Angry Jurors there.",
    ]
    texts = [*positive_cases, *negative_cases] * 20
    scanned = zip(texts, collect_pii_spans(spark, texts))
    detected = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in scanned
    ]
    assert (
        detected
        == ([[span] for span in positive_cases.values()] + [[]] * len(negative_cases))
        * 20
    )


def test_labeler_reliability_drops_when_other_labelers_disagree(spark):
    def estimate_cue_reliability(prefix):
        docs = create_documents_from_texts(
            spark, [f"{prefix} kim@example.com, {prefix} 4111111111111111"] * 200
        )
        return train_span_classifier(docs).reliabilities["cue"]

    assert (
        estimate_cue_reliability("order")
        < 0.6
        < 0.9
        < estimate_cue_reliability("email card")
    )


def test_long_runs_and_many_matches_are_fully_scanned(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@b" + ".c" * 100_000,
        "Aa " * 100_000,
        "+1" + "(" * 300_000,
    ]
    for text, spans in zip(
        runs, collect_pii_spans(spark, [f"{run} / x@y.org" for run in runs])
    ):
        assert spans[-1] == ("email", len(text) + 3, len(text) + 10)
    dense_pii_text = "x@y.org 10.0.0.1, " * 10_000
    assert collect_pii_spans(spark, [dense_pii_text]) == [
        plain_personal_data(dense_pii_text)
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (None, "x@y.org"), (None, "x@y.org")])
    )
    untrained_model = train_span_classifier(documents(spark, []))
    scanned_df = detect_pii(docs.withColumn("personal_data", F.lit(0)), untrained_model)
    assert scanned_df.columns == [*docs.columns, "personal_data"]
    counts = Counter(
        (row.doc_id, len(row.personal_data)) for row in scanned_df.collect()
    )
    assert counts == {(1, 0): 1, (2, 0): 1, (None, 1): 2}
    assert detect_pii(documents(spark, []), untrained_model).isEmpty()


def test_query_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange",
        get_query_plan(detect_pii(docs, train_span_classifier(docs))),
    )

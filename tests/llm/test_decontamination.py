import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import bloom
from salesmart.llm.decontamination import drop_contaminated, flag_contaminated
from salesmart.llm.spaced_seeds import SeedScheme
from tests.llm.plain import reference_overlap
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_words,
    create_documents_from_texts,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, create_df, collect_sorted_rows, settings


def benchmark(spark, rows):
    return create_df(spark, {"item_id": "bigint", "text": "string"}, rows)


def collect_overlaps(spark, texts, items):
    overlaps_by_id = collect_by_id(
        flag_contaminated(
            create_documents_from_texts(spark, texts),
            benchmark(spark, list(enumerate(items))),
        ),
        "overlaps",
    )
    return [
        [tuple(overlap.values()) for overlap in overlaps_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_default_masks_are_lossless():
    assert SeedScheme().is_lossless()
    assert (
        not SeedScheme(masks=("#######",)).is_lossless()
        and not SeedScheme(substitutions=3).is_lossless()
    )


@pytest.mark.parametrize("filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_overlaps_match_brute_force_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    rng = random.Random(7)
    items = [
        generate_sentence(length, length) for length in (5, 7, 10, 11, 12, 13, 20, 35)
    ] + ["la " * 15]
    texts = []
    for seed in range(150):
        # Synthetic contamination: passages with random word substitutions, some truncated at the start.
        substitution_rate, start = rng.choice([0, 0.1, 0.2, 0.3]), rng.choice([0, 0, 2])
        passage = [
            word if rng.random() >= substitution_rate else "other"
            for word in rng.choice(items).split()[start:]
        ]
        texts.append(
            " ".join(
                generate_words(seed % 3 * 4, seed + 100)
                + passage
                + generate_words(seed % 2 * 5, -seed)
            )
        )
    expected = [
        [
            (item_id, *span)
            for item_id, item in enumerate(items)
            if (span := reference_overlap(text, item))
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 120
    with settings(spark, NO_BROADCAST):
        assert collect_overlaps(spark, texts, items) == expected


def test_detects_passage_at_end_of_long_text_despite_case_punctuation_and_substitutions(
    spark,
):
    words = generate_words(13, 1)
    perturbed = [
        word.upper() + "," if i not in (4, 9) else "«other»\n"
        for i, word in enumerate(words)
    ]
    assert collect_overlaps(
        spark, ["pad " * 250_000 + " ".join(perturbed)], [" ".join(words)]
    ) == [[(0, 250_000, 250_013)]]


def test_overlaps_do_not_cross_document_boundaries(spark):
    words = generate_words(16, 2)
    docs = (
        create_documents_from_texts(spark, [" ".join(words[:8]), " ".join(words[8:])])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        drop_contaminated(docs, benchmark(spark, [(0, " ".join(words))])).count() == 2
    )


def test_handles_edge_case_rows(spark):
    item = generate_sentence(20, 1)
    clean_rows = [(None, None, None), (1, "", None), (2, "fine", "a"), (2, "fine", "a")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (2, item), (None, item), (None, item)])
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(None, item), (None, item), (1, None), (2, "")])
    )
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert (
        decontaminated_df.columns == docs.columns
        and [row[:3] for row in collect_sorted_rows(decontaminated_df)] == clean_rows
    )
    flagged_df = flag_contaminated(docs.withColumn("overlaps", F.lit(0)), benchmark_df)
    assert sorted(len(row.overlaps) for row in flagged_df.collect()) == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_from_texts(spark, [generate_sentence(20, 1)]),
            benchmark(spark, []),
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(0, generate_sentence(20, 1))])
    ).isEmpty()

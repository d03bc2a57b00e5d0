import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.llm.gray_index import GrayIndex, gray_rank
from salesmart.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.llm.plain import hamming_distance, plain_fingerprint, signed
from tests.llm.support import (
    documents,
    generate_words,
    reference_connected_components,
    create_documents_from_texts,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, create_df, collect_sorted_rows, settings


def create_codes_df(spark, codes):
    return create_df(spark, {"code": "bigint"}, [(code,) for code in codes])


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "É a b c",
        "é a\u00a0b c",
        "a b " * 40_000,
        "x y z\x1cw",
    ]
    for seed in range(8):
        words = generate_words(300, seed)
        for _ in range(8):
            words[rng.randrange(300)] = "edited"
            texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(*(fingerprints[doc_id] for doc_id in pair)) <= 2
    ]
    assert (
        sum(
            fingerprints[left_id] != fingerprints[right_id]
            for left_id, right_id in similar_pairs
        )
        > 10
    )
    roots = reference_connected_components(range(len(texts)), similar_pairs)
    with settings(spark, NO_BROADCAST):
        assert collect_sorted_rows(
            group_by_simhash(create_documents_from_texts(spark, texts))
        ) == [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in roots]


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 2**40 + 5, 2**63 - 1, 2**63, 2**64 - 1]
    codes = [signed(rank ^ rank >> 1) for rank in ranks]
    assert [
        row.code
        for row in create_codes_df(spark, codes[::-1])
        .orderBy(gray_rank(F.col("code")))
        .collect()
    ] == codes


@pytest.mark.parametrize(
    "index",
    [GrayIndex(2, page_size=7, branches=5), GrayIndex(4, page_size=100), GrayIndex(0)],
)
def test_index_connected_components_match_brute_force(spark, index):
    rng = random.Random(index.max_distance)
    codes = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        bits_to_flip = rng.sample(range(64), rng.randint(1, index.max_distance + 2))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in bits_to_flip))
    codes = set(map(signed, codes))
    similar_pairs = [
        pair
        for pair in combinations(codes, 2)
        if hamming_distance(*pair) <= index.max_distance
    ]
    assert reference_connected_components(
        codes, collect_sorted_rows(index.links(create_codes_df(spark, codes)))
    ) == reference_connected_components(codes, similar_pairs)


def test_internal_nodes_prune_most_page_pairs(spark):
    rng = random.Random(1)
    index = GrayIndex(2, page_size=16)
    pages_df = index.pages(
        create_codes_df(spark, [signed(rng.getrandbits(64)) for _ in range(8000)])
    )
    assert index.close_pages(pages_df).count() < 5 * pages_df.count()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_sentence(50, 1)
    text_b = generate_sentence(50, 2)
    rows = [
        (7, text_a, "b"),
        (3, text_a.upper(), "a"),
        (3, text_a.upper(), "a"),
        (None, text_a),
        (None, text_b),
        (9, ""),
        (8, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:3] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, text_b, None),
        (3, text_a.upper(), "a"),
        (8, None, None),
    ]


def test_grouping_preserves_duplicate_rows_and_null_ids(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, ""), (4, None), (4, None)])
    )
    assert collect_sorted_rows(group_by_simhash(docs_df)) == [
        (None, 0, 4),
        (4, 0, 4),
        (4, 0, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(documents(spark, [])).isEmpty()

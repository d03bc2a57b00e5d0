from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.crf import (
    LinearChainCrf,
    negative_log_likelihood,
    add_neighbour_features,
)
from salesmart.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_clean_text,
    generate_junk_text,
    create_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

OFFSETS = np.array([0, 4, 4, 5, 10])


def labels(spark, rows):
    return create_df(spark, {"doc_id": "bigint", "quality": "int"}, rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_clean_text(seed) if seed % 4 else generate_junk_text(seed)
        for seed in range(200)
    ]
    return train_quality_model(
        create_documents_from_texts(spark, texts),
        labels(spark, [(seed, min(1, seed % 4)) for seed in range(200)]),
    )


def enumerate_label_sequences(emissions, transitions):
    """Return all label sequences for one chain and their probabilities."""
    paths = np.array(list(product((0, 1), repeat=len(emissions))), int)
    weights = np.exp(
        paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(10, 2))
    crf = LinearChainCrf(
        np.zeros(2), np.ones(2), rng.normal(size=7), rng.normal(size=(2, 2))
    )
    emissions = add_neighbour_features(features, OFFSETS) @ crf.weights
    chains = [
        enumerate_label_sequences(emissions[start:end], crf.transitions)
        for start, end in pairwise(OFFSETS)
    ]
    assert crf.marginals(features, OFFSETS) == pytest.approx(
        np.concatenate([probs @ paths for paths, probs in chains])
    )


def test_likelihood_matches_enumeration_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(10, 3))
    y_true = rng.integers(0, 2, 10)
    parameters = rng.normal(size=7)
    loss, gradient = negative_log_likelihood(parameters, inputs, y_true, OFFSETS)
    expected = 0
    for start, end in pairwise(OFFSETS):
        paths, probs = enumerate_label_sequences(
            inputs[start:end] @ parameters[:3], parameters[3:].reshape(2, 2)
        )
        expected -= np.log(probs[(paths == y_true[start:end]).all(axis=1)].item())
    perturbed_losses = [
        negative_log_likelihood(parameters + step, inputs, y_true, OFFSETS)[0]
        for step in np.eye(7) * 1e-7
    ]
    assert loss == pytest.approx(expected) and gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) * 1e7, abs=1e-4
    )


def test_neighbour_features_do_not_cross_document_boundaries():
    assert add_neighbour_features(
        np.arange(3.0)[:, None], np.array([0, 2, 3])
    ).tolist() == [
        [0, 0, 1, 1],
        [1, 0, 1, 1],
        [2, 2, 2, 1],
    ]


def test_classifies_unseen_documents(spark, model):
    texts = [
        generate_clean_text(seed) if seed % 2 else generate_junk_text(seed)
        for seed in range(1000, 1060)
    ]
    scores = collect_by_id(
        score_quality(create_documents_from_texts(spark, texts), model), "score"
    )
    assert all(abs(score - doc_id % 2) < 0.1 for doc_id, score in scores.items())


def test_long_mixed_document_score_matches_clean_text_fraction(spark, model):
    clean_text = generate_clean_text(1, lines=3000)
    junk_text = generate_junk_text(1, lines=6000)
    score = collect_by_id(
        score_quality(
            create_documents_from_texts(spark, [f"{clean_text}\n{junk_text}"]), model
        ),
        "score",
    )[0]
    assert score == pytest.approx(
        len(clean_text) / (len(clean_text) + len(junk_text)), abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (None, generate_clean_text(5)),
            (None, generate_clean_text(5)),
        ],
    )
    docs = with_conflicting_columns(docs).withColumn("score", F.lit("old"))
    assert [
        round(row[0])
        for row in collect_sorted_rows(score_quality(docs, model).select("score"))
    ] == [0, 0, 0, 1, 1]
    assert collect_sorted_rows(
        drop_low_quality(docs, model, 0.3)
    ) == collect_sorted_rows(docs.filter("doc_id IS NULL"))
    assert score_quality(documents(spark, []), model).isEmpty()


def test_training_ignores_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "Some text."), (None, "More text."), (2, None)])
    )
    untrained_model = train_quality_model(
        docs, labels(spark, [(1, None), (1, 7), (None, 1), (2, 1), (99, 0)])
    )
    assert collect_by_id(score_quality(docs, untrained_model), "score") == {
        1: 0.5,
        None: 0.5,
        2: 0,
    }


def test_bounded_training_sample_is_invariant_to_partitioning_and_duplicates(spark):
    docs = create_documents_from_texts(
        spark,
        [
            generate_clean_text(seed) if seed % 2 else generate_junk_text(seed)
            for seed in range(60)
        ],
    )
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(60)])
    baseline_model, duplicates_model = (
        train_quality_model(df, labels_df, 20, 50)
        for df in (docs, docs.union(docs).coalesce(1))
    )
    assert (
        baseline_model.weights.tolist()
        == duplicates_model.weights.tolist()
        != train_quality_model(docs, labels_df).weights.tolist()
    )

"""PII detection using weak supervision, with no labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates each labeler's
reliability from their agreement (Dawid and Skene, 1979), and the resulting soft labels train a logistic span
classifier (Ratner et al., "Data Programming", 2016).

All text processing uses built-in Spark functions. Both models are fitted to corpus-wide counts of the distinct
(kind, votes, shape) combinations, so the training data size is bounded by the labelers, not by the corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.gazetteers import Gazetteer
from salesmart.llm.optimise import minimise, sigmoid
from salesmart.llm.pii_labelers import (
    KINDS,
    LABELERS,
    SHAPES,
    STRICT_PATTERNS,
    apply_labelers,
    extract_shape_features,
    find_candidates,
)
from salesmart.llm.rows import text_or_empty
from salesmart.llm.spans import let, span

# Pseudo-counts for the prior on labeler reliability: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
# Clip the estimates so that no labeler is perfect or worse than chance, and votes can always outweigh a base rate.
_RELIABILITY_RANGE = (0.55, 0.99)
_BASE_RATE_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier. ``weights`` holds log-odds for ``KINDS``, ``LABELERS`` and ``SHAPES``, in order."""

    gazetteer: Gazetteer
    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def probability(self, candidate: Column) -> Column:
        kind_flags = F.array(*((candidate.kind == kind).cast("int") for kind in KINDS))
        features = F.concat(kind_flags, candidate.votes, candidate.shape)
        terms = F.zip_with(
            features,
            F.lit(list(self.weights)),
            lambda feature, weight: feature * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in each full text, ordered by ``KINDS`` and then by start.

    Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are always reported;
    malformed ones never are. The classifier also detects spelled-out e-mail addresses, local phone numbers, social
    security numbers, street addresses and names. Spans of different kinds may overlap; ``spans.redact`` masks them.

    Null and empty texts have no spans, and runtime is roughly linear in text length. Rows are processed
    independently, so duplicate rows get identical results and empty input gives empty output. An existing
    ``personal_data`` column is overwritten; all other columns are preserved.
    """

    def should_report(candidate: Column) -> Column:
        is_well_formed = candidate.votes[LABELERS.index("format")] == 1
        meets_threshold = classifier.probability(candidate) >= min_probability
        return F.when(candidate.kind.isin(*STRICT_PATTERNS), is_well_formed).otherwise(
            meets_threshold
        )

    detected = F.filter(
        _label_candidates(text_col, classifier.gazetteer), should_report
    )
    return docs.withColumn(
        "personal_data",
        F.transform(detected, lambda candidate: span(candidate.kind, candidate)),
    )


def train_span_classifier(
    docs: DataFrame, gazetteer: Gazetteer = Gazetteer(), text_col: str = "text"
) -> SpanClassifier:
    """Fit the classifier to the votes on all candidate spans. With no candidates, all labelers get equal weight."""
    groups = (
        docs.select(F.inline_outer(_label_candidates(text_col, gazetteer)))
        .groupBy("kind", "votes", "shape")
        .count()
    )
    groups = sorted(row for row in groups.collect() if row.kind)
    counts = np.array([row["count"] for row in groups], float)
    kinds = np.array(
        [[row.kind == kind for kind in KINDS] for row in groups], float
    ).reshape(-1, len(KINDS))
    votes = np.array([row.votes for row in groups], float).reshape(-1, len(LABELERS))
    shapes = np.array([row.shape for row in groups], float).reshape(-1, len(SHAPES))

    base_rates, reliabilities = estimate_reliabilities(kinds, votes, counts)
    features = np.hstack([kinds, votes, shapes])
    label_model = np.concatenate(
        [_log_odds(base_rates), _log_odds(reliabilities), np.zeros(len(SHAPES))]
    )
    weights = _fit_logistic(
        features, sigmoid(features @ label_model), counts, label_model
    )
    return SpanClassifier(
        gazetteer, dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.tolist())
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, num_iter: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each kind's base rate and each labeler's reliability (accuracy) by expectation-maximisation.

    Each row of ``kinds`` is one-hot, each row of ``votes`` holds 1, -1 or 0 per labeler, and ``counts`` gives the
    number of candidates each row represents. Labeler errors are assumed to be independent.
    """
    base_rates = np.full(kinds.shape[1], 0.5)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(num_iter):
        positives = counts * sigmoid(
            kinds @ _log_odds(base_rates) + votes @ _log_odds(reliabilities)
        )
        correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        reliabilities = np.clip(
            (correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE
        )
        base_rates = np.clip(
            (positives @ kinds + 1) / (counts @ kinds + 2), *_BASE_RATE_RANGE
        )
    return base_rates, reliabilities


def _fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to each row's most likely label, weighted by the label model's confidence.

    Low-confidence candidates contribute little and are classified using patterns learned from high-confidence
    ones. L2 regularisation keeps a weight at its prior when the corpus has no evidence for it.
    """
    signs = np.sign(soft_labels - 0.5)
    sample_weights = counts * np.abs(2 * soft_labels - 1)

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (features @ weights)
        prior_delta = weights - prior
        loss = (
            sample_weights @ np.logaddexp(0, -margins)
            + _PRIOR_VOTES * (prior_delta @ prior_delta) / 2
        )
        return (
            loss,
            _PRIOR_VOTES * prior_delta
            - (sample_weights * signs * sigmoid(-margins)) @ features,
        )

    return minimise(loss_fn, prior)


def _label_candidates(text_col: str, gazetteer: Gazetteer) -> Column:
    """Return the candidate spans, each with ``votes`` and ``shape`` fields."""
    return F.transform(
        let(text_or_empty(text_col), find_candidates),
        lambda candidate: span(candidate.kind, candidate)
        .withField("votes", apply_labelers(candidate, gazetteer))
        .withField("shape", extract_shape_features(candidate)),
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))

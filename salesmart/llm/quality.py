"""Document quality scoring based on the fraction of text in high-quality lines.

Line features are extracted in Spark. A conditional random field (CRF) labels each line good or bad from its own and
its neighbours' features. A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import flatten, lengths_to_offsets, iter_batch_slices
from salesmart.llm.crf import LinearChainCrf, fit_crf
from salesmart.llm.rows import text_or_empty
from salesmart.llm.spans import let

FEATURES = (
    "log_length",
    "log_word_length",
    "capitals",
    "digits",
    "symbols",
    "repeated_words",
    "stutters",
    "ends_sentence",
    "starts_capital",
)

_LINES_PER_BATCH = 100_000

# Smoothing terms added to the ratio denominators, so that one unusual word in a short line is weak evidence.
_PRIOR_CHARACTERS, _PRIOR_WORDS = 40, 8

# One in this many training documents is concatenated with the next. Long chains are split only to speed up training.
_DOCUMENTS_PER_SPLICE = 16
_MAX_CHAIN_LINES = 128


def score_quality(
    docs: DataFrame, model: LinearChainCrf, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 (higher is better), computed from the full text and no other column.

    Blank lines are ignored, and null, empty or blank texts score 0. Rows are scored independently, so duplicates
    score the same and empty input gives empty output. An existing ``score`` is overwritten; other columns are kept.
    """
    # Spark can't evaluate a Python UDF whose argument has nested lambdas. The explode keeps them in separate operators.
    features_df = docs.withColumn(
        "score", F.explode(F.array(extract_line_features(text_col)))
    )
    return features_df.withColumn("score", _quality_score("score", model))


def drop_low_quality(
    docs: DataFrame, model: LinearChainCrf, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the unmodified rows whose :func:`score_quality` score is at least ``min_score``."""
    packed = docs.select(
        F.struct("*").alias("row"), text_or_empty(text_col).alias("text")
    )
    return (
        score_quality(packed, model).filter(F.col("score") >= min_score).select("row.*")
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 200_000,
) -> LinearChainCrf:
    """Train the CRF on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a deterministic random sample of at most ``max_documents`` labelled documents and at most
    ``max_lines`` lines, taken evenly across those documents. Each line inherits its document's label. Some
    documents are concatenated so that the CRF also sees transitions between good and bad text.

    Other label values and null ids are ignored. Conflicting labels resolve to the minimum, and rows are deduplicated.
    With no training data, the model predicts 0.5 for every line.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("good"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sample = F.broadcast(matched_labels.orderBy("draw", "doc_id").limit(max_documents))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").distinct()
    lines = texts.select(
        "draw",
        "good",
        F.posexplode_outer(extract_line_features("text")).alias("line_no", "features"),
    )
    lines = (
        lines.filter("line_no IS NOT NULL")
        .orderBy("line_no", "draw", "features")
        .limit(max_lines)
    )
    lines = lines.toArrow().sort_by([("draw", "ascending"), ("line_no", "ascending")])

    features = flatten(lines["features"].combine_chunks())[0].reshape(-1, len(FEATURES))
    chain_starts = np.delete(
        np.flatnonzero(lines["line_no"].to_numpy() == 0),
        np.s_[1::_DOCUMENTS_PER_SPLICE],
    )
    offsets = np.union1d(
        chain_starts, [*range(0, len(features), _MAX_CHAIN_LINES), len(features)]
    )
    return fit_crf(features, lines["good"].to_numpy(), offsets)


def extract_line_features(text_col: str) -> Column:
    """Return a vector of ``FEATURES`` for each non-blank line."""
    lines = F.filter(
        F.split(text_or_empty(text_col), "\n"), lambda line: line.rlike(r"\S")
    )
    return F.transform(
        lines,
        lambda line: let(
            F.regexp_extract_all(line, F.lit(r"\S+"), 0),
            lambda words: _build_feature_array(line, words),
        ),
    )


def _build_feature_array(line: Column, words: Column) -> Column:
    length, word_count = F.length(line), F.size(words)

    def sqrt_char_ratio(pattern: str) -> Column:
        """Return the square root of the smoothed match ratio. The root separates small ratios from zero."""
        return F.sqrt(
            F.regexp_count(line, F.lit(pattern)) / (length + _PRIOR_CHARACTERS)
        )

    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    features = {
        "log_length": F.log(length),
        "log_word_length": F.log(length / word_count),
        "capitals": sqrt_char_ratio(r"\p{Lu}"),
        "digits": sqrt_char_ratio("[0-9]"),
        "symbols": sqrt_char_ratio(r"[!#-&*+/<=>@\[-`{-~]"),
        "repeated_words": (word_count - F.size(F.array_distinct(words)))
        / (word_count + _PRIOR_WORDS),
        "stutters": F.size(consecutive_repeats) / (word_count + _PRIOR_WORDS),
        "ends_sentence": F.right(line, F.lit(3)).rlike(r"""[.?!]["')]?\s*\z"""),
        "starts_capital": line.rlike(r"\A\s*+\p{Lu}"),
    }
    return F.array(*(features[name].cast("double") for name in FEATURES))


def _quality_score(features_col: str, model: LinearChainCrf) -> Column:
    @F.arrow_udf("double")
    def score_documents(doc_features: pa.Array) -> pa.Array:
        line_counts = doc_features.value_lengths().to_numpy()
        scores = np.zeros(len(doc_features))
        for batch_slice in iter_batch_slices(line_counts, _LINES_PER_BATCH):
            features = flatten(doc_features[batch_slice].flatten())[0].reshape(
                -1, len(FEATURES)
            )
            scores[batch_slice] = _weighted_marginals(
                features, line_counts[batch_slice], model
            )
        return pa.array(scores)

    return score_documents(features_col)


def _weighted_marginals(
    features: np.ndarray, line_counts: np.ndarray, model: LinearChainCrf
) -> np.ndarray:
    lengths = np.exp(features[:, FEATURES.index("log_length")])
    good_lengths = lengths * model.marginals(features, lengths_to_offsets(line_counts))
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    good_chars, total_chars = (
        np.bincount(doc_indices, weights, len(line_counts))
        for weights in (good_lengths, lengths)
    )
    return good_chars / np.maximum(total_chars, 1)

"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected copy count: the source's target divided by its size. A prefix sum
of these counts, shifted by one random offset, gives each document an interval. The document is emitted once per
integer in its interval (Madow, "On the Theory of Systematic Sampling, II", 1949).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.prefix_sums import add_prefix_sum
from salesmart.llm.rows import join_source_rows, row_key, text_or_empty
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import write_scratch_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Takes one row per ``source`` with its ``source_size``, and adds ``weight``.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so the sample doesn't depend on partition boundaries.
_COPY_COUNT_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is the output size as a fraction of total words. ``max_repeats`` caps each source's sampling rate."""

    weighting: Weighting
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up each ``weight`` in a table with one row per ``source``. Unlisted sources count as zero weight."""
    return lambda sources: lookup_join(
        sources, weights.select("source", "weight"), ["source"], null_safe=True
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign the weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_rows(sources, [F.asc_nulls_last("source")], "position")
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each input row unchanged as many times as :func:`plan_mix` specifies."""
    repeated_keys = F.explode(F.array_repeat("row_key", F.col("copies").cast("int")))
    return join_source_rows(
        plan_mix(docs, config).select(repeated_keys.alias("row_key")), docs
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each (``doc_id``, ``text``, ``source``) row.

    Returns ``row_key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``, which
    is the source's sampling rate rounded down or up. Documents are sorted by size, so a source's sampled word count
    differs from its target by less than its longest document. The result depends on the seed, but not on partitioning.

    Null and empty texts have size 0, and a source with no words gets no copies. A null source forms its own group,
    and null ids are preserved. Duplicate rows are sampled separately, and ties in size are broken by a hash of the
    id. Long texts are not truncated. Empty input gives empty output. Other columns, whatever their names, only
    contribute to the row key.
    """
    word_count = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    doc_sizes = write_scratch_table(
        docs.select(row_key(docs), "doc_id", "source", word_count.alias("size")),
        "sizes",
    )
    sources = config.weighting(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_capped_targets(sources, config.budget, config.max_repeats)
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _COPY_COUNT_TYPE
    )
    with_rates = lookup_join(
        doc_sizes,
        targets.withColumn("expected", sampling_rate),
        ["source"],
        null_safe=True,
    )

    sort_keys = ["size", F.xxhash64(F.lit(config.seed), "doc_id"), "row_key"]
    with_offsets = add_prefix_sum(
        with_rates, "expected_before", "expected", ["source"], sort_keys
    )
    start = F.col("expected_before") + _random_offset(config.seed)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("bigint")
    return with_offsets.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def allocate_capped_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess by weight until no source exceeds its cap.

    Returns ``source``, ``source_size`` and ``target``. Null and negative weights count as 0. If all sources with
    a positive weight reach their caps, the targets sum to less than the budget.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = write_scratch_table(
        sources.select("source", "source_size", weight.alias("weight")), "sources"
    )
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    previous_capped_count = None
    while True:
        is_capped = cap < F.col("weight") * words_per_weight
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == previous_capped_count or not uncapped_weight:
            target = F.least(cap.cast("double"), F.col("weight") * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        previous_capped_count = capped_count


def _random_offset(seed: int) -> Column:
    """Return a deterministic pseudo-random offset in [0, 1) for each source."""
    scale = 10**12
    return (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(scale)) / scale).cast(
        _COPY_COUNT_TYPE
    )

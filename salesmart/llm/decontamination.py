"""Detect benchmark contamination in training documents, allowing for some word substitutions.

Documents and benchmark items are joined on spaced seeds, and each hit is verified by comparing the surrounding
words. A Bloom filter of the benchmark seeds removes nearly all corpus seeds before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.bloom import build_bloom_filter
from salesmart.llm.rows import annotate_rows, row_key, anti_join_rows
from salesmart.llm.spaced_seeds import SeedScheme, hash_seeds
from salesmart.llm.spans import let
from salesmart.operators.joins import lookup_join
from salesmart.runtime import write_scratch_table, working_tables


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Add or replace ``overlaps``: the :func:`find_overlaps` results sorted by ``item_id``, empty for clean rows."""
    overlap = F.struct("item_id", "start_word", "end_word")
    overlaps_by_row = find_overlaps(docs, benchmark, scheme).groupBy("row_key")
    flagged = annotate_rows(
        docs,
        overlaps_by_row.agg(F.sort_array(F.collect_list(overlap)).alias("overlaps")),
    )
    return flagged.withColumn("overlaps", F.coalesce("overlaps", F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the rows matched by :func:`find_overlaps` and return the rest unchanged."""
    return anti_join_rows(docs, find_overlaps(docs, benchmark, scheme))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Find overlaps between document ``text`` and a benchmark with ``item_id`` and ``text`` columns.

    Returns ``row_key``, ``item_id``, and the span from the first to the last overlapping word of the document:
    ``start_word`` (zero-based) and ``end_word`` (exclusive). Case and punctuation are ignored. Items shorter than
    the required number of matching words per window must match in full, and items shorter than every mask are ignored.

    Null and empty texts never match, and long texts are searched in full. Duplicate rows on either side count
    once, and a null ``item_id`` is treated as a regular ID. If either input is empty, so is the result. Other
    columns, whatever their names, only affect the row key.
    """
    with working_tables(docs.sparkSession, "seeds") as store:
        benchmark_seeds = hash_seeds(benchmark, F.col("item_id"), scheme)
        min_matches = (
            F.least("length", F.lit(scheme.window - scheme.substitutions))
            .cast("int")
            .alias("needed")
        )
        # Deduplicate contexts to avoid join fan-out between repetitive items and repetitive documents.
        benchmark_seeds = store(
            benchmark_seeds.select(
                "seed", "item_id", min_matches, F.col("context").alias("item_context")
            ).distinct()
        )
        doc_seeds = store(
            hash_seeds(
                docs, row_key(docs), scheme, build_bloom_filter(benchmark_seeds, "seed")
            ).drop("length")
        )

        matches = lookup_join(doc_seeds, benchmark_seeds, ["seed"], "inner").withColumn(
            "agreed", _overlap_span(scheme)
        )
        context_start = F.col("position") - scheme.lead
        spans = matches.groupBy("row_key", "item_id").agg(
            F.min(context_start + F.col("agreed.first")).alias("start_word"),
            F.max(context_start + F.col("agreed.last") + 1).alias("end_word"),
        )
        return write_scratch_table(spans.filter("start_word IS NOT NULL"), "overlaps")


def _overlap_span(scheme: SeedScheme) -> Column:
    """Return the ``first`` and ``last`` overlapping positions in a hit's context, or nulls if there is no overlap."""

    def compute_span(positions: Column) -> Column:
        end_positions = F.slice(positions, F.col("needed"), F.size(positions))
        spans = F.zip_with(
            positions,
            end_positions,
            lambda first, last: F.struct(first.alias("first"), last.alias("last")),
        )
        return let(
            F.filter(spans, lambda span: span.last - span.first < scheme.window),
            lambda valid_spans: F.struct(
                F.array_min(valid_spans.first).alias("first"),
                F.array_max(valid_spans.last).alias("last"),
            ),
        )

    match_positions = F.transform(
        "context",
        lambda word, i: F.when((word != 0) & (word == F.col("item_context")[i]), i),
    )
    return let(F.array_compact(match_positions), compute_span)

"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and the benchmark.
Its output is written to Parquet and read back by the next stage, so losing an executor recomputes at most one stage.

Every stage processes the full text, accepts null ids and sources, passes extra columns through regardless of their
names, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.corpus_folder import (
    MIN_QUALITY,
    NUM_SHARDS,
    SOURCE_MIX_CONFIG,
    train_corpus_quality_model,
    read_corpus_table,
)
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.mixing import mix_sources
from salesmart.llm.quality import drop_low_quality
from salesmart.llm.sharding import shard_documents, write_shards
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.runtime import write_scratch_table, working_tables
from salesmart.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    return drop_low_quality(docs, train_corpus_quality_model(docs, sf_dir), MIN_QUALITY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their id."""
    return mix_sources(docs, SOURCE_MIX_CONFIG)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Each copy of a repeated document gets its own slot."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents. Only the final stage's table is retained after the call."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with working_tables(spark, "stages") as materialise_stage:
        for _, stage in intermediate_stages:
            docs = materialise_stage(stage(spark, docs, sf_dir))
        return write_scratch_table(final_stage(spark, docs, sf_dir), final_name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Take raw documents to training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the documents, labels and benchmark tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    arguments = parser.parse_args(argv)
    write_shards(run(build_session(), arguments.data), arguments.output)


if __name__ == "__main__":
    main()

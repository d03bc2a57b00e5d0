"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

import os
import zlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import corpus_folder
from salesmart.llm.arrays import flatten
from salesmart.llm.boilerplate import remove_boilerplate
from salesmart.llm.corpus_folder import (
    is_held_out,
    train_corpus_quality_model,
    read_corpus_table,
)
from salesmart.llm.decontamination import flag_contaminated
from salesmart.llm.embedding_dedup import link_embeddings
from salesmart.llm.mixing import plan_mix
from salesmart.llm.pii import detect_pii, train_span_classifier
from salesmart.llm.pii_labelers import STRICT_PATTERNS
from salesmart.llm.quality import score_quality
from salesmart.llm.rows import text_or_empty
from salesmart.llm.secret_scan import PATTERN_KINDS, scan_secrets
from salesmart.llm.sharding import plan_shards
from salesmart.llm.simhash import group_by_simhash
from salesmart.llm.spans import format_spans
from salesmart.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    with_stream_offsets,
    write_token_files,
)
from salesmart.runtime import new_scratch_path


def mix_corpus_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights of 5, 2 and 1, and report the word count sampled from each document."""
    plan = plan_mix(
        _read_documents(spark, data_dir, "source"), corpus_folder.SOURCE_MIX_CONFIG
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def scan_corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking strings in each document."""
    return _build_span_report(
        scan_secrets(_read_documents(spark, data_dir)), "secrets", PATTERN_KINDS
    )


def dedupe_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.93, and mark each group's minimum id as kept."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), corpus_folder.MIN_COSINE
    )


def store_corpus_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids as ORC, then read the files back to report each document's offset, length and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], corpus_folder.TOKENIZER_FILE
    )
    tokenizer_config = TokenizerConfig(
        tokenizer_file, corpus_folder.EOS_TOKEN_ID, by_word=True
    )
    output_dir = new_scratch_path(spark, "token_files")
    write_token_files(_read_documents(spark, data_dir), output_dir, tokenizer_config)
    checksums = (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", _ids_checksum("token_ids"))
        .drop("token_ids")
    )
    return with_stream_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards balanced by byte size, co-locating identical texts.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard requires a full reassignment.
    """
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    plan = plan_shards(
        _read_documents(spark, data_dir), corpus_folder.NUM_SHARDS, carry=[checksum]
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, listing overlaps as ``item:start_word:end_word``."""
    flagged = flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    locations = F.transform(
        "overlaps",
        lambda span: F.concat_ws(":", span.item_id, span.start_word, span.end_word),
    )
    return flagged.select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size("overlaps").cast("bigint").alias("n_items"),
        F.array_join(locations, ",").alias("overlaps"),
    )


def strip_corpus_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(
        _read_documents(spark, data_dir, "source"), corpus_folder.BOILERPLATE_MIN_SITES
    )
    return cleaned.select(
        "doc_id", F.size("removed_lines").cast("bigint").alias("n_removed"), "text"
    )


def scan_corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate labeler reliability from the corpus, and report the PII in each document."""
    docs = _read_documents(spark, data_dir)
    return _build_span_report(
        detect_pii(docs, train_span_classifier(docs)),
        "personal_data",
        list(STRICT_PATTERNS),
    )


def score_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(docs, train_corpus_quality_model(docs, data_dir))
    predicted = (F.col("score") >= corpus_folder.MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _build_span_report(
    scanned: DataFrame, spans_column: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the fixed-pattern spans, which are model-independent, plus the full span list."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_column)).alias("spans"),
    )


def _ids_checksum(ids_column: str) -> Column:
    """Compute the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten(id_lists)
        values = values.astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32(ids_column)

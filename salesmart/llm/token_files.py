"""Token ids stored as ORC: one row per document, sorted by ascending ``doc_id`` within and across files.

Ids and list lengths use ORC's integer run-length encoding. Each stripe can be read by a separate task. Row
indexes and Bloom filters on ``doc_id`` let predicate pushdown skip files, stripes and row groups.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrays import iter_batch_slices
from salesmart.llm.rows import text_or_empty
from salesmart.llm.tokenizing import TextEncoder, WordEncoder
from salesmart.operators.ranking import rank_rows
from salesmart.runtime import write_scratch_table

# ``text_hash`` breaks ties between rows with the same id, and detects whether a text has changed since it was encoded.
TOKEN_FILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_tokens bigint, token_ids array<int>"
)

_MIB = 1024 * 1024
_TEXT_BYTES_PER_BATCH = 8 * _MIB


@dataclass(frozen=True)
class TokenizerConfig:
    """The path of a ``tokenizers`` JSON file on the driver, and the end-of-document token id.

    Set ``by_word`` for an uncased byte-level BPE that drops whitespace and uses an end-of-word suffix. Each distinct
    word is then encoded once, which produces the same ids many times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class OrcWriteConfig:
    text_bytes_per_file: int = 128 * _MIB
    stripe_bytes: int = 16 * _MIB
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig,
    orc_config: OrcWriteConfig = OrcWriteConfig(),
) -> None:
    """Tokenize each ``text`` and write the token ids with their ``doc_id`` to a new directory.

    A null or empty text yields only the end id, and texts are never truncated. Null ids sort last, and duplicate
    rows are preserved. Empty input produces a directory that reads back as empty. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    worker_state = sc.broadcast(
        {
            "definition": Path(tokenizer_config.tokenizer_file).read_text(
                encoding="utf-8"
            )
        }
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in worker_state.value:
            encoder_cls = WordEncoder if tokenizer_config.by_word else TextEncoder
            worker_state.value["encoder"] = encoder_cls(
                worker_state.value["definition"], tokenizer_config.end_id
            )
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
            ):
                ids = worker_state.value["encoder"].encode(batch["text"][batch_slice])
                with_counts = (
                    batch[batch_slice]
                    .drop_columns("text")
                    .append_column("n_tokens", ids.value_lengths().cast("int64"))
                )
                yield with_counts.append_column("token_ids", ids)

    text = text_or_empty("text")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_files = max(
        sc.defaultParallelism, math.ceil(text_bytes / orc_config.text_bytes_per_file)
    )
    # Sort before encoding, as texts are smaller than their ids. Salt with the input partition id to spread duplicates.
    partitioned = texts.withColumn("split", F.spark_partition_id()).repartitionByRange(
        num_files, *_file_sort_order(), "split"
    )
    sorted_texts = partitioned.drop("split").sortWithinPartitions(*_file_sort_order())
    encoded = sorted_texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        encode_batches, TOKEN_FILE_SCHEMA
    )
    encoded.write.options(**orc_config.options()).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files. Spark splits them at stripe boundaries and pushes ``doc_id`` filters down to their indexes."""
    return spark.read.schema(TOKEN_FILE_SCHEMA).orc(path)


def with_stream_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, each row's offset in the token stream. Drop ``token_ids`` first, since this sorts the rows."""
    ranked = rank_rows(
        write_scratch_table(df, "token_counts"),
        _file_sort_order(),
        "position",
        {"end": "n_tokens"},
    )
    return ranked.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "position", "end"
    )


def _file_sort_order() -> list:
    return [F.asc_nulls_last("doc_id"), "text_hash"]

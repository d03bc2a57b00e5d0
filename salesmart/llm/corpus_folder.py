"""Access to the corpus tables in a data directory, and configuration for the built-in jobs that process them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.data_folder import table_path
from salesmart.llm.crf import LinearChainCrf
from salesmart.llm.mixing import MixConfig, round_robin_weights
from salesmart.llm.quality import train_quality_model

SOURCE_MIX_CONFIG = MixConfig(round_robin_weights([5, 2, 1]), budget=1.0, max_repeats=3)
MIN_COSINE = 0.93
MIN_QUALITY = 0.3
BOILERPLATE_MIN_SITES = 10
NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_corpus_quality_model(docs: DataFrame, data_dir: str) -> LinearChainCrf:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )

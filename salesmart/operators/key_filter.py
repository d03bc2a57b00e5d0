"""A distributed Bloom filter, stored as a table of 64-bit words so that it never has to fit on one machine.

All of a key's bits fall in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
Building the filter therefore takes one aggregation, and probing it takes one join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join

# These settings give a false positive rate of about 0.1%.
FILTER_BITS_PER_KEY = 24
NUM_HASH_FUNCTIONS = 7


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on a key column as rows of ``word_no`` and ``bits``; ``word_count`` is the filter's size."""
    key_count = df.agg(F.approx_count_distinct(key)).first()[0]
    word_count = key_count * FILTER_BITS_PER_KEY // 64 + 1
    words = df.groupBy(_word_index(key, word_count).alias("word_no")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return words.withColumn("word_count", F.lit(word_count).cast("bigint"))


def with_might_contain(
    df: DataFrame, name: str, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Add a boolean column that is true for keys in the filter and, apart from rare false positives, no others."""
    first_word = bloom_filter.first()
    if first_word is None:
        return df.withColumn(name, F.lit(False))
    hashed_df = df.withColumns(
        {"word_no": _word_index(key, first_word.word_count), "key_bits": _bit_mask(key)}
    )
    joined_df = lookup_join(
        hashed_df, bloom_filter.select("word_no", "bits"), ["word_no"]
    )
    return joined_df.select(
        *df.columns, F.expr("coalesce(bits, 0) & key_bits = key_bits").alias(name)
    )


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask, using 6-bit slices of a second hash as bit positions within the word."""
    positions = (
        f"int(shiftright(xxhash64({key}, 1), {6 * index}) & 63)"
        for index in range(NUM_HASH_FUNCTIONS)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))

"""A size-capped Bloom filter for pre-filtering rows before a join. False positives never affect the join result."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column

# Exceeding the filter's capacity only raises the false positive rate, so more rows reach the join.
MAX_FILTER_BYTES = 64 * 1024 * 1024

# These settings give a false positive rate of about one in two million.
_BITS_PER_HASH, _PROBES = 64, 6


def build_bloom_filter(df: DataFrame, hash_col: ColumnOrName) -> np.ndarray:
    """Build a Bloom filter, stored as 64-bit words, from uniformly distributed 64-bit hashes. Scans ``df`` twice."""
    num_bits = min(
        1 << max(6, (df.count() * _BITS_PER_HASH).bit_length()), MAX_FILTER_BYTES * 8
    )
    probe_exprs = (
        f"((hash & 4294967295) + {probe} * shiftrightunsigned(hash, 32)) % {num_bits}"
        for probe in range(_PROBES)
    )
    bit_indices = df.select(as_column(hash_col).alias("hash")).selectExpr(
        f"explode(array({', '.join(probe_exprs)})) AS place"
    )
    nonzero_words = (
        bit_indices.groupBy(F.expr("place DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset.view(np.uint64)


def might_contain(df: DataFrame, hash_col: Column) -> Column:
    """Return a predicate that tests whether another DataFrame's hashes occur in ``df``, with rare false positives."""
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        build_bloom_filter(df, hash_col)
    )

    @F.arrow_udf("boolean")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(hashes.to_numpy(), broadcast_filter.value)] = True
        return pa.array(mask)

    return passes_filter(hash_col)


def probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of hashes the filter may contain. Each probe checks only those that passed the previous one."""
    indices = np.arange(len(hashes))
    hashes = hashes.view(np.uint64)
    for probe in range(_PROBES):
        bit_indices = (hashes + probe * (hashes >> 32)) & (len(bitset) * 64 - 1)
        matches = np.flatnonzero(
            bitset.take((bit_indices >> 6).view(np.int64)) >> (bit_indices & 63) & 1
            == 1
        )
        indices = indices[matches]
        hashes = hashes[matches]
    return indices

"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.gray_index import GrayIndex
from salesmart.llm.linking import with_component_id
from salesmart.llm.rows import join_source_rows, row_key, text_or_empty
from salesmart.operators.joins import lookup_join
from salesmart.runtime import write_scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Largest batch size that can't overflow the 16-bit counters used to sum the hash bits.
_HASHES_PER_BATCH = 2**16 - 1


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows by linking fingerprints within a Hamming distance of ``max_distance``.

    Returns each row's ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id``, the minimum id in its
    connected component. Each distinct fingerprint is indexed once, no matter how many rows share it.

    Null, empty and blank texts get fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows get identical results, and ``component_id`` is null only if all ids in the component are null.
    Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    fingerprints = write_scratch_table(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node")),
        "fingerprints",
    )
    components = _find_components(fingerprints, F.col("doc_id"), max_distance)
    return lookup_join(fingerprints, components, ["node"]).select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`group_by_simhash` cluster, choosing the lowest id (nulls last)."""
    sort_key = F.struct(
        F.isnull("doc_id").alias("has_no_id"), "doc_id", row_key(docs)
    ).alias("standing")
    fingerprints = docs.select(
        sort_key, fingerprint("text", shingle_words).alias("node")
    )
    components = _find_components(fingerprints, F.col("standing"), max_distance)
    return join_source_rows(
        components.filter("least_id = component_id").select("least_id.row_key"), docs
    )


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Lowercasing and whitespace tokenisation are ASCII-only. A text with too few words is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text.as_py().lower().split(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return simhash(text_or_empty(text_col).cast("binary"))


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes), "little", signed=True
    )


def _find_components(
    fingerprints: DataFrame, id_col: Column, max_distance: int
) -> DataFrame:
    """For each distinct fingerprint in ``node``, return the minimum ``id_col`` of its rows and of its component."""
    nodes = write_scratch_table(
        fingerprints.groupBy("node").agg(F.min(id_col).alias("least_id")),
        "distinct_fingerprints",
    )
    edges = GrayIndex(max_distance).links(nodes.select(F.col("node").alias("code")))
    return with_component_id(nodes, edges)

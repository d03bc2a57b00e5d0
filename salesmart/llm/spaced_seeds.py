"""Spaced seeds: hashes of word sequences under fixed masks with wildcard positions.

See Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.arrays import to_list_array, flatten, iter_batch_slices
from salesmart.llm.bloom import probe_bloom_filter
from salesmart.llm.rows import text_or_empty

_SEED_SCHEMA = "position bigint, length bigint, seed bigint, context array<int>"
_WORDS_PER_BATCH = 100_000


@dataclass(frozen=True)
class SeedScheme:
    """Seed settings. Texts overlap if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed word and ``-`` an ignored one. For any two substitutions in 13 words, at least
    one default mask can be placed to avoid both. Validate other settings with :meth:`is_lossless`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))

    def is_lossless(self) -> bool:
        """Check whether every overlap is guaranteed to share at least one seed."""
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        mismatch_sets = combinations(range(self.window), self.substitutions)
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in mismatch_sets
        )


def hash_words(text_col: str) -> Column:
    """Return a case-insensitive hash of each alphanumeric token."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text_col)), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def hash_seeds(
    texts: DataFrame,
    key: Column,
    scheme: SeedScheme,
    bloom_filter: np.ndarray | None = None,
) -> DataFrame:
    """Return one row per seed of each ``text``, with ``key`` as the first column, filtered by ``bloom_filter`` if set.

    Each row has the seed's ``position`` and the text's ``length`` in words, the ``seed`` hash, and a ``context``:
    truncated hashes of all words that a window containing the seed can cover, zero-padded past the ends of the text.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["words"].value_lengths().to_numpy(), _WORDS_PER_BATCH
            ):
                yield from _generate_seeds(
                    batch[batch_slice], scheme, broadcast_filter.value
                )

    word_hashes = texts.select(key, hash_words("text").alias("words"))
    return word_hashes.mapInArrow(
        hash_partition,
        StructType([word_hashes.schema[0], *StructType.fromDDL(_SEED_SCHEMA)]),
    )


def _generate_seeds(
    batch: pa.RecordBatch, scheme: SeedScheme, bloom_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    word_hashes, offsets = flatten(batch["words"])
    context_offsets = np.arange(-scheme.lead, scheme.window)

    def build_seed_batch(
        positions: np.ndarray, row_indices: np.ndarray, seeds: np.ndarray
    ) -> pa.RecordBatch:
        text_starts = offsets[row_indices]
        text_ends = offsets[row_indices + 1]
        context_positions = positions[:, None] + context_offsets
        in_bounds = (context_positions >= text_starts[:, None]) & (
            context_positions < text_ends[:, None]
        )
        contexts = np.where(
            in_bounds,
            word_hashes.take(context_positions, mode="clip").astype(np.int32) | 1,
            0,
        )
        columns = {
            batch.schema.names[0]: batch[0].take(row_indices),
            "position": positions - text_starts,
            "length": text_ends - text_starts,
            "seed": seeds[positions].view(np.int64),
            "context": to_list_array(
                contexts.ravel(), np.arange(len(positions) + 1) * len(context_offsets)
            ),
        }
        return pa.record_batch(columns)

    for mask_index, mask in enumerate(scheme.masks):
        seeds = _masked_hashes(word_hashes.view(np.uint64), mask, mask_index)
        positions = (
            np.arange(len(seeds))
            if bloom_filter is None
            else probe_bloom_filter(seeds, bloom_filter)
        )
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        valid_indices = np.flatnonzero(
            positions + len(mask) <= offsets[row_indices + 1]
        )
        # Emit in chunks, since a single long text can have any number of hits.
        for start in range(0, len(valid_indices), _WORDS_PER_BATCH):
            chunk = valid_indices[start : start + _WORDS_PER_BATCH]
            yield build_seed_batch(positions[chunk], row_indices[chunk], seeds)


def _masked_hashes(word_hashes: np.ndarray, mask: str, mask_index: int) -> np.ndarray:
    """Compute a polynomial hash (mod 2**64) of the mask index and the words the mask selects at each position."""
    seeds = np.full(max(0, len(word_hashes) - len(mask) + 1), mask_index, np.uint64)
    for offset in _hashed_offsets(mask):
        seeds *= np.uint64(0x9E3779B97F4A7C15)
        seeds += word_hashes[offset : offset + len(seeds)]
    return seeds


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]

"""In-page levels of the Gray-order index. Each task builds and traverses them for two pages at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salesmart.llm.linking import SpanningForest

_BRANCHING_FACTOR = 4


@dataclass(frozen=True)
class PageMatcher:
    """Matches codes within Hamming distance ``max_distance`` whose leading ``segment_bits`` bits are equal."""

    max_distance: int
    segment_bits: int

    def link_pages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of matching codes for each (``tree``, ``left_codes``, ``right_codes``) row."""
        for batch in batches:
            for tree, *pages in zip(
                batch["tree"].to_pylist(), batch["left_codes"], batch["right_codes"]
            ):
                left, right = (page.values.to_numpy().view(np.uint64) for page in pages)
                forest = SpanningForest(
                    *(
                        _rotate_right(page, tree * self.segment_bits)
                        for page in (left, right)
                    )
                )
                forest.link(*self.close_codes(left, right))
                yield forest.edges()

    def close_codes(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all matching pairs by traversing both pages' trees down to the individual codes."""
        page_size = max(len(left), len(right))
        left_nodes, right_nodes = np.zeros((2, 1), np.int32)
        compared_bits = np.zeros(1, np.uint64)
        distances = np.zeros(1, np.uint8)
        child_offsets = np.arange(_BRANCHING_FACTOR, dtype=np.int32)
        for (left_patterns, left_masks), (right_patterns, right_masks) in zip(
            _build_tree_levels(left, page_size), _build_tree_levels(right, page_size)
        ):
            rows = left_nodes[:, None] * _BRANCHING_FACTOR + child_offsets
            columns = right_nodes[:, None] * _BRANCHING_FACTOR + child_offsets
            pair, row, column = np.nonzero(
                (rows < len(left_masks))[:, :, None]
                & (columns < len(right_masks))[:, None, :]
            )
            left_nodes = rows[pair, row]
            right_nodes = columns[pair, column]
            fixed_bits = left_masks[left_nodes] & right_masks[right_nodes]
            new_diff_bits = (
                (left_patterns[left_nodes] ^ right_patterns[right_nodes])
                & fixed_bits
                & ~compared_bits[pair]
            )
            distances = distances[pair] + np.bitwise_count(new_diff_bits)
            is_close = (distances <= self.max_distance) & (
                new_diff_bits >> (64 - self.segment_bits) == 0
            )
            left_nodes = left_nodes[is_close]
            right_nodes = right_nodes[is_close]
            compared_bits = fixed_bits[is_close]
            distances = distances[is_close]
        return left_nodes, right_nodes


def _build_tree_levels(
    page: np.ndarray, page_size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each level's node patterns and masks, top down to the leaves, for a page of up to ``page_size`` codes."""
    levels, codes_per_node = [], 1
    while not levels or codes_per_node < page_size:
        offsets = np.arange(0, len(page), codes_per_node)
        set_in_all = np.bitwise_and.reduceat(page, offsets)
        set_in_any = np.bitwise_or.reduceat(page, offsets)
        levels.insert(0, (set_in_all, ~(set_in_all ^ set_in_any)))
        codes_per_node *= _BRANCHING_FACTOR
    return levels


def _rotate_right(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes >> bits | codes << (64 - bits) % 64).view(np.int64)

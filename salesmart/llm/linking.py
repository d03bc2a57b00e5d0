"""Group near-duplicates into connected components without materialising all pairs in a group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.runtime import write_scratch_table


class SpanningForest:
    """Union-find structure that reduces a task's edges to at most one per node while preserving connectivity."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._nodes, node_indices = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        self._left, self._right = np.split(node_indices, [len(left)])
        self._root = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Add edges between nodes, given as indices into the left and right arrays."""
        left_roots = self._root[self._left[left_rows]]
        right_roots = self._root[self._right[right_rows]]
        while (roots_differ := left_roots != right_roots).any():
            left_roots = left_roots[roots_differ]
            right_roots = right_roots[roots_differ]
            np.minimum.at(
                self._root,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left_roots = self._root[left_roots]
            right_roots = self._root[right_roots]

    def edges(self) -> pa.RecordBatch:
        """Return each non-root ``node`` with the minimum node of its component as ``parent``."""
        is_child = self._root != np.arange(len(self._nodes))
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": self._nodes[self._root[is_child]]}
        )


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each ``node``'s connected component."""
    roots = connected_components(links)
    with_roots = lookup_join(nodes, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = write_scratch_table(with_roots, "rooted")
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup_join(with_roots, component_ids, ["root"]).select(
        *nodes.columns, "component_id"
    )

"""Near-duplicate detection for embeddings, using an exact tiled similarity join along the principal axes.

Unit vectors are rotated so that the leading dimensions carry the most energy. Dot products between two tiles are
accumulated a few dimensions at a time. The remaining dimensions contribute at most the product of their norms, so a
vector is pruned once none of its pairs can reach the threshold. Pruning causes no false negatives for any axes.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import flatten
from salesmart.llm.linking import SpanningForest, with_component_id
from salesmart.llm.prefix_sums import add_prefix_sum
from salesmart.llm.rows import digest
from salesmart.operators.joins import HotKeys, lookup_join, measured
from salesmart.operators.parallelism import get_shuffle_partitions
from salesmart.runtime import write_scratch_table, working_tables

# Vectors per tile, chosen so that the product matrix fits in the CPU cache.
_TILE_SIZE = 512
_STAGES = 4
# Well above the rounding error of each term in a bound, so that true matches are never pruned.
_SLACK_PER_TERM = 1e-6

# Each vector is replicated to one task per block of its label, so block size grows with the label up to a task limit.
_BLOCKS_PER_LABEL = 8
_MIN_BLOCK_VECTORS = 4096
_MAX_BLOCK_VECTORS = 65_536
_MAX_BLOCK_COMPONENTS = 4 * 1024 * 1024

_LINK_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "links": pa.int64(), "parent": pa.int64()}
)


def link_embeddings(
    vectors: DataFrame, threshold: float, block_size: int | None = None
) -> DataFrame:
    """Link rows that share a ``label`` and whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the minimum
    id in its connected component) and ``kept`` (whether that is its own id). Each task compares two blocks of
    distinct vectors and returns counts and a spanning forest rather than pairs. ``block_size`` is the number of
    vectors per block. It defaults to the label's :func:`block_capacity` and does not affect the result.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never link. Identical vectors are compared once, and duplicate rows link with
    each other. ``component_id`` is null only if all ids in the component are null. Empty input gives empty output.
    Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    space = F.struct("label", F.size("embedding").alias("dimensions")).alias("space")
    key = F.when(_is_valid_embedding(), digest("label", "embedding")).alias("key")
    keyed = vectors.select("vec_id", key, space, "embedding")

    with working_tables(vectors.sparkSession, "vectors") as materialise:
        distinct = keyed.filter("key IS NOT NULL").groupBy("key", "space", "embedding")
        distinct = materialise(
            distinct.agg(
                F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
            )
        )
        axes = compute_principal_axes(distinct)
        nodes = materialise(
            _assign_blocks(distinct, axes[:, 0], block_size).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        node_vectors = nodes.join(distinct.select("key", "embedding"), "key")
        matches = materialise(
            _compare_blocks(
                node_vectors,
                _find_candidate_block_pairs(nodes, threshold),
                axes,
                threshold,
            )
        )

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_component_id(
            nodes.select("key", "node", "copies", "least_id"), matches.drop("links")
        )
        n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        results = write_scratch_table(
            components.join(link_counts, "node", "left").select(
                "key", n_links, "component_id"
            ),
            "links",
        )

    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(keyed.select("vec_id", "key"), results, ["key"]).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the uncentred principal axes as columns, ordered by decreasing eigenvalue.

    Only ``embedding`` values of the most common length are used.
    """
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    width = next(
        (
            row.length
            for row in length_counts.orderBy(F.desc("count"), "length").take(1)
        ),
        1,
    )

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _normalise_rows(_to_scaled_matrix(batch["embedding"], width))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    embeddings = vectors.filter(F.size("embedding") == width).select("embedding")
    cells = (
        embeddings.mapInArrow(compute_partial_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros(width * width)
    moments[cells[0].to_numpy()] = cells[1].to_numpy()
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1]


def block_capacity(vector_count: Column, dimensions: Column) -> Column:
    """Return a label's block size. High-dimensional vectors get smaller blocks to bound task memory."""
    target_size = F.greatest(
        F.ceil(vector_count / _BLOCKS_PER_LABEL), F.lit(_MIN_BLOCK_VECTORS)
    )
    return F.least(
        target_size,
        F.lit(_MAX_BLOCK_VECTORS),
        F.ceil(_MAX_BLOCK_COMPONENTS / dimensions),
    )


class Tile:
    """A batch of vectors with precomputed per-stage terms for an upper bound on cosine similarity.

    The bound starts at 1. Each stage adds the dot product over its dimensions and the product of the suffix norms,
    then subtracts the previous suffix norm product, which bounded both. This takes one float32 matrix multiplication.
    """

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.vectors = vectors
        rotated = (
            _normalise_rows(vectors) @ axes
            if vectors.shape[1] == len(axes)
            else _normalise_rows(vectors)
        )
        stages = np.array_split(rotated, _STAGES, axis=1)
        energies = np.array([np.square(stage).sum(axis=1) for stage in stages])
        suffix_norms = [
            np.sqrt(energies[start:].sum(axis=0)) for start in range(_STAGES + 1)
        ]
        self.as_left, self.as_right = [], []
        for stage, (norm_before, norm_after) in zip(stages, pairwise(suffix_norms)):
            self.as_left.append(
                np.column_stack([stage, norm_after, norm_before]).astype(np.float32)
            )
            self.as_right.append(
                np.column_stack([stage, norm_after, -norm_before]).astype(np.float32)
            )

    def contenders(
        self, other: "Tile", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row indices in each tile that remain after upper-bound pruning."""
        rows = np.arange(len(self.vectors))
        columns = np.arange(len(other.vectors))
        cutoff = threshold - _SLACK_PER_TERM * (self.vectors.shape[1] + 2 * _STAGES)
        bounds = np.ones((len(rows), len(columns)), np.float32)
        for left, right in zip(self.as_left, other.as_right):
            bounds += left[rows] @ right[columns].T
            is_candidate = bounds >= cutoff
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            if not len(rows):
                break
            bounds = bounds[row_mask].compress(column_mask, axis=1)
        return rows, columns

    def links(self, other: "Tile", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that meet the cosine threshold, verified in float64 on the unrotated vectors."""
        rows, columns = self.contenders(other, threshold)
        left = self.vectors[rows]
        right = other.vectors[columns]
        cosines = (
            left
            @ right.T
            / np.sqrt(
                np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
            )
        )
        matched_rows, matched_columns = np.nonzero(cosines >= threshold)
        return rows[matched_rows], columns[matched_columns]


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _assign_blocks(
    distinct: DataFrame, first_axis: np.ndarray, block_size: int | None
) -> DataFrame:
    """Partition each label's vectors into blocks, ordered by their projection (``height``) onto the first axis."""

    @F.arrow_udf("double")
    def project(embeddings: pa.Array) -> pa.Array:
        has_axis_width = embeddings.value_lengths().to_numpy() == len(first_axis)
        projections = np.zeros(len(embeddings))
        # Sum row by row so that a retried task gives bit-identical results regardless of batching.
        projections[has_axis_width] = (
            _normalise_rows(
                _to_scaled_matrix(embeddings.filter(has_axis_width), len(first_axis))
            )
            * first_axis
        ).sum(axis=1)
        return pa.array(projections)

    projected = write_scratch_table(
        distinct.withColumn("height", project("embedding")).drop("embedding"), "heights"
    )
    ranked = add_prefix_sum(
        projected, "position", F.lit(1), ["space"], ["height", "key"]
    )
    capacity = (
        F.lit(block_size)
        if block_size
        else block_capacity(F.col("count"), F.col("space.dimensions"))
    )
    capacities = measured(
        projected.groupBy("space").count().select("space", capacity.alias("capacity"))
    )
    with_capacity = lookup_join(
        ranked, capacities, ["space"], hot_keys=HotKeys.of(projected, "space")
    )
    return with_capacity.withColumn("block", F.expr("position DIV capacity")).drop(
        "position", "capacity"
    )


def _find_candidate_block_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs close enough on the first axis to contain a match, one row per ``block`` in the pair."""
    max_distance = float(np.sqrt(2 - 2 * threshold + _SLACK_PER_TERM))
    blocks = nodes.groupBy("space", "block").agg(
        F.min("height").alias("low"), F.max("height").alias("high")
    )
    # Blocks are sorted by projection, so each block's candidates are contiguous. A coarse grid finds the last one.
    cell = F.floor(F.col("low") * 64).alias("cell")
    last_in_cell = blocks.groupBy("space", cell).agg(F.max("block").alias("last"))
    cells = F.explode(
        F.sequence(cell, F.floor((F.col("high") + max_distance) * 64))
    ).alias("cell")
    probes = blocks.select("space", F.col("block").alias("left"), cells)
    matched_cells = lookup_join(probes, last_in_cell, ["space", "cell"], "inner")
    candidate_ranges = matched_cells.groupBy("space", "left").agg(
        F.max("last").alias("last")
    )
    pairs = candidate_ranges.select(
        "space", "left", F.explode(F.sequence("left", "last")).alias("right")
    )
    return pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )


def _compare_blocks(
    node_vectors: DataFrame, pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Compare each block pair, returning ``node`` rows with either a ``links`` count or a spanning forest ``parent``."""
    spark = node_vectors.sparkSession
    members = F.collect_list(F.struct("node", "copies", "embedding")).alias("members")
    replicated_blocks = (
        node_vectors.groupBy("space", "block")
        .agg(members)
        .join(pairs, ["space", "block"])
    )
    broadcast_axes = spark.sparkContext.broadcast(axes)

    def compare_pair(blocks: pa.Table) -> pa.Table:
        sides = [side.values for side in blocks["members"]]
        return _link_blocks(sides[0], sides[-1], broadcast_axes.value, threshold)

    pair_keys = ("space", "left", "right")
    by_pair = replicated_blocks.repartition(
        get_shuffle_partitions(spark), *pair_keys
    ).groupBy(*pair_keys)
    return by_pair.applyInArrow(
        compare_pair, "node bigint, links bigint, parent bigint"
    )


def _link_blocks(
    left: pa.StructArray, right: pa.StructArray, axes: np.ndarray, threshold: float
) -> pa.Table:
    nodes, copies = (
        [side.field(name).to_numpy() for side in (left, right)]
        for name in ("node", "copies")
    )
    forest = SpanningForest(*nodes)
    left_counts = np.zeros(len(left), np.int64)
    right_counts = np.zeros(len(right), np.int64)
    for (left_offset, left_tile), (right_offset, right_tile) in product(
        _split_into_tiles(left, axes), _split_into_tiles(right, axes)
    ):
        if left is right and right_offset < left_offset:
            continue
        rows, columns = left_tile.links(right_tile, threshold)
        rows = rows + left_offset
        columns = columns + right_offset
        if left is right:
            rows, columns = rows[rows < columns], columns[rows < columns]
        np.add.at(left_counts, rows, copies[1][columns])
        np.add.at(right_counts, columns, copies[0][rows])
        forest.link(rows, columns)

    link_counts = np.concatenate([left_counts, right_counts])
    counts_table = pa.table(
        {"node": np.concatenate(nodes), "links": link_counts}
    ).filter(link_counts > 0)
    return pa.concat_tables(
        [counts_table, pa.table(forest.edges())], promote_options="default"
    ).cast(_LINK_RESULT_SCHEMA)


def _split_into_tiles(
    block: pa.StructArray, axes: np.ndarray
) -> list[tuple[int, Tile]]:
    embeddings = block.field("embedding")
    vectors = _to_scaled_matrix(embeddings, len(embeddings[0]))
    return [
        (offset, Tile(vectors[offset : offset + _TILE_SIZE], axes))
        for offset in range(0, len(vectors), _TILE_SIZE)
    ]


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two (which is exact) so squares can't overflow."""
    vectors = flatten(embeddings)[0].astype(np.float64).reshape(-1, width)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

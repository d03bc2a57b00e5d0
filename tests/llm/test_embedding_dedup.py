import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import embedding_dedup
from salesmart.llm.embedding_dedup import (
    Tile,
    block_capacity,
    link_embeddings,
    compute_principal_axes,
)
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import NO_BROADCAST, collect_sorted_rows, settings

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def vectors(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
        )
    )


def generate_clustered_embeddings(count, seed):
    """Generate clustered points with most variance in a few directions and many cosine similarities near 0.93."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, 12))[rng.integers(0, 40, count)] + 0.35 * rng.normal(
        size=(count, 12)
    )
    return points * 0.85 ** np.arange(12) @ np.linalg.qr(rng.normal(size=(12, 12))).Q


def cosine_similarity_matrix(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("block_size", [40, 700, None])
def test_links_and_components_match_brute_force(spark, monkeypatch, block_size):
    monkeypatch.setattr(embedding_dedup, "_MIN_BLOCK_VECTORS", 50)
    points = generate_clustered_embeddings(1400, seed=0)
    points[1200:] = points[7]
    labels = np.random.default_rng(1).choice([0, 0, 0, 0, 1, 2], len(points))
    adjacency = (
        (cosine_similarity_matrix(points) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = vectors(
        spark, zip(range(len(points)), points.tolist(), labels.tolist())
    )
    with settings(spark, {} if block_size == 700 else NO_BROADCAST):
        result = collect_sorted_rows(link_embeddings(embeddings_df, 0.93, block_size))
    assert result == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_block_capacity_scales_with_label_size_up_to_task_limit(spark):
    expected = [
        (10, 64, 4096),
        (200_000, 64, 25_000),
        (10**10, 2, 65_536),
        (10**10, 64, 65_536),
        (10**10, 4096, 1024),
    ]
    label_stats_df = spark.createDataFrame(
        [row[:2] for row in expected], "vectors bigint, dimensions int"
    )
    assert (
        collect_sorted_rows(
            label_stats_df.withColumn(
                "capacity", block_capacity(F.col("vectors"), F.col("dimensions"))
            )
        )
        == expected
    )


def test_similarity_bounds_prune_exactly_the_unmatched_rows():
    points = generate_clustered_embeddings(200, seed=2)
    rows, columns = Tile(points[:100], np.eye(12)).contenders(
        Tile(points[100:], np.eye(12)), 0.93
    )
    adjacency = cosine_similarity_matrix(points)[:100, 100:] >= 0.93
    assert (
        rows.tolist() == np.flatnonzero(adjacency.any(axis=1)).tolist()
        and 0 < len(rows) < 100
    )
    assert columns.tolist() == np.flatnonzero(adjacency.any(axis=0)).tolist()


def test_principal_axes_are_orthonormal_and_sorted_by_descending_energy(spark):
    points = generate_clustered_embeddings(300, seed=3)
    axes = compute_principal_axes(
        vectors(spark, [(0, point, 0) for point in points.tolist()]).repartition(3)
    )
    energies = np.square(
        points / np.linalg.norm(points, axis=1, keepdims=True) @ axes
    ).sum(axis=0)
    assert (
        axes.T @ axes == pytest.approx(np.eye(12), abs=1e-12)
        and (np.diff(energies) < 0).all()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (120, [1.0, 1.0], None),
        (121, [1.0, 1.0], None),
        (122, [1.0, 1.0], 2),
        (123, [-1.0, -1.0], 1),
    ]
    collinear = [
        (5, [1.0, 1.0], 1),
        (5, [1.0, 1.0], 1),
        (None, [1e300, 1e300], 1),
        (9, [1e-300, 1e-300], 1),
    ]
    higher_dim = [(20, [1.0, 1.0, 0.0], 1), (21, [2.0, 2.0, 0.1], 1)]
    assert collect_sorted_rows(
        link_embeddings(
            with_conflicting_columns(
                vectors(spark, singletons + collinear + higher_dim)
            ),
            0.93,
        )
    ) == [
        (None, 3, 5, False),
        (5, 3, 5, True),
        (5, 3, 5, True),
        (9, 3, 5, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singletons),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(vectors(spark, []), 0.93).isEmpty()


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_cosine_similarity_near_threshold_is_classified_correctly(width):
    rng = np.random.default_rng(width)
    for cosine in np.tile([0.93 + 1e-12, 0.93 - 1e-12], 20):
        base, orthogonal = np.linalg.qr(rng.normal(size=(width, 2))).Q.T
        tiles = (
            Tile(vector[None], np.eye(1))
            for vector in (base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal)
        )
        assert len(Tile.links(*tiles, 0.93)[0]) == (cosine > 0.93)

"""Tests that compare HNSW search and near-duplicate clustering with brute-force results."""

import math

import numpy as np
import pytest

from tests.helpers import collect_sorted
from tests.llm.samples import reference_components, with_conflicting_columns
from wordtide.llm import plans
from wordtide.llm.embedding_dedup import find_near_duplicate_vectors
from wordtide.llm.hnsw import Graph

COLUMNS = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_near_duplicate_vectors(num_base_vectors=1500, dim=32):
    """Generate random vectors, pairs above and below the threshold, and one large near-duplicate cluster."""
    randn = np.random.default_rng(7).standard_normal
    base = l2_normalize(randn((num_base_vectors, dim)))
    perturbed = (
        base[:400]
        + l2_normalize(randn((400, dim))) * np.linspace(0.05, 0.45, 400)[:, None]
    )
    cluster = base[-1] + 0.12 * l2_normalize(randn((600, dim)))
    return np.vstack([base, perturbed, cluster, base[:50], cluster[:20]])


def test_link_counts_and_components_match_brute_force(spark):
    vectors = generate_near_duplicate_vectors()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    expected_links = adjacency.sum(axis=1) - 1
    expected_components = reference_components(adjacency)

    df = spark.createDataFrame(list(enumerate(vectors.tolist())), COLUMNS)
    result = find_near_duplicate_vectors(df, shard_numbers=16_000, first_beam=1)
    ids, n_links, components, is_kept = map(
        np.array, zip(*collect_sorted(result.vectors))
    )
    assert ids.tolist() == list(range(len(vectors)))
    assert (n_links <= expected_links).all() and (
        expected_components[components] == expected_components
    ).all()
    assert (
        np.mean(n_links[expected_links > 0] / expected_links[expected_links > 0])
        >= 0.97
    )
    assert (n_links[1900:2500] == expected_links[1900:2500]).mean() >= 0.9
    assert (is_kept == (ids == components)).all()

    audits = collect_sorted(result.audits, "beam", "recall")
    assert len(audits) == 5 * 6 / 2
    assert all(beam_width > 1 and recall >= 0.98 for beam_width, recall in audits)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (21, [1e-300, 4e-301]),
        (22, [-1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [3.0]),
        (25, [4.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    ).vectors
    assert collect_sorted(result_df) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted(
            find_near_duplicate_vectors(spark.createDataFrame([], COLUMNS)).vectors
        )
        == []
    )


def test_plan_returns_one_row_per_vector(spark, small_capture):
    result_df = plans.embedding_near_dedup(spark, small_capture)
    assert result_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert collect_sorted(result_df, "vec_id") == collect_sorted(
        spark.read.parquet(f"{small_capture}/embeddings.parquet"), "vec_id"
    )


@pytest.mark.parametrize("size", [1, 2, 17, 300])
def test_full_beam_width_finds_each_match_exactly_once(size):
    vectors = l2_normalize(
        np.random.default_rng(size).standard_normal((size, 4))
    ).astype(np.float32)
    graph = Graph.build(vectors)
    candidates = [
        pair
        for query_ids, node_ids in graph.candidates(vectors, 0.8, size)
        for pair in zip(query_ids, node_ids)
    ]
    is_match = vectors @ vectors.T >= 0.8
    assert sorted(pair for pair in candidates if is_match[pair]) == list(
        zip(*np.nonzero(is_match))
    )


def test_narrow_beam_maintains_recall_with_dense_clusters():
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((1500, 32)))
    clusters = np.repeat(centres[:10], 200, axis=0) + 0.1 * l2_normalize(
        rng.standard_normal((2000, 32))
    )
    vectors = rng.permutation(l2_normalize(np.vstack([centres, clusters]))).astype(
        np.float32
    )
    is_candidate = np.zeros((len(centres), len(vectors)), bool)
    for pairs in Graph.build(vectors).candidates(
        centres.astype(np.float32), 0.9, beam=16
    ):
        is_candidate[pairs] = True
    assert is_candidate[centres @ vectors.T >= 0.95].mean() >= 0.995


def test_layer_sizes_scale_by_factor_of_16():
    graph = Graph.build(
        l2_normalize(generate_near_duplicate_vectors()).astype(np.float32)
    )
    assert [len(layer) for layer in graph.layers] == [10, 160, 2570]
    assert all(layer.max() < len(layer) for layer in graph.layers)

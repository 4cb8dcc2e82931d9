"""Tests for graph algorithms against dense-matrix and sequential reference results."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import collect_sorted
from wordtide.operators import graphs


def test_page_rank_with_sharded_hub_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 4)
    monkeypatch.setattr(graphs, "MAX_BROADCAST_SCORES", 0)
    num_nodes, iterations = 20, 6
    edges = [(0, dst, dst) for dst in range(1, num_nodes)] + [(3, 4, 2), (4, 9, 7)]
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * weights @ (scores / weights.sum(axis=1))

    rows = [(f"w{src:02}", f"w{dst:02}", weight) for src, dst, weight in edges]
    actual = collect_sorted(
        graphs.page_rank(
            spark.createDataFrame(rows, ["word_a", "word_b", "n"]), "n", iterations
        )
    )
    assert [strength for _, strength, _ in actual] == weights.sum(axis=1).tolist()
    assert [score for _, _, score in actual] == pytest.approx(scores, rel=1e-12)


def test_connected_components_of_chain_ring_and_star(spark):
    words = [f"w{number}" for number in random.Random(4).sample(range(1000), 90)]
    chain = words[:70]
    ring = words[70:80]
    star = sorted(words[80:])
    pairs = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[-1], leaf) for leaf in star[:-1]),
    ]
    edges_df = spark.createDataFrame(
        [sorted(pair) for pair in pairs], ["word_a", "word_b"]
    )
    expected = [
        (word, min(component), len(component))
        for component in (chain, ring, star)
        for word in component
    ]
    assert collect_sorted(graphs.find_connected_components(edges_df)) == sorted(
        expected
    )


def test_empty_graph_returns_no_rows(spark):
    edges_df = spark.createDataFrame([], "word_a string, word_b string, n long")
    assert (
        collect_sorted(graphs.find_connected_components(edges_df))
        == collect_sorted(graphs.page_rank(edges_df, "n", steps=1))
        == []
    )

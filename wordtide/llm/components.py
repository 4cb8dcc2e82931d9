"""Connected components over integer node ids, using per-task union-find and iterative contraction.

The graph is represented as *stars*: rows of ``node`` and ``root``. Each task reduces its edges to
one row per node with ``build_stars``, so a clique of duplicates needs only one row per member and
no node has more rows than there were tasks.

Each iteration groups the rows by node and merges that node's roots. Only those roots continue to
the next iteration. Root priorities are re-randomized every iteration, as in Bögeholz et al.,
"In-database connected component analysis" (2020), so long chains also shrink by a constant factor.
Every iteration is a cluster-wide barrier, so once few enough roots remain, a single task merges them.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode

from wordtide.llm.tasks import Batches, concat_batch_columns, map_batches
from wordtide.llm.words import mix64
from wordtide.storage import materialize

STAR_SCHEMA = "node long, root long"
MAX_FINAL_STEP_ROWS = 10_000


def build_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the root of each node's component."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    priority_order = np.argsort(mix64(mix64(nodes.astype(np.uint64)) + np.uint64(seed)))
    ranks = np.argsort(priority_order)[inverse]
    roots = union_edges(np.arange(len(nodes)), ranks[: len(src)], ranks[len(src) :])
    return nodes[priority_order], nodes[priority_order[roots]]


def union_edges(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each index points directly to its component's minimum."""
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def connected_components(
    stars: DataFrame, max_final_step_rows: int = MAX_FINAL_STEP_ROWS
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's members.

    The stars are contracted at least once, and then until at most ``max_final_step_rows`` rows remain.
    This limit bounds the size of the final task and does not affect component membership.
    """
    levels = []
    for iteration in count(1):
        # A high-degree node repeats the same few roots, so deduplicate them before the shuffle.
        root_sets = stars.groupBy("node").agg(collect_set("root").alias("roots"))
        node_roots = root_sets.select("node", explode("roots").alias("root"))
        contracted = map_batches(
            node_roots,
            partial(_contract_stars, iteration),
            f"{STAR_SCHEMA}, goes_on boolean",
        )
        materialized = materialize(contracted, "stars")
        levels.append(materialized.filter(~col("goes_on")))
        stars = materialized.filter("goes_on")
        if stars.count() <= max_final_step_rows:
            break
    labels = materialize(
        map_batches(
            stars.repartition(1), _resolve_components, "node long, component long"
        ),
        "roots",
    )
    for level in reversed(levels):
        joined = level.join(labels.withColumnRenamed("node", "root"), "root", "left")
        labels = joined.select("node", coalesce("component", "root").alias("component"))
    return materialize(labels, "components")


def _contract_stars(seed: int, batches: Batches) -> Batches:
    """Assign each node to one of its roots, and emit stars connecting its roots for the next iteration."""
    nodes, roots = concat_batch_columns(batches, "node", "root")
    unique_nodes, first_indices, inverse = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    parents = roots[first_indices]
    is_unmerged = roots != parents[inverse]
    root_stars = build_stars(roots[is_unmerged], parents[inverse][is_unmerged], seed)
    for (node, root), is_active in (
        ((unique_nodes, parents), False),
        (root_stars, True),
    ):
        yield pa.record_batch(
            {"node": node, "root": root, "goes_on": np.full(len(node), is_active)}
        )


def _resolve_components(batches: Batches) -> Batches:
    nodes, components = build_stars(*concat_batch_columns(batches, "node", "root"))
    yield pa.record_batch({"node": nodes, "component": components})

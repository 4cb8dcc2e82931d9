"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, and the rest are hash-partitioned into shards of bounded size,
which also splits large near-duplicate clusters. Each shard's graph is built once and materialized.
Each pair of shards, including self-pairs, is then processed in a task where the vectors of one query
the graph of the other. Cosine similarity is symmetric, so each pair is searched once and a match
counts for both vectors.

Each search first measures its recall against brute force and doubles the beam width until it meets
the target. It verifies every match in double precision, and emits only match counts and a spanning
forest. The cost scales with the number of vectors times the number of shards, so shards should be
as large as task memory allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.llm.components import STAR_SCHEMA, connected_components, union_edges
from wordtide.llm.hnsw import Graph
from wordtide.llm.tasks import map_groups
from wordtide.operators.lookup import join_lookup
from wordtide.storage import materialize

THRESHOLD = 0.95
TARGET_RECALL = 0.98
# Total vector elements per shard, equivalent to 65,536 vectors of 64 dimensions.
ELEMENTS_PER_SHARD = 4 << 20
MIN_SHARDS = 4

INITIAL_BEAM_WIDTH = 16
RECALL_SAMPLE_SIZE = 256
# The search follows edges this far below the threshold, which also covers single-precision error.
SEARCH_MARGIN = 0.03

_GRAPH_SCHEMA = (
    "shard long, width int, node long, copies long, vector array<double>, "
    "layers array<array<int>>, slot long, anchor int"
)
_SHARD_PAIR_SCHEMA = (
    f"{STAR_SCHEMA}, n_links long, meeting long, beam long, recall double"
)


class NearDuplicates(NamedTuple):
    """The result of a near-duplicate search.

    ``vectors`` has one row per input row. ``audits`` has the ``beam`` width and ``recall`` of each
    shard pair, identified by ``meeting``.
    """

    vectors: DataFrame
    audits: DataFrame


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    shard_numbers: int = ELEMENTS_PER_SHARD,
    first_beam: int = INITIAL_BEAM_WIDTH,
) -> NearDuplicates:
    """Cluster ``vec_id`` and ``embedding`` rows that match at a cosine similarity of ``threshold`` or more.

    Each row gets ``n_links``, the number of other rows it matches; ``component_id``, the lowest id in
    its connected component; and ``kept``, whether that id is its own.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element or
    with different dimensions. Repeated rows match each other like any other duplicates. A null id
    becomes the component id, and is kept, only if its component has no non-null id.
    """
    vector = col("embedding").cast("array<double>")
    digest = when(
        _is_valid_vector(vector), struct(xxhash64(vector), xxhash64(lit(1), vector))
    )
    hashed = embeddings.select("vec_id", vector.alias("vector"), digest.alias("digest"))
    nodes = _deduplicate_vectors(hashed.filter(_is_valid_vector(col("vector"))))

    (total_elements,) = nodes.agg(zeroifnull(F.sum("width"))).first()
    num_shards = max(MIN_SHARDS, math.ceil(total_elements / shard_numbers))
    search = partial(_search_shard_pair, threshold, target_recall, first_beam)
    shard_pairs = _replicate_shards_to_pairs(
        _build_graphs(nodes, num_shards), num_shards
    )
    results = materialize(
        map_groups(shard_pairs, ["meeting", "width"], search, _SHARD_PAIR_SCHEMA),
        "matches",
    )

    node_summary = _summarize_nodes(nodes, results.filter(col("node").isNotNull()))
    component = when(col("digest").isNull(), col("vec_id")).otherwise(
        col("component_id")
    )
    vectors = hashed.drop("vector").join(node_summary, "digest", "left")
    return NearDuplicates(
        vectors.select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            col("vec_id").eqNullSafe(component).alias("kept"),
        ),
        results.filter(col("node").isNull()).select("meeting", "beam", "recall"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so checking the maximum magnitude catches both.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Materialize one ``node`` per distinct vector, with its count (``copies``) and lowest id (``first``)."""
    deduplicated = df.groupBy("digest").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    )
    nodes = deduplicated.withColumns(
        {"node": monotonically_increasing_id(), "width": size("vector")}
    )
    return materialize(nodes, "vectors")


def _build_graphs(nodes: DataFrame, num_shards: int) -> DataFrame:
    node_hash = xxhash64("digest")
    shard = pmod(node_hash, num_shards).alias("shard")
    sharded = nodes.select(
        shard, "width", "node", "copies", "vector", node_hash.alias("order")
    )
    # Use more partitions than shards so that few shards hash to the same task.
    partitioned = sharded.repartition(4 * num_shards, "shard", "width")
    return materialize(
        map_groups(partitioned, ["shard", "width"], _build_shard_graph, _GRAPH_SCHEMA),
        "graphs",
    )


def _replicate_shards_to_pairs(graphs: DataFrame, num_shards: int) -> DataFrame:
    """Replicate each shard to all its pairs. Only the higher-numbered (host) shard keeps its edges."""
    replicated = graphs.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    index_shard = greatest("shard", "other")
    query_shard = least("shard", "other")
    is_index_shard = col("shard") == index_shard
    shard_pairs = replicated.withColumns(
        {
            "meeting": index_shard * num_shards + query_shard,
            "is_own": index_shard == query_shard,
            "is_guest": ~is_index_shard,
            "layers": when(is_index_shard, col("layers")),
        }
    )
    return shard_pairs.drop("shard", "other").repartition(
        num_shards * (num_shards + 1), "meeting", "width"
    )


def _summarize_nodes(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each vector ``digest``."""
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.join(
        link_counts.join(connected_components(matches), "node"), "node", "left"
    )
    n_links = zeroifnull("n_links") + col("copies") - 1
    group = coalesce("component", "node").alias("group")
    labeled = materialize(
        joined.select("digest", "first", n_links.alias("n_links"), group), "groups"
    )
    return join_lookup(
        labeled,
        labeled.groupBy("group").agg(F.min("first").alias("component_id")),
        ["group"],
    )


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_shard_graph(shard: pa.Table) -> pa.Table:
    """Build the graph and add each vector's ``slot``, ``anchor`` and neighbour lists (bottom layer first)."""
    shard = shard.sort_by("order").drop_columns("order")
    graph = Graph.build(_normalize_vectors(shard).astype(np.float32))
    slots = range(len(shard))
    neighbours = [
        [layer[slot] for layer in reversed(graph.layers) if slot < len(layer)]
        for slot in slots
    ]
    with_layers = shard.append_column(
        "layers", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
    )
    return with_layers.append_column("slot", pa.array(slots)).append_column(
        "anchor", pa.array(graph.anchors)
    )


@dataclass(frozen=True)
class _Host:
    """A shard's HNSW index, with double-precision vectors for verifying matches."""

    graph: Graph
    vectors: np.ndarray
    threshold: float

    @classmethod
    def load(cls, table: pa.Table, threshold: float) -> "_Host":
        vectors = _normalize_vectors(table)
        levels = pc.list_value_length(table["layers"]).to_numpy()
        layers = []
        for level in reversed(range(levels[0])):
            neighbours = pc.list_element(
                table["layers"][: np.count_nonzero(levels > level)], level
            )
            layers.append(
                pc.list_flatten(neighbours).to_numpy().reshape(len(neighbours), -1)
            )
        return cls(
            Graph(vectors.astype(np.float32), layers, table["anchor"].to_numpy()),
            vectors,
            threshold,
        )

    def matches(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        min_cosine = self.threshold - SEARCH_MARGIN
        for rows, slots in self.graph.candidates(
            queries.astype(np.float32), min_cosine, beam
        ):
            is_match = (
                np.einsum("ij,ij->i", queries[rows], self.vectors[slots])
                >= self.threshold
            )
            yield rows[is_match], slots[is_match]

    def audited_beam(
        self, queries: np.ndarray, beam: int, target_recall: float
    ) -> tuple[int, float]:
        """Double the beam width until both probe sets reach the target recall or it covers the shard.

        Return the final beam width and the lower of the two recalls.
        """
        probe_sets = (queries[-RECALL_SAMPLE_SIZE:], self._borderline_probes())
        true_counts = [self._true_counts(probes) for probes in probe_sets]
        while True:
            recall = min(
                self._recall(probes, counts, beam)
                for probes, counts in zip(probe_sets, true_counts)
            )
            if recall >= target_recall or beam >= len(self.vectors):
                return beam, recall
            beam *= 2

    def _borderline_probes(self) -> np.ndarray:
        """Rotate sampled vectors almost to the threshold to get hard queries even when duplicates are rare."""
        samples = self.vectors[:: max(1, len(self.vectors) // RECALL_SAMPLE_SIZE)]
        orthogonal = np.random.default_rng(0).standard_normal(samples.shape)
        orthogonal -= samples * np.einsum("ij,ij->i", samples, orthogonal)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300
        )
        angle = 0.99 * math.acos(self.threshold)
        return math.cos(angle) * samples + math.sin(angle) * orthogonal

    def _true_counts(self, probes: np.ndarray) -> np.ndarray:
        blocks = np.array_split(self.vectors, 1 + len(self.vectors) // 4096)
        return sum(
            np.count_nonzero(probes @ block.T >= self.threshold, axis=1)
            for block in blocks
        )

    def _recall(self, probes: np.ndarray, true_counts: np.ndarray, beam: int) -> float:
        """Return the mean per-probe recall, so that large clusters cannot mask misses."""
        probes, true_counts = probes[true_counts > 0], true_counts[true_counts > 0]
        match_counts = sum(
            np.bincount(rows, minlength=len(probes))
            for rows, _ in self.matches(probes, beam)
        )
        return float(np.mean(match_counts / true_counts)) if len(probes) else 1.0


def _search_shard_pair(
    threshold: float, target_recall: float, first_beam: int, shard_pair: pa.Table
) -> pa.Table:
    """Search a shard pair and return one row per matched vector, plus an audit row with a null ``node``."""
    shard_pair = shard_pair.sort_by([("is_guest", "ascending"), ("slot", "ascending")])
    num_indexed = len(shard_pair) - shard_pair["layers"].null_count
    query_offset = 0 if shard_pair["is_own"][0].as_py() else num_indexed
    nodes = shard_pair["node"].to_numpy()
    copies = shard_pair["copies"].to_numpy()
    n_links = np.zeros(len(shard_pair), np.int64)
    roots = np.arange(len(shard_pair))
    beam, recall = first_beam, 1.0
    if num_indexed and query_offset < len(shard_pair):
        index = _Host.load(shard_pair[:num_indexed], threshold)
        queries = _normalize_vectors(shard_pair[query_offset:])
        beam, recall = index.audited_beam(queries, first_beam, target_recall)
        for rows, slots in index.matches(queries, beam):
            is_canonical = query_offset + rows > slots
            src = query_offset + rows[is_canonical]
            dst = slots[is_canonical]
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            roots = union_edges(roots, src, dst)
    matched = np.flatnonzero(n_links)
    matches = pa.table(
        {
            "node": nodes[matched],
            "root": nodes[roots[matched]],
            "n_links": n_links[matched],
        }
    )
    audit = pa.table(
        {"meeting": shard_pair["meeting"][:1], "beam": [beam], "recall": [recall]}
    )
    return pa.concat_tables([matches, audit], promote_options="default")

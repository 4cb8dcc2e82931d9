"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint is mapped to a vector of Hamming distances to fixed *pivots*. By the triangle
inequality, the largest coordinate difference between two vectors is a lower bound on the distance
between their fingerprints. Pairs whose bound is too large are pruned, and only the rest are verified.

The table also provides blocking keys. The 64 bits are partitioned into zones, each with a group of
pivots that differ from the base pivot only within that zone. The distances to a group, minus the
distance to the base, depend only on that zone's bits. A near-duplicate pair matches exactly in at
least three zones, so it shares the blocking key (*cell*) derived from them. No such pair is missed.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wordtide.llm.components import (
    STAR_SCHEMA,
    connected_components,
    build_stars,
    union_edges,
)
from wordtide.llm.documents import document_key, deduplicate_by_key
from wordtide.llm.tasks import Batches, concat_int_arrays, map_batches, map_texts
from wordtide.llm.words import to_utf8_bytes
from wordtide.operators.lookup import join_lookup
from wordtide.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

ZONES_PER_CELL = 3
PIVOTS_PER_ZONE = 10
TILE_ROWS = 1024
SAMPLES_PER_TILE = 32


@dataclass(frozen=True)
class PivotTable:
    """Pivots for a given maximum Hamming distance, deterministic across processes."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 64 - ZONES_PER_CELL:
            raise ValueError(
                f"max_distance must lie between 0 and {64 - ZONES_PER_CELL}"
            )

    @property
    def zones(self) -> int:
        return self.max_distance + ZONES_PER_CELL

    @cached_property
    def pivots(self) -> np.ndarray:
        """The base pivot, followed by the pivots of each zone."""
        random_bits = random.Random(0).getrandbits
        base = random_bits(64)
        masks = [
            sum(1 << bit for bit in range(zone, 64, self.zones))
            for zone in range(self.zones)
        ]
        zone_pivots = [
            base ^ (random_bits(64) & mask)
            for mask in masks
            for _ in range(PIVOTS_PER_ZONE)
        ]
        return np.array([base, *zone_pivots], np.uint64)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distances to all pivots, one row per unsigned fingerprint."""
        return np.bitwise_count(fingerprints[:, None] ^ self.pivots).view(np.int8)

    def cells(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each ``fingerprint`` into one row per blocking key (``cell``)."""
        base_expr, *pivot_exprs = (
            f"bit_count(fingerprint ^ {pivot}L)" for pivot in self.pivots.view(np.int64)
        )
        zone_exprs = np.array(
            [f"{expr} - {base_expr}" for expr in pivot_exprs]
        ).reshape(self.zones, -1)
        zone_hashes = (
            f"xxhash64({', '.join(exprs)}) AS zone{zone}"
            for zone, exprs in enumerate(zone_exprs)
        )
        zone_subsets = combinations(
            (f"zone{zone}" for zone in range(self.zones)), ZONES_PER_CELL
        )
        cells = array(
            *(xxhash64(lit(index), *zones) for index, zones in enumerate(zone_subsets))
        )
        with_zone_hashes = fingerprints.selectExpr("fingerprint", *zone_hashes)
        return with_zone_hashes.select("fingerprint", explode(cells).alias("cell"))


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    ``A-Z`` is lowercased and words are split on ASCII whitespace. Every shingle, including repeats,
    is hashed with XXH64. A bit is set if more than half of the hashes have it set, so a tie gives 0.
    A text with too few words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all
    texts with no words are connected. ``component_id`` is the minimum id in the row's connected
    component, including its own; it is null only if every id in the component is null.
    """
    grouped = materialize(
        _assign_groups(documents, col("doc_id"), shingle_words, max_distance), "groups"
    )
    component_ids = grouped.groupBy("group").agg(F.min("key").alias("component_id"))
    joined = join_lookup(grouped, component_ids, ["group"])
    return joined.select(col("key").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (lowest id, nulls last), with all its columns."""
    key = document_key("text")
    groups = _assign_groups(documents, key, shingle_words, max_distance).groupBy(
        "group"
    )
    canonical_keys = materialize(
        groups.agg(F.min("key").alias("key")).select("key"), "winners"
    )
    return (
        deduplicate_by_key(documents, key).join(canonical_keys, "key").select("row.*")
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``component`` of each ``fingerprint`` within ``max_distance`` of a different one.

    Fingerprints are deduplicated first. Cells with more than about ``tile_rows`` rows are split into
    tiles, and each pair of tiles forms a comparison block, so no task handles a skewed cell alone.
    """
    table = PivotTable(max_distance)
    distinct = fingerprints.select("fingerprint").distinct()
    tiled = table.cells(distinct).join(
        _estimate_skewed_cells(distinct, table, tile_rows), "cell", "left"
    )
    num_tiles = coalesce("tiles", lit(1))
    tile_id = pmod(xxhash64("fingerprint", "cell"), num_tiles)
    tile_pairs = tiled.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
    block_id = xxhash64(
        "cell", least(tile_id, "other"), greatest(tile_id, "other")
    ).alias("meeting")
    blocks = tile_pairs.filter((num_tiles == 1) | (tile_id != col("other"))).select(
        block_id, "fingerprint"
    )
    sorted_blocks = blocks.repartition("meeting").sortWithinPartitions("meeting")
    edges = map_batches(
        sorted_blocks, partial(_link_candidate_blocks, table), STAR_SCHEMA
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_groups(
    documents: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``. Texts are read once and not shuffled."""
    columns = key.alias("key"), simhash_fingerprint(col("text"), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(documents.select(*columns), "fingerprints")
    joined = fingerprints.join(
        fingerprint_components(fingerprints, max_distance), "fingerprint", "left"
    )
    return joined.select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def _estimate_skewed_cells(
    fingerprints: DataFrame, table: PivotTable, tile_rows: int
) -> DataFrame:
    """Estimate how many ``tiles`` each skewed cell needs. This only affects load balancing."""
    stride = max(1, tile_rows // SAMPLES_PER_TILE)
    sampled = table.cells(
        fingerprints.filter(pmod(xxhash64("fingerprint"), stride) == 0)
    )
    tile_counts = sampled.groupBy("cell").agg(
        ceil(count("*") * stride / tile_rows).alias("tiles")
    )
    return materialize(tile_counts.filter(col("tiles") > 2), "crowded-cells")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros(len(texts), np.int64)
    for row, text in enumerate(to_utf8_bytes(texts)):
        if words := text.lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words))))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
                np.uint64,
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            fingerprints[row] = np.packbits(bit_counts > len(hashes) // 2).view(
                np.int64
            )[0]
    return pa.array(fingerprints)


def _link_candidate_blocks(table: PivotTable, batches: Batches) -> Batches:
    edges = [
        _find_spanning_forest(table, *blocks)
        for blocks in _iter_complete_blocks(batches)
    ]
    nodes, roots = build_stars(
        concat_int_arrays(src for src, _ in edges),
        concat_int_arrays(dst for _, dst in edges),
    )
    yield pa.record_batch({"node": nodes, "root": roots})


def _iter_complete_blocks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield arrays of block ids and fingerprints from sorted batches, never splitting a block."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [remainder, [batch["meeting"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_blocks, remainder = np.hsplit(
            buffer, np.searchsorted(buffer[0], buffer[0, -1:])
        )
        yield complete_blocks
    yield remainder


def _find_spanning_forest(
    table: PivotTable, block_ids: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs within each block.

    Rows are sorted by distance to the base pivot, and each is compared with subsequent rows until
    the difference in that coordinate alone exceeds the maximum distance.
    """
    same_block = block_ids[1:] == block_ids[:-1]
    non_singletons = np.union1d(
        np.flatnonzero(same_block), np.flatnonzero(same_block) + 1
    )
    block_ids = block_ids[non_singletons]
    bits = fingerprints[non_singletons].view(np.uint64)
    distances = table.distances(bits)
    order = np.lexsort((distances[:, 0], block_ids))
    block_ids = block_ids[order]
    bits = bits[order]
    distances = distances[order]

    roots = np.arange(len(bits))
    active = np.arange(len(bits))
    for offset in range(1, len(bits)):
        active = active[active + offset < len(bits)]
        in_range = (
            distances[active + offset, 0] - distances[active, 0] <= table.max_distance
        )
        active = active[in_range & (block_ids[active + offset] == block_ids[active])]
        if not len(active):
            break
        pairs = active[roots[active] != roots[active + offset]]
        lower_bounds = np.abs(distances[pairs] - distances[pairs + offset]).max(axis=1)
        candidates = pairs[lower_bounds <= table.max_distance]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= table.max_distance
        ]
        roots = union_edges(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(bits)))
    return bits[non_roots].view(np.int64), bits[roots[non_roots]].view(np.int64)

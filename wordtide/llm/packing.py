"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

The state is a table of unassigned chunks and gaps (free space in each sequence). Each iteration:

1. opens new empty sequences, using a lower bound on the number still needed;
2. range-sorts chunks and gaps together, largest first. A gap that fits the longest unassigned chunk
   several times is split into that many slots, so short chunks do not need an iteration each;
3. scans that order to match each chunk to the smallest free slot that fits it. Chunks competing
   for a slot are assigned by rank, and the rest get the next larger slots. This is equivalent to
   bracket matching, with slots opening and chunks closing: a distributed running sum gives each
   row its nesting depth, and a chunk's slot is the preceding row at the same depth;
4. subtracts the assigned lengths from the gaps and materializes the new state.

Each depth has at most one slot and one chunk of each size, so group sizes stay bounded even when
many chunks have the same length. Only counts per size are collected: at most 2 * capacity rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from wordtide.llm.tokens import ID_BYTES, Encoding
from wordtide.operators.blocks import range_block_id
from wordtide.operators.running import running_aggregate
from wordtide.storage import materialize

SEQUENCE_CAPACITY = 4096


def chunk_documents(
    documents: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents, split those longer than ``capacity``, and materialize the chunks.

    Each row has ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document,
    ``length``, ``token_ids`` and a unique ``piece_id``. An empty or null text yields one chunk
    containing only the end token.
    """
    _validate_capacity(capacity)
    encoded = documents.select("doc_id", encoding.token_ids(col("text")).alias("ids"))
    num_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    starts = posexplode(sequence(lit(0), num_tokens - 1, lit(capacity))).alias(
        "piece", "start"
    )
    first_byte = (col("start") * ID_BYTES + 1).cast("int")
    chunks = encoded.select("*", starts).select(
        monotonically_increasing_id().alias("piece_id"),
        "doc_id",
        "piece",
        "start",
        least(num_tokens - col("start"), lit(capacity)).alias("length"),
        substring("ids", first_byte, capacity * ID_BYTES).alias("token_ids"),
    )
    return materialize(chunks, "pieces")


def pack_best_fit(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece_id`` based on its ``length``.

    IDs must be unique integers, and a length outside 1 to ``capacity`` raises an error. Sequences are
    numbered from 0. Their chunks are contiguous, ordered by descending length and then by ID.
    """
    _validate_capacity(capacity)
    spark = chunks.sparkSession
    state = chunks.selectExpr(
        "true AS is_piece", "bigint(piece_id) AS id", "bigint(length) AS size"
    )
    assignments = spark.createDataFrame(
        [], "sequence_id long, piece_id long, length long"
    ).limit(0)
    num_sequences = 0
    while (histogram := _Census.of(state, capacity)).pieces.any():
        num_new_sequences = histogram.sequences_needed()
        new_sequences = spark.range(
            num_sequences, num_sequences + num_new_sequences
        ).select(lit(False), "id", lit(capacity))
        candidates = state.filter(col("size") >= histogram.shortest).union(
            new_sequences
        )
        next_state = materialize(
            _update_packing_state(
                _match_chunks_to_slots(
                    candidates,
                    histogram.longest,
                    histogram.sweep_rows(num_new_sequences),
                )
            ),
            "packing",
        )
        assignments = assignments.union(next_state.select("id", inline("taken")))
        state = next_state.drop("taken").filter(col("size") > 0)
        num_sequences = num_sequences + num_new_sequences
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "piece_id"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    return assignments.select("piece_id", "sequence_id", offset.alias("offset"))


def pack_documents(
    documents: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Chunk all rows, including duplicates, and assign each chunk a ``sequence_id`` and ``offset``."""
    chunks = chunk_documents(documents, encoding, capacity)
    return chunks.join(pack_best_fit(chunks, capacity), "piece_id").drop("piece_id")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and list the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of unassigned chunk sizes and gap sizes, indexed from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        size = when(col("size").between(1, capacity), col("size")).otherwise(0)
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_chunk, size_bin, count in (
            state.groupBy("is_piece", size).count().collect()
        ):
            counts[0 if is_chunk else 1, size_bin] = count
        if counts[0, 0]:
            raise ValueError(
                f"{counts[0, 0]} pieces have a length outside 1 to {capacity}"
            )
        return cls(*counts)

    @property
    def shortest(self) -> int:
        return int(np.flatnonzero(self.pieces)[0])

    @property
    def longest(self) -> int:
        return int(np.flatnonzero(self.pieces)[-1])

    def sequences_needed(self) -> int:
        """Return a lower bound on the number of new sequences needed.

        Chunks of at least a given size can only use gaps of at least that size. Their total token
        count must fit, and each chunk longer than half the capacity needs a separate sequence.
        """
        capacity = len(self.pieces) - 1
        surplus = (self.pieces - self.gaps)[::-1]
        sizes = np.arange(capacity, -1, -1)
        token_bound = -(-np.cumsum(surplus * sizes).max() // capacity)
        return int(max(0, token_bound, np.cumsum(surplus[2 * sizes > capacity]).max()))

    def sweep_rows(self, num_new_sequences: int) -> int:
        """Count the chunks and slots after adding ``num_new_sequences`` empty sequences."""
        slots_per_gap = np.maximum(np.arange(len(self.gaps)) // self.longest, 1)
        return int(
            self.pieces.sum()
            + (self.gaps * slots_per_gap)[self.shortest :].sum()
            + num_new_sequences * slots_per_gap[-1]
        )


def _match_chunks_to_slots(
    state: DataFrame, max_length: int, num_rows: int
) -> DataFrame:
    """Return all slots and chunks, with ``host`` set to the owning or assigned sequence ID."""
    is_chunk, size = col("is_piece"), col("size")
    extra_slots = greatest(floor(size / max_length) - 1, lit(0))
    slots = state.withColumn("slot", explode(sequence(lit(0), extra_slots)))
    sized_slots = slots.withColumn(
        "size",
        when(col("slot") == 0, size - extra_slots * max_length).otherwise(max_length),
    )
    brackets = sized_slots.withColumns(
        {"rank": -size, "depth": when(is_chunk, -1).otherwise(1)}
    )
    sort_keys = ["rank", "is_piece", "id", "slot"]
    with_depth = running_aggregate(
        brackets,
        [],
        sort_keys,
        {"depth": F.sum},
        range_block_id(brackets, sort_keys, size=num_rows),
    )
    depth_window = Window.partitionBy(col("depth") + is_chunk.cast("int")).orderBy(
        "rank", "is_piece"
    )
    return with_depth.withColumn(
        "host", when(is_chunk, lag("id").over(depth_window)).otherwise(col("id"))
    )


def _update_packing_state(matched: DataFrame) -> DataFrame:
    """Return the unassigned chunks, plus each sequence's remaining gap and new chunks (``taken``)."""
    is_unassigned = col("host").isNull()
    is_assigned = col("is_piece") & ~is_unassigned
    deltas = matched.select(
        is_unassigned.alias("is_piece"),
        coalesce("host", "id").alias("id"),
        when(is_assigned, -col("size")).otherwise(col("size")).alias("change"),
        when(is_assigned, struct("id", "size")).alias("piece"),
    )
    grouped = deltas.groupBy("is_piece", "id")
    return grouped.agg(
        F.sum("change").alias("size"), collect_list("piece").alias("taken")
    )


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

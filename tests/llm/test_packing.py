"""Test that packing preserves all tokens, respects capacity and approximates sequential best-fit decreasing."""

import bisect
import random
from collections import defaultdict

import pytest

from tests.helpers import sort_rows, collect_sorted, read_capture_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    token_checksum,
    documents,
    unpack_token_ids,
    reference_token_ids,
    with_conflicting_columns,
)
from wordtide.llm import plans
from wordtide.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from wordtide.llm.recipe import word_encoding


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_chunks(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(word_encoding(), text)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def count_sequences(placements, capacity):
    """Return the sequence count, asserting that sequences are numbered from 0, contiguous and within capacity."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths))) and all(
        size <= capacity for size in seq_lengths.values()
    )
    return len(seq_lengths)


def pack_lengths(spark, lengths, capacity):
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths)), "piece_id long, length int"
    )
    placements = collect_sorted(pack_best_fit(chunks_df, capacity))
    assert [row[0] for row in placements] == list(range(len(lengths)))
    return [
        (sequence_id, offset, lengths[chunk_id])
        for chunk_id, sequence_id, offset in placements
    ]


def test_plan_packs_all_chunks_close_to_sequential_best_fit(spark, medium_capture):
    rows = [
        (row.doc_id, row.text) for row in read_capture_rows(medium_capture, "documents")
    ]
    expected = sorted(
        (*chunk_key, len(ids), token_checksum(ids))
        for *chunk_key, ids in reference_chunks(rows, 4096)
    )
    report = collect_sorted(plans.best_fit_packing(spark, medium_capture))
    assert [row[:5] for row in report] == expected
    num_sequences = count_sequences([(row[5], row[6], row[3]) for row in report], 4096)
    assert num_sequences <= reference_best_fit([row[3] for row in report], 4096) + 1


def test_chunks_get_best_fit_and_fall_back_to_next_best_on_conflict(spark):
    placements = pack_lengths(spark, [60, 70, 80, 19, 18, 39], 100)
    assert [placements[small_id][0] for small_id in (5, 4, 3)] == [
        placements[large_id][0] for large_id in (0, 1, 2)
    ]


@pytest.mark.parametrize(
    "lengths",
    [
        [51] * 40,
        [100] * 5 + [34] * 12,
        [1] * 3000 + [55] * 20,
        random.Random(1).choices(range(1, 101), k=500),
    ],
    ids=["over half", "thirds", "mostly tiny", "uniform"],
)
def test_difficult_length_distributions_pack_close_to_sequential_best_fit(
    spark, lengths
):
    assert count_sequences(
        pack_lengths(spark, lengths, 100), 100
    ) <= 1.01 * reference_best_fit(lengths, 100)


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        word_encoding(),
        capacity=256,
    )
    assembled = collect_sorted(assemble_sequences(packed_df))
    sequences = {
        seq_id: (unpack_token_ids(ids), list(zip(*boundaries)))
        for seq_id, ids, *boundaries in assembled
    }
    actual = []
    for *chunk_key, length, sequence_id, offset in collect_sorted(
        packed_df.drop("token_ids")
    ):
        ids, boundaries = sequences[sequence_id]
        assert (chunk_key[0], offset) in boundaries
        actual.append((*chunk_key, ids[offset : offset + length]))
    assert sort_rows(actual) == sort_rows(reference_chunks(EDGE_CASE_ROWS, 256))


def test_empty_input(spark):
    assert collect_sorted(pack_documents(documents(spark, []), word_encoding())) == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="outside 1 to 10"):
        pack_lengths(spark, [3, length], 10)

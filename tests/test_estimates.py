"""Sketch estimates stay within their error bounds of exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.helpers import (
    collect_sorted,
    split_normalized,
    split_raw,
    read_capture_rows,
    decode_bytes,
)
from wordtide.operators.sketches import (
    find_heavy_hitters,
    estimate_vocabulary_overlap,
    build_vocabulary_sketches,
)
from wordtide.plans import estimates, windows


@pytest.fixture(params=["medium_capture", "awkward_capture"])
def capture(request):
    return request.getfixturevalue(request.param)


def test_distinct_words_per_window(spark, capture):
    words = defaultdict(list)
    for row in read_capture_rows(capture, "topic_records"):
        for word in split_raw(decode_bytes(row.payload)):
            words[row.topic, row.arrived_at.replace(second=0, microsecond=0)].append(
                word
            )
    actual = collect_sorted(estimates.approx_window_vocabulary(spark, capture))
    assert [row[:3] for row in actual] == sorted(
        (*window, len(tokens)) for window, tokens in words.items()
    )
    for topic, start, _, estimate in actual:
        assert estimate >= 1
        assert estimate == pytest.approx(len(set(words[topic, start])), rel=0.05, abs=2)


def test_heavy_hitters(spark, capture):
    rows = read_capture_rows(capture, "topic_records")
    counts = Counter(
        word for row in rows for word in split_raw(decode_bytes(row.payload))
    )
    actual = collect_sorted(estimates.heavy_hitter_words(spark, capture))
    total = counts.total()
    assert {word for word in counts if counts[word] >= 0.002 * total} <= {
        word for word, _, _ in actual
    }
    for word, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.0005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    words_df = spark.range(300_000).selectExpr(
        "CASE WHEN id < 600 THEN 'early' WHEN id % 500 = 0 THEN '' ELSE string(id) END AS word"
    )
    actual = dict(
        collect_sorted(
            find_heavy_hitters(words_df, min_share=0.0015), "word", "count_estimate"
        )
    )
    assert actual == pytest.approx({"early": 600, "": 598}, abs=0.0005 * 300_000)


def test_word_counts_from_stored_sketches(spark, capture):
    rows = read_capture_rows(capture, "topic_records")
    counts = Counter(
        word for row in rows for word in split_normalized(decode_bytes(row.payload))
    )
    query_words = {
        word
        for row in read_capture_rows(capture, "socket_lines")
        for word in split_normalized(row.line)
    }
    actual = collect_sorted(estimates.word_frequency_summary(spark, capture))
    total = counts.total()
    assert [(word, reported) for word, _, reported in actual] == [
        (word, total) for word in sorted(query_words)
    ]
    assert all(counts[word] <= estimate <= total for word, estimate, _ in actual)
    within_tolerance = [
        estimate - counts[word] <= max(1, 0.0001 * total)
        for word, estimate, _ in actual
    ]
    assert sum(within_tolerance) >= 0.99 * len(actual)


def test_delay_quantiles(spark, capture):
    delays_by_topic = defaultdict(dict)
    for row in read_capture_rows(capture, "topic_records"):
        if row.created_at is not None:
            delay = (row.arrived_at - row.created_at) // timedelta(microseconds=1)
            delays_by_topic[row.topic][row.partition_id, row.record_offset] = delay
    actual = collect_sorted(estimates.arrival_delay_quantiles(spark, capture))
    assert [row[0] for row in actual] == sorted(delays_by_topic)
    for topic, record_count, *quantiles, max_delay in actual:
        delays, rank_tolerance = (
            sorted(delays_by_topic[topic].values()),
            0.001 * record_count + 1,
        )
        assert (record_count, max_delay) == (len(delays), delays[-1])
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert any(
                abs(rank - probability * record_count) <= rank_tolerance
                for rank in ranks
            )


def test_folder_vocabulary_overlap(spark, capture):
    vocabularies = defaultdict(set)
    for row in read_capture_rows(capture, "text_files"):
        for word in split_normalized(decode_bytes(row.content)):
            vocabularies[row.folder].add(word)
    actual = collect_sorted(estimates.folder_vocabulary_overlap(spark, capture))
    assert [row[:2] for row in actual] == list(combinations(sorted(vocabularies), 2))
    for left, right, union, intersection in actual:
        exact_union = len(vocabularies[left] | vocabularies[right])
        assert abs(union - exact_union) <= 0.03 * exact_union + 2
        assert (
            abs(intersection - len(vocabularies[left] & vocabularies[right]))
            <= 0.05 * exact_union + 2
        )


def test_overlap_when_vocabularies_exceed_sketch_capacity(spark):
    left_df = spark.range(300_000).selectExpr("'a' AS side", "string(id) AS word")
    right_df = spark.range(200_000, 400_000).selectExpr(
        "'b' AS side", "string(id) AS word"
    )
    sketches_df = build_vocabulary_sketches(left_df.union(right_df), "side")
    ((_, _, union, intersection),) = collect_sorted(
        estimate_vocabulary_overlap(sketches_df, "side")
    )
    assert (union, intersection) == pytest.approx(
        (400_000, 100_000), abs=0.03 * 400_000
    )


def test_processing_time_window_counts_sum_to_totals(spark, awkward_capture):
    rows = read_capture_rows(awkward_capture, "socket_lines")
    actual = collect_sorted(windows.live_clock_window_count(spark, awkward_capture))
    totals = Counter(word for row in rows for word in split_raw(row.line))
    assert {word: count for word, count, _ in actual} == totals
    assert all(1 <= emitted <= count for _, count, emitted in actual)

"""Tests for streaming jobs that emit per-row results across micro-batches and restarts."""

import os
from itertools import accumulate
from operator import sub

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.helpers import RecordingSink, timestamp_at, run_with_restarts, collect_sorted
from wordtide.jobs.recovery_drill import CrashDrill
from wordtide.jobs.routing import RoutedStore, start_route_and_count
from wordtide.operators.routing import LENGTH_TAGS
from wordtide.streaming.count_windows import CountWindows
from wordtide.streaming.expiring import ExpiringCount
from wordtide.streaming.framing import LineFramer
from wordtide.streaming.reducing import RunningAggregate, RunningReduce
from wordtide.streaming.runtime import drain

TIMED_WORDS_SCHEMA = "word string, arrived_at timestamp"


def test_only_short_words_are_counted(inbox, checkpoint):
    source = inbox("line string")
    emojis = "\U0001f600" * 3
    sinks = {tag: RecordingSink("line") for tag in LENGTH_TAGS}
    run_with_restarts(
        source,
        lambda: start_route_and_count(source.stream, sinks, checkpoint),
        [("hi hello streams",)],
        [(f"hi  {emojis} hello",)],
    )
    assert {tag: [line for (line,) in sink.rows] for tag, sink in sinks.items()} == {
        "overFive": ["streams>5 : 1", f"{emojis}>5 : 1"],
        "equalFive": ["hello=5 : 1", "hello=5 : 1"],
        "main": [" : 1", "hi : 1", "hi : 2"],
    }


def test_routing_reads_source_once_for_all_sinks(inbox, checkpoint):
    source = inbox("line string")
    source.add(*[("hi hello streams",)] * 7)
    drain(
        query := start_route_and_count(
            source.stream, {tag: RecordingSink() for tag in LENGTH_TAGS}, checkpoint
        )
    )
    assert sum(batch.numInputRows for batch in query.recentProgress) == 7


def test_routed_store_readers_skip_uncommitted_files(
    spark, inbox, checkpoint, tmp_path
):
    source = inbox("line string")
    store = RoutedStore(str(tmp_path / "store"))
    batches = [("hi hello",)], [("ho",)]
    run_with_restarts(
        source, lambda: store.start_filling(source.stream, checkpoint), *batches
    )
    uncommitted_df = spark.range(1).select(lit("half").alias("word"))
    uncommitted_df.write.mode("append").parquet(str(tmp_path / "store" / "tag=main"))
    assert collect_sorted(store.read_tag(spark, "main"), "word") == [("hi",), ("ho",)]


def test_state_expires_after_idle_timeout(spark, inbox, checkpoint):
    source = inbox(TIMED_WORDS_SCHEMA)
    sink = RecordingSink()
    counter = ExpiringCount(idle_seconds=60)
    run_with_restarts(
        source,
        lambda: counter.start(source.stream, sink, checkpoint),
        [
            ("a", timestamp_at(0)),
            ("b", timestamp_at(0)),
            ("c", timestamp_at(0)),
            ("d", timestamp_at(60)),
        ],
        [
            ("a", timestamp_at(60)),
            ("a", timestamp_at(60)),
            ("b", timestamp_at(60.000001)),
            ("d", timestamp_at(60)),
        ],
    )
    assert sink.batches[1] == [
        ("a", timestamp_at(60), 2),
        ("a", timestamp_at(60), 3),
        ("b", timestamp_at(60.000001), 1),
        ("d", timestamp_at(60), 2),
    ]
    state_df = counter.state_table(source.stream, checkpoint).read(spark)
    assert collect_sorted(state_df, "word", "total") == [("a", 3), ("b", 1), ("d", 2)]


def test_expired_state_is_deleted_from_disk(spark, inbox, checkpoint):
    source = inbox(TIMED_WORDS_SCHEMA)
    counter = ExpiringCount(idle_seconds=60)
    batches = ([(word, timestamp_at(100 * i))] for i, word in enumerate("abcd"))
    run_with_restarts(
        source,
        lambda: counter.start(source.stream, RecordingSink(), checkpoint),
        *batches,
    )
    state_path = counter.state_table(source.stream, checkpoint).path
    assert collect_sorted(
        spark.read.parquet(state_path, recursiveFileLookup=True), "word"
    ) == [("c",), ("d",)]


def test_count_windows_span_batches_and_recover_from_failure(spark, inbox, checkpoint):
    source = inbox(TIMED_WORDS_SCHEMA)
    sink = RecordingSink()
    windows = CountWindows(size=3)
    faulty_sink = CrashDrill(sink)
    batches = [
        [("a", timestamp_at(1)), *[("b", timestamp_at(1))] * 3],
        [("a", timestamp_at(2)), ("b", timestamp_at(2))],
        [
            *[("a", timestamp_at(3))] * 8,
            ("b", timestamp_at(3)),
            ("b", timestamp_at(40)),
        ],
    ]
    run_with_restarts(
        source,
        lambda: faulty_sink.run(
            lambda: windows.start(source.stream, faulty_sink, checkpoint)
        ),
        *batches,
    )
    assert sink.rows == [
        ("a", 1, timestamp_at(1), timestamp_at(3)),
        ("a", 2, timestamp_at(3), timestamp_at(3)),
        ("a", 3, timestamp_at(3), timestamp_at(3)),
        ("b", 1, timestamp_at(1), timestamp_at(1)),
        ("b", 2, timestamp_at(2), timestamp_at(40)),
    ]
    assert (
        collect_sorted(
            windows.apply(spark.createDataFrame(sum(batches, []), TIMED_WORDS_SCHEMA))
        )
        == sink.rows
    )


def test_running_reduce_retains_state_for_keys_absent_from_batch(inbox, checkpoint):
    source = inbox("key string, id long, value string")
    sink = RecordingSink("id", "value")
    reducer = RunningReduce(["key"], ["id"], str.__add__)
    run_with_restarts(
        source,
        lambda: reducer.start(source.stream, sink, checkpoint),
        [(None, 2, "b"), (None, 1, "a")],
        [("k", 3, "x")],
        [(None, 4, "c"), ("k", 5, "y")],
    )
    assert sink.rows == [(1, "a"), (2, "ab"), (3, "x"), (4, "abc"), (5, "xy")]


@pytest.mark.parametrize(
    ("reducer", "rule"),
    [
        (RunningReduce(["key"], ["id"], sub), sub),
        (RunningAggregate(["key"], ["id"], {"value": F.max}), max),
    ],
    ids=["python", "spark"],
)
def test_reducer_matches_sequential_results_across_batches(
    inbox, checkpoint, reducer, rule
):
    source = inbox("key string, id long, value long")
    sink = RecordingSink("id", "value")
    rows = [(None, i, i * 7 % 23) for i in range(30)]
    run_with_restarts(
        source,
        lambda: reducer.start(source.stream, sink, checkpoint),
        rows[:11],
        rows[11:],
    )
    assert sink.rows == list(
        enumerate(accumulate((value for _, _, value in rows), rule))
    )


def test_framer_reassembles_lines_split_across_chunks_and_batches(inbox, checkpoint):
    source = inbox("conn_id long, chunk_no long, payload binary")
    sink = RecordingSink()
    framer = LineFramer()
    run_with_restarts(
        source,
        lambda: framer.start(source.stream, sink, checkpoint),
        [(1, 0, b"one\ncaf\xc3"), (2, 0, b"tail\r"), (2, 1, b"")],
        [(1, 0, b"one\ncaf\xc3"), (1, 4, b"\xa9\r")],
        [(1, 5, b"\n\n"), (2, 2, b"")],
    )
    assert sink.batches == {
        0: [(1, 0, "one", 0)],
        1: [],
        2: [(1, 1, "café", 5), (1, 2, "", 5)],
    }
    framer.close(source.stream, sink, checkpoint)
    assert sink.rows[3:] == [(2, 0, "tail\r", 0)]

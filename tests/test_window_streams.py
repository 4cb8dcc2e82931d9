"""Tests that streaming windows close at the right time and without data loss."""

from datetime import UTC, datetime

import pytest

from tests.helpers import (
    RecordingSink,
    timestamp_at,
    run_with_restarts,
    make_record,
    collect_sorted,
)
from wordtide.jobs.window_counts import (
    start_event_time_count,
    start_late_output,
    start_top_words,
    start_trend_alerts,
    start_window_report,
)
from wordtide.operators.records import POSITION_COLUMNS, decode_payloads
from wordtide.operators.windows import sessionize, merged_window_count
from wordtide.sinks.folder import TextSink
from wordtide.sources.topics import RECORD_SCHEMA
from wordtide.streaming.clock import (
    drain_wall_clock_windows,
    with_clock_watermark,
    with_processing_time,
)
from wordtide.streaming.event_time import EventTimeWindows
from wordtide.streaming.matching import DeadlineMatcher
from wordtide.streaming.reducing import WindowReduce
from wordtide.streaming.runtime import LateRowsError, drain, write_stream

TIMED_LINES_SCHEMA = "arrived_at timestamp, line string"


def test_window_is_emitted_once_after_mid_window_restart(inbox, checkpoint):
    lines = inbox(TIMED_LINES_SCHEMA)
    sink = RecordingSink("window_start", "line")

    def start_query():
        return start_window_report(lines.stream, sink, checkpoint)

    run_with_restarts(lines, start_query, [(timestamp_at(0), "a")])
    assert sink.rows == []
    run_with_restarts(
        lines, start_query, [(timestamp_at(4.999999), "a"), (timestamp_at(5), "a b")]
    )
    assert sink.rows == [(timestamp_at(0), "a : 2")]
    run_with_restarts(lines, start_query, [(timestamp_at(10), None)])
    assert sink.rows == [
        (timestamp_at(0), "a : 2"),
        (timestamp_at(5), "a : 1"),
        (timestamp_at(5), "b : 1"),
    ]


def test_window_report_is_written_to_single_file(inbox, checkpoint, tmp_path):
    lines = inbox(TIMED_LINES_SCHEMA)
    words = [f"w{i}" for i in range(50)]
    lines.add((timestamp_at(0), " ".join(words)), (timestamp_at(5), None))
    drain(
        start_window_report(lines.stream, TextSink(str(tmp_path / "out")), checkpoint)
    )
    (text,) = filter(
        None, (path.read_text() for path in (tmp_path / "out").glob("part-*"))
    )
    assert sorted(text.splitlines()) == sorted(f"{word} : 1" for word in words)


def test_processing_time_window_fires_on_idle_stream(inbox, checkpoint):
    lines = inbox("line string")
    sink = RecordingSink("line", "window_end")
    lines.add(("a b a",))
    drain_wall_clock_windows(
        start_window_report(with_processing_time(lines.stream), sink, checkpoint, 2), 2
    )
    assert [line for line, _ in sink.rows] == ["a : 2", "b : 1"]
    assert all(
        end <= datetime.now(UTC) and end.timestamp() % 2 == 0 for _, end in sink.rows
    )


def test_lagging_source_holds_back_watermark(inbox, checkpoint):
    fast_source = inbox(TIMED_LINES_SCHEMA)
    slow_source = inbox(TIMED_LINES_SCHEMA)
    sink = RecordingSink("window_start", "word", "count", "sources")
    counts_df = merged_window_count(
        [with_clock_watermark(source.stream) for source in (fast_source, slow_source)],
        5,
    )

    def start_query():
        return write_stream(counts_df, sink, checkpoint)

    run_with_restarts(
        fast_source, start_query, [(timestamp_at(1), "a a")], [(timestamp_at(500), "b")]
    )
    assert sink.rows == []
    fast_source.add((timestamp_at(501), None))
    run_with_restarts(
        slow_source, start_query, [(timestamp_at(2), "a c"), (timestamp_at(6), None)]
    )
    assert sink.rows == [(timestamp_at(0), "a", 3, 2), (timestamp_at(0), "c", 1, 1)]


def test_future_event_time_does_not_make_other_records_late(
    inbox, checkpoint, tmp_path
):
    lines = inbox(f"created_at timestamp, {TIMED_LINES_SCHEMA}")
    windows = EventTimeWindows(5, wait_seconds=60)
    sink = RecordingSink("window_start", "word", "count")
    late_sink = RecordingSink("line")
    run_with_restarts(
        lines,
        lambda: start_event_time_count(lines.stream, sink, checkpoint, windows),
        [
            (timestamp_at(0), timestamp_at(1), "a"),
            (timestamp_at(90_000), timestamp_at(1), "ahead"),
        ],
        [(None, timestamp_at(64), "undated")],
        [
            (timestamp_at(0), timestamp_at(65), "a"),
            (timestamp_at(0), timestamp_at(65.000001), "late"),
            (timestamp_at(70), timestamp_at(70), "open"),
        ],
    )
    drain(start_late_output(lines.stream, late_sink, str(tmp_path / "late"), windows))
    assert sink.rows == [(timestamp_at(0), "a", 2)]
    assert late_sink.rows == [("late",), ("undated",)]


def test_session_gap_boundary_is_inclusive(inbox, checkpoint):
    lines = inbox(f"conn_id long, {TIMED_LINES_SCHEMA}")
    sink = RecordingSink()
    sessions_df = sessionize(
        with_clock_watermark(lines.stream), "conn_id", gap_seconds=30
    )
    run_with_restarts(
        lines,
        lambda: write_stream(sessions_df, sink, checkpoint),
        [(1, timestamp_at(0), "a b"), (None, timestamp_at(29), None)],
        [
            (1, timestamp_at(30), None),
            (1, timestamp_at(60.000001), " "),
            (None, timestamp_at(200), None),
        ],
    )
    assert sink.rows == [
        (1, timestamp_at(0), timestamp_at(30), 2, 2),
        (1, timestamp_at(60.000001), timestamp_at(60.000001), 1, 0),
    ]


def test_matcher_buffers_requests_while_response_stream_lags(spark, inbox, checkpoint):
    requests = inbox(f"id long, {TIMED_LINES_SCHEMA}")
    responses = inbox(TIMED_LINES_SCHEMA)
    matcher = DeadlineMatcher("line", deadline_seconds=60)
    sink = RecordingSink("id", "delay_us")
    combined_df = matcher.both_sides(requests.stream, responses.stream)

    def start_query():
        return matcher.start(combined_df, sink, checkpoint)

    request_rows = [
        (1, timestamp_at(0), "a"),
        (2, timestamp_at(10), "a"),
        (3, timestamp_at(11), "a"),
        (4, timestamp_at(0), "b"),
        (5, timestamp_at(300), "a"),
    ]
    run_with_restarts(requests, start_query, request_rows)
    assert sink.rows == []
    run_with_restarts(
        responses,
        start_query,
        [
            (timestamp_at(10), "a"),
            (timestamp_at(60), "b"),
            (timestamp_at(71.000001), "a"),
            (timestamp_at(310), None),
        ],
    )
    assert sink.rows == [(1, 10_000_000), (2, 0), (3, None), (4, 60_000_000)]
    state_df = matcher.state_table(combined_df, checkpoint).read(spark)
    assert collect_sorted(state_df, "arrived_at") == [
        (timestamp_at(300),),
        (timestamp_at(310),),
    ]


def test_python_reducer_keeps_open_window_state_across_batches(
    spark, inbox, checkpoint
):
    schema = "key string, time timestamp, value string"
    source = inbox(schema)
    sink = RecordingSink()
    reducer = WindowReduce(["key"], ["time"], str.__add__, seconds=5)
    first_batch = [("k", timestamp_at(2), "b"), ("k", timestamp_at(1), "a")]
    second_batch = [("k", timestamp_at(3), "c"), (None, timestamp_at(5), "d")]
    run_with_restarts(
        source,
        lambda: reducer.start(source.stream, sink, checkpoint),
        first_batch,
        second_batch,
    )
    assert sink.batches == {0: [], 1: [(timestamp_at(0), "k", "abc")]}
    static_df = spark.createDataFrame(first_batch + second_batch, schema)
    assert collect_sorted(reducer.apply(static_df)) == [
        (timestamp_at(0), "k", "abc"),
        (timestamp_at(5), None, "d"),
    ]


def redelivered_batches():
    """Return three same-timestamp records duplicated within and across batches, then a much later record."""
    first, second, third = (make_record(offset, b"a", second=2) for offset in range(3))
    return (
        [first, first],
        [first, second],
        [second, third],
        [make_record(9, None, second=500)],
    )


def test_top_words_deduplicate_redelivered_records(inbox, checkpoint):
    records = inbox(RECORD_SCHEMA)
    sink = RecordingSink("window_start", "word", "count")
    batches = redelivered_batches()
    run_with_restarts(
        records, lambda: start_top_words(records.stream, sink, checkpoint), *batches
    )
    assert sink.rows == [(timestamp_at(0), "a", 3)]


def test_event_time_windows_deduplicate_on_time_and_late_records(
    inbox, checkpoint, tmp_path
):
    records = inbox(RECORD_SCHEMA)
    sink = RecordingSink("word", "count")
    late_sink = RecordingSink("record_offset")
    lines_df = decode_payloads(records.stream)
    windows = EventTimeWindows(5, wait_seconds=60, identity=POSITION_COLUMNS)
    null_time_record = ("t", 0, 7, None, b"a", None, -1, [], timestamp_at(2))
    records.add(null_time_record, null_time_record)
    batches = redelivered_batches()
    run_with_restarts(
        records,
        lambda: start_event_time_count(lines_df, sink, checkpoint, windows),
        *batches,
    )
    drain(start_late_output(records.stream, late_sink, str(tmp_path / "late"), windows))
    assert (sink.rows, late_sink.rows) == ([("a", 3)], [(7,)])


@pytest.mark.parametrize(
    ("opening", "alerts"),
    [([], []), ([make_record(-1, None, second=-1)], [(timestamp_at(0), 3)])],
)
def test_trend_alerts_deduplicate_records_and_skip_first_window(
    inbox, checkpoint, opening, alerts
):
    records = inbox(RECORD_SCHEMA)
    sink = RecordingSink("window_start", "count")
    first_batch, *later_batches = redelivered_batches()

    def start_query():
        return start_trend_alerts(records.stream, sink, checkpoint, min_count=2)

    run_with_restarts(records, start_query, opening + first_batch, *later_batches)
    assert sink.rows == alerts


def test_redelivered_request_is_matched_once(inbox, checkpoint):
    requests = inbox(RECORD_SCHEMA)
    responses = inbox(RECORD_SCHEMA)
    matcher = DeadlineMatcher("payload", deadline_seconds=60)
    sink = RecordingSink("record_offset", "delay_us")
    combined_df = matcher.both_sides(
        requests.stream.select("record_offset", "arrived_at", "payload"),
        responses.stream,
    )
    responses.add(
        *[make_record(0, b"a", second=3)] * 2, make_record(1, None, second=500)
    )
    run_with_restarts(
        requests,
        lambda: matcher.start(combined_df, sink, checkpoint),
        *redelivered_batches(),
    )
    assert sink.rows == [(offset, 1_000_000) for offset in range(3)]


def test_late_row_for_closed_window_raises(inbox, checkpoint):
    lines = inbox(TIMED_LINES_SCHEMA)
    batches = ([(timestamp_at(60), "a")], [(timestamp_at(0), "late")])
    with pytest.raises(LateRowsError):
        run_with_restarts(
            lines,
            lambda: start_window_report(lines.stream, RecordingSink(), checkpoint),
            *batches,
        )

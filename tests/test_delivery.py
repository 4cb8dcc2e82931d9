"""Test publishing, relaying and deduplication, including failure recovery."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    AppendingSink,
    RecordingSink,
    timestamp_at,
    run_with_restarts,
    make_record,
    collect_sorted,
)
from wordtide.functions.python import make_flat_map_udf
from wordtide.jobs.delivery import (
    deduplicate_lines,
    with_publisher_time,
    start_fanout,
    start_publish,
    start_record_dedup,
    start_relay,
)
from wordtide.jobs.quarantine import decode_with_quarantine, parse_with_quarantine
from wordtide.jobs.reader_group import ConsumerGroup
from wordtide.jobs.recovery_drill import CrashDrill
from wordtide.operators.records import drop_retries, decode_payloads
from wordtide.plans.delivery import relay_crash_recovery
from wordtide.session import settings
from wordtide.sources.capture import COLUMNS, MIN_SLICES
from wordtide.sources.files import from_lines
from wordtide.sources.topics import RECORD_SCHEMA, FolderTopic
from wordtide.streaming.runtime import LateRowsError, drain, write_stream

STATE_ROW_METRICS_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


def test_deduplication_drops_retries_but_keeps_identical_lines(
    spark, inbox, tmp_path, checkpoint
):
    source = inbox("id long, sent_at timestamp, line string")
    topic = FolderTopic(str(tmp_path), "lines")
    source.add((1, timestamp_at(1), "same"), (2, timestamp_at(1), "same"))
    for attempt in ("first", "after-losing-progress"):
        drain(
            start_publish(
                source.stream, topic, str(tmp_path / attempt), "id", "sent_at"
            )
        )
    assert topic.read(spark).count() == 4
    assert (
        collect_sorted(decode_payloads(drop_retries(topic.read(spark))), "line")
        == [("same",)] * 2
    )

    sink = RecordingSink("arrived_at", "line")
    drain(
        write_stream(
            deduplicate_lines(with_publisher_time(topic.read_stream(spark))),
            sink,
            checkpoint,
        )
    )
    assert sink.rows == [(timestamp_at(1), "same")] * 2


@pytest.mark.parametrize(
    "second", [1, -timestamp_at(0).timestamp()], ids=["today", "at the epoch"]
)
def test_distinct_ids_with_same_timestamp_are_kept_across_batches(
    inbox, checkpoint, second
):
    source = inbox(RECORD_SCHEMA)
    sink = RecordingSink("line")
    batches = (
        [make_record(0, record_id, ids=[record_id], second=second)]
        for record_id in (b"1", b"2", b"1", b"3")
    )
    lines_df = deduplicate_lines(source.stream, slack_seconds=0)
    run_with_restarts(
        source, lambda: write_stream(lines_df, sink, checkpoint), *batches
    )
    assert sink.rows == [("1",), ("2",), ("3",)]


def test_watermark_evicts_ids_and_late_record_raises(spark, inbox, checkpoint):
    source = inbox(RECORD_SCHEMA)
    lines_df = deduplicate_lines(source.stream, slack_seconds=10)
    source.add(
        make_record(0, b"a", ids=[b"1"]),
        make_record(1, b"no id"),
        make_record(2, b"b", ids=[b"2"], second=60),
    )
    with settings(spark, STATE_ROW_METRICS_CONF):
        drain(query := write_stream(lines_df, RecordingSink(), checkpoint))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    with pytest.raises(LateRowsError):
        run_with_restarts(
            source,
            lambda: write_stream(lines_df, RecordingSink(), checkpoint),
            [make_record(3, b"old")],
        )


def test_fanout_delivers_to_all_topics_after_crash_between_writes(
    spark, inbox, tmp_path, checkpoint
):
    source, (red_topic, blue_topic) = inbox(RECORD_SCHEMA), (
        FolderTopic(str(tmp_path), name) for name in ("red", "blue")
    )
    faulty_sink = CrashDrill(red_topic)
    routing_udf = make_flat_map_udf(str.split)
    multi_topic_record = make_record(0, b"red blue red")
    source.add(
        multi_topic_record,
        multi_topic_record,
        make_record(1, b"blue"),
        make_record(2, b"blue"),
        make_record(3, b""),
        make_record(4, None),
    )

    def start_query():
        return start_fanout(
            source.stream,
            routing_udf,
            {"red": faulty_sink, "blue": blue_topic},
            checkpoint,
        )

    drain(query := faulty_sink.run(start_query))
    faulty_sink.confirm()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 6
    assert collect_sorted(red_topic.read(spark), "payload") == [(b"red blue red",)]
    assert collect_sorted(blue_topic.read(spark), "payload") == [
        (b"blue",),
        (b"blue",),
        (b"red blue red",),
    ]
    with pytest.raises(StreamingQueryException, match="no sink: green"):
        run_with_restarts(source, start_query, [make_record(5, b"green")])


def test_consumer_group_commits_after_publishing_and_resumes_without_checkpoint(
    spark, inbox, tmp_path
):
    source = inbox(RECORD_SCHEMA)
    broker = AppendingSink("payload")
    group = ConsumerGroup("g", "t", str(tmp_path / "positions"))
    commits_df = spark.createDataFrame(
        [(1, "g", "t", 0, 1, timestamp_at(-1)), (2, "g", "t", 0, 9, timestamp_at(0))],
        COLUMNS["offset_commits"],
    )
    group.take_over(commits_df, timestamp_at(0))
    source.add(
        make_record(0, b"read before"),
        make_record(1, b"backlog"),
        make_record(1, b"backlog"),
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        drain(
            group.start_relay(
                source.stream, CrashDrill(RecordingSink()), str(tmp_path / "crashed")
            )
        )
    assert collect_sorted(group.positions(spark)) == [("t", 0, 1)]

    drain(group.start_relay(source.stream, broker, str(tmp_path / "second")))
    source.add(make_record(5, b"new"))
    group.take_over(commits_df, timestamp_at(0))
    drain(group.start_relay(source.stream, broker, str(tmp_path / "third")))
    assert broker.rows == [(b"backlog",), (b"new",)]
    assert collect_sorted(group.positions(spark)) == [("t", 0, 6)]


def test_relay_forwards_only_payloads(spark, inbox, tmp_path, checkpoint):
    source = inbox(RECORD_SCHEMA)
    topic = FolderTopic(str(tmp_path), "copy")
    # The malformed payload is synthetic test data.
    run_with_restarts(
        source,
        lambda: start_relay(source.stream, topic, checkpoint),
        [make_record(0, b"a\xff", key=b"k", ids=[b"1"])],
        [make_record(1, None), make_record(2, b"")],
    )
    relayed_df = topic.read(spark)
    assert collect_sorted(relayed_df, "payload") == [
        (None,),
        (b"",),
        (b"a\xef\xbf\xbd",),
    ]
    assert (
        collect_sorted(relayed_df, "record_key", "headers", "created_at")
        == [(None, [], None)] * 3
    )


def test_crash_replays_only_in_flight_batch(inbox, checkpoint):
    source = inbox(RECORD_SCHEMA)
    broker = AppendingSink("payload")
    faulty_sink = CrashDrill(broker)
    source.add(make_record(0, b"saved"))
    drain(start_relay(source.stream, broker, checkpoint))
    run_with_restarts(
        source,
        lambda: faulty_sink.run(
            lambda: start_relay(source.stream, faulty_sink, checkpoint)
        ),
        [make_record(1, b"in flight")],
        [make_record(2, b"later")],
    )
    faulty_sink.confirm()
    assert Counter(payload for (payload,) in broker.rows) == {
        b"saved": 1,
        b"in flight": 2,
        b"later": 1,
    }


def test_crash_recovery_plan_recovers_in_long_replay(spark, small_capture):
    with settings(spark, {MIN_SLICES: "5"}):
        counts = collect_sorted(
            relay_crash_recovery(spark, small_capture), "sent", "published"
        )
    assert counts
    assert all(sent == published for sent, published in counts)


def test_crash_recovery_plan_raises_if_no_fault_is_injected(
    spark, small_capture, monkeypatch
):
    monkeypatch.setattr(CrashDrill, "write", lambda *_: None)
    with pytest.raises(RuntimeError, match="never reached"):
        relay_crash_recovery(spark, small_capture)


def test_record_dedup_drops_arbitrarily_late_retries(inbox, checkpoint):
    source = inbox(RECORD_SCHEMA)
    sink = RecordingSink("record_offset")
    no_id_record = make_record(3, b"x")
    year_seconds = 365 * 86_400
    run_with_restarts(
        source,
        lambda: start_record_dedup(source.stream, sink, checkpoint),
        [
            make_record(1, b"x", ids=[b"a"], second=2),
            make_record(2, b"x", ids=[b"a"], second=1),
            no_id_record,
        ],
        [
            make_record(4, b"x", ids=[b"b", b"a"], second=year_seconds),
            make_record(5, b"x", ids=[b"a", None]),
            no_id_record,
        ],
    )
    assert sink.batches == {0: [(2,), (3,)], 1: [(5,)]}


def test_quarantine_sinks_receive_malformed_input_unchanged(spark):
    # The malformed payload and line are synthetic test data.
    rows = [
        make_record(0, b"ok"),
        make_record(1, b"a\xff"),
        make_record(1, b"a\xff"),
        make_record(2, None),
    ]
    malformed_sink = RecordingSink("record_offset", "payload")
    rejected_sink = RecordingSink()
    decoded_df = decode_with_quarantine(
        spark.createDataFrame(rows, RECORD_SCHEMA), malformed_sink
    )
    parse_with_quarantine(from_lines(spark, ["a : 1", "a : "]), rejected_sink)
    assert collect_sorted(decoded_df, "record_offset", "status") == [
        (0, "ok"),
        (1, "malformed"),
        (2, "null"),
    ]
    assert (malformed_sink.rows, rejected_sink.rows) == ([(1, b"a\xff")], [("a : ",)])

"""Tests for file sources, the string generator, Kafka column mapping, captures and replays."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest

from tests.comparison import assert_matches_sql
from tests.helpers import RecordingSink, timestamp_at, collect_sorted
from wordtide.functions.headers import RECORD_ID_HEADER, get_header, get_record_time
from wordtide.operators.offsets import starting_offsets, resolve_starting_offsets
from wordtide.operators.records import drop_retries, decode_payloads, to_records
from wordtide.operators.windows import window_word_count
from wordtide.plans.catalog import get_reference_sql
from wordtide.plans.routing import socket_route_and_count
from wordtide.plans.windows import socket_window_count
from wordtide.session import settings
from wordtide.sources import capture
from wordtide.sources.files import read_text
from wordtide.sources.generator import StringGenerator
from wordtide.sources.replay import Replay, run_replays
from wordtide.sources.topics import RECORD_SCHEMA, from_kafka, to_kafka
from wordtide.storage import Location
from wordtide.streaming.clock import with_clock_watermark
from wordtide.streaming.runtime import write_stream

TIMED_LINES_SCHEMA = "arrived_at timestamp, line string"


def test_read_text_splits_on_line_feeds_and_rereads_duplicate_paths(spark, tmp_path):
    path = tmp_path / "some notes"
    # The invalid UTF-8 byte is synthetic test data.
    path.write_bytes(b"a\r\n\nb\rc\xff")
    assert collect_sorted(read_text(spark, [str(path)] * 2)) == sorted(
        [("a",), ("",), ("b\rc�",)] * 2
    )


def test_generator_output_matches_in_batch_and_streaming(spark, checkpoint):
    generator = StringGenerator(rows_per_second=2)
    sink = RecordingSink()
    expected = [(0, "547345cae1", 0), (1, "03ddf85112", 0), (2, "cdf56f9773", 1)]
    assert collect_sorted(generator.table(spark, 3)) == expected
    assert collect_sorted(StringGenerator(seed=1).table(spark, 1)) != expected[:1]

    query = write_stream(generator.stream(spark), sink, checkpoint)
    while len(sink.rows) < 3 and not query.awaitTermination(1):
        pass
    query.stop()
    assert sink.rows[:3] == expected


def test_kafka_round_trip_preserves_lines_ids_and_timestamps(spark):
    rows = [
        (b"1", timestamp_at(1), "é a"),
        (b"2", timestamp_at(2), "é a"),
        (b"3", timestamp_at(3), None),
    ]
    lines_df = spark.createDataFrame(rows, ["id", "time", "line"])
    published_df = to_kafka(to_records(lines_df, "id", "time"))
    kafka_df = published_df.union(published_df).selectExpr(
        "cast(null as binary) as key",
        "value",
        "'t' as topic",
        "0 as partition",
        "monotonically_increasing_id() as offset",
        "now() as timestamp",
        "0 as timestampType",
        "headers",
    )
    records_df = from_kafka(kafka_df)
    assert published_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert records_df.dtypes == spark.createDataFrame([], RECORD_SCHEMA).dtypes
    decoded_df = decode_payloads(drop_retries(records_df)).withColumns(
        {"id": get_header(RECORD_ID_HEADER), "time": get_record_time()}
    )
    assert collect_sorted(decoded_df, "id", "time", "line") == rows


def test_starting_offsets_resolve_from_consumer_group_commits(spark):
    rows = [
        (1, "g", 0, 9, timestamp_at(0)),
        (2, "g", 0, 7, timestamp_at(0)),
        (3, "g", 1, 5, timestamp_at(0)),
        (0, "g", 1, None, timestamp_at(1)),
    ]
    columns = ["commit_id", "group_name", "partition_id", "next_offset", "committed_at"]
    commits_df = spark.createDataFrame(
        [*rows, (4, "other", 2, 3, timestamp_at(0))], columns
    ).selectExpr("*", "'t' topic")
    offsets_df = resolve_starting_offsets(commits_df, "g", "t", timestamp_at(2))
    assert (
        starting_offsets(offsets_df, "t", partitions=3)
        == '{"t": {"0": 7, "1": -1, "2": -1}}'
    )


@pytest.mark.parametrize("plan", [socket_route_and_count, socket_window_count])
def test_plan_handles_unordered_files_exceeding_batch_size(
    spark, awkward_capture, tmp_path, monkeypatch, plan
):
    table_path = str(tmp_path / "socket_lines.parquet")
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        capture.CaptureReader(spark, awkward_capture).table("socket_lines").repartition(
            3
        ).write.parquet(table_path)
    batch_bytes = Location(spark, table_path).usage().size_bytes // 2
    monkeypatch.setattr(
        capture,
        "BATCH_BYTES_PER_CORE",
        batch_bytes // spark.sparkContext.defaultParallelism,
    )
    assert_matches_sql(
        plan(spark, str(tmp_path)), get_reference_sql(plan), str(tmp_path)
    )


def test_replay_is_time_ordered_and_keeps_ties_in_same_batch(spark, checkpoint):
    df = spark.createDataFrame(
        [(timestamp_at(n * 7 % 50), n) for n in range(400)], ["arrived_at", "id"]
    )
    replay = Replay.in_slices(df, 10)
    sink = RecordingSink()
    run_replays([replay], lambda: write_stream(replay.stream, sink, checkpoint))
    assert sink.rows == collect_sorted(df)
    assert len(sink.batches) == 10
    assert all(
        earlier[-1][0] < later[0][0]
        for earlier, later in pairwise(sink.batches.values())
    )


def test_small_table_is_replayed_in_two_slices(spark, small_capture):
    assert (
        capture.CaptureReader(spark, small_capture)
        .replay("socket_lines", "arrived_at")
        .slices_left
        == 2
    )


@pytest.mark.parametrize("seconds", [5, 7])
def test_windows_are_epoch_aligned_before_and_after_epoch(spark, checkpoint, seconds):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    duration = timedelta(seconds=seconds)
    times = [
        datetime(2, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        epoch,
        timestamp_at(1),
    ]
    replay = Replay.in_slices(
        spark.createDataFrame(zip(times, "abcd"), TIMED_LINES_SCHEMA), 2
    )
    sink = RecordingSink()
    counts_df = window_word_count(
        with_clock_watermark(replay.with_final_tick()), seconds
    )
    run_replays(
        [replay], lambda: write_stream(counts_df.drop("window_end"), sink, checkpoint)
    )
    assert sink.rows == [
        (time - (time - epoch) % duration, word, 1) for time, word in zip(times, "abcd")
    ]

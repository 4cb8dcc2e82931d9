"""Test the CLI commands, using local directories in place of sockets and Kafka brokers."""

import os
import subprocess
import sys
import time
from pathlib import Path

import pytest

from tests.helpers import AppendingSink, timestamp_at, make_record, collect_sorted
from wordtide import cli, commands
from wordtide.jobs.recovery_drill import CrashDrill
from wordtide.operators.records import drop_retries, decode_payloads
from wordtide.sources.capture import COLUMNS
from wordtide.sources.files import read_text
from wordtide.sources.topics import RECORD_SCHEMA, FolderTopic, KafkaTopic
from wordtide.streaming.clock import drain_wall_clock_windows
from wordtide.streaming.runtime import drain


def parse(*argv):
    return cli.build_parser().parse_args([str(arg) for arg in argv])


def run_command(spark, *argv):
    args = parse(*argv)
    return args.handler(spark, args)


def collect_lines(df):
    return [line for (line,) in collect_sorted(df, "line")]


def run_until(query, is_done, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    try:
        while not is_done():
            assert time.monotonic() < deadline
            query.awaitTermination(1)
    finally:
        query.stop()


@pytest.fixture
def typed(tmp_path):
    input_dir = tmp_path / "typed"
    input_dir.mkdir()
    (input_dir / "first").write_text("hi Hi hello hi\n")
    return input_dir


def test_default_topics_chain_the_jobs():
    assert parse("publish-feed").topic == parse("relay").source_topic
    assert parse("publish-feed").topic == parse("count-topic-to-topic").source_topic
    assert parse("publish-socket").topic == parse("count-topic").topic
    assert (parse("count-feed").rate, parse("publish-feed").rate) == (10_000, 100)
    assert (parse("count-topic").window, parse("count-topic-to-topic").window) == (5, 1)


def test_only_count_socket_requires_port():
    assert (parse("route-socket").host, parse("route-socket").port) == (
        "localhost",
        12345,
    )
    assert parse("count-socket", "--port", 9).port == 9
    with pytest.raises(SystemExit):
        parse("count-socket")


def test_kafka_options_are_passed_to_connector(spark, inbox, monkeypatch, checkpoint):
    captured_options = []

    def fake_read_stream(topic, _):
        captured_options.append(topic.read_options())
        return inbox(RECORD_SCHEMA).stream

    monkeypatch.setattr(KafkaTopic, "read_stream", fake_read_stream)
    options = "--brokers b:1 --topic t --group g --kafka-option maxOffsetsPerTrigger 9".split()
    run_command(spark, "count-topic", *options, "--checkpoint", checkpoint).stop()
    assert captured_options == [
        {
            "kafka.bootstrap.servers": "b:1",
            "subscribe": "t",
            "groupIdPrefix": "g",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": "9",
        }
    ]


def test_socket_job_rejects_existing_checkpoint(spark, tmp_path):
    (tmp_path / "_checkpoint" / "offsets").mkdir(parents=True)
    with pytest.raises(SystemExit, match="cannot be resumed"):
        run_command(spark, "route-socket", "--output", tmp_path)


def test_duplicate_input_paths_are_counted_twice(spark, typed, tmp_path):
    cli.run(
        spark,
        parse(
            "count-files",
            "--input",
            typed,
            "--input",
            typed,
            "--output",
            tmp_path / "out",
        ),
    )
    expected = ["(hello,1)", "(hello,2)", *(f"(hi,{count})" for count in range(1, 7))]
    assert collect_lines(read_text(spark, [str(tmp_path / "out")])) == expected


def test_count_files_defaults_to_sample_input_and_stdout(spark, capsys):
    cli.run(spark, parse("count-files"))
    assert {"(tide,1)", "(tide,2)", "(the,4)"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_count_feed_writes_counts_while_running(spark, tmp_path):
    query = run_command(spark, "count-feed", "--rate", 5, "--output", tmp_path)
    run_until(query, lambda: any(batch.numInputRows for batch in query.recentProgress))
    assert "547345cae1 : 1" in collect_lines(read_text(spark, [str(tmp_path)]))


def test_publish_feed_writes_records_while_running(spark, tmp_path):
    query = run_command(spark, "publish-feed", "--topic-root", tmp_path)
    run_until(query, lambda: any(batch.numInputRows for batch in query.recentProgress))
    assert "547345cae1" in collect_lines(
        decode_payloads(FolderTopic(str(tmp_path), "source-topic").read(spark))
    )


def test_second_feed_run_is_not_deduplicated_as_retry(spark, tmp_path):
    for _ in range(2):
        query = run_command(spark, "publish-feed", "--topic-root", tmp_path)
        run_until(
            query, lambda: any(batch.numInputRows for batch in query.recentProgress)
        )
    records_df = FolderTopic(str(tmp_path), "source-topic").read(spark)
    assert collect_lines(decode_payloads(drop_retries(records_df))) == collect_lines(
        decode_payloads(records_df)
    )
    assert collect_lines(decode_payloads(records_df)).count("547345cae1") == 2


def test_lines_republished_after_crash_keep_their_record_ids(
    spark, typed, monkeypatch, checkpoint
):
    (typed / "second").write_text("same\nsame\n")
    broker = AppendingSink("payload", "headers.header_value")
    faulty_sink = CrashDrill(broker)
    monkeypatch.setattr(
        KafkaTopic, "stream_writer", lambda _, df: faulty_sink.stream_writer(df)
    )
    drain(
        faulty_sink.run(
            lambda: run_command(
                spark,
                "publish-socket",
                "--lines-from",
                typed,
                "--checkpoint",
                checkpoint,
            )
        )
    )
    assert len(broker.rows) == 6
    payload_by_id = {record_id: payload for payload, (record_id,) in broker.rows}
    assert sorted(payload_by_id.values()) == [b"hi Hi hello hi", b"same", b"same"]


def test_two_processes_in_same_consumer_group_relay_each_record_once(
    spark, typed, tmp_path
):
    drain(
        run_command(
            spark,
            "publish-socket",
            "--lines-from",
            typed,
            "--topic",
            "t",
            "--topic-root",
            tmp_path,
        )
    )
    # SPARK_CONF_DIR has no Spark config files, so spark.checkpoint.dir is unset, as in a default install.
    environment = os.environ | {
        "SPARK_CONF_DIR": str(typed),
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
    }
    script = (
        "from wordtide import cli, commands; from wordtide.streaming.runtime import drain; "
        "args = cli.build_parser().parse_args(); drain(args.handler(cli.build_session(), args))"
    )
    command = [
        sys.executable,
        "-c",
        script,
        "relay",
        "--source-topic",
        "t",
        "--topic-root",
        str(tmp_path),
    ]
    for _ in range(2):
        subprocess.run(command, env=environment, cwd=tmp_path, check=True, timeout=300)
    assert collect_lines(
        decode_payloads(FolderTopic(str(tmp_path), "sink-topic").read(spark))
    ) == ["hi Hi hello hi"]


@pytest.fixture
def commits(spark, tmp_path):
    path = str(tmp_path / "commits")
    spark.createDataFrame(
        [(1, "g", "t", 0, 1, timestamp_at(0))], COLUMNS["offset_commits"]
    ).write.parquet(path)
    return path


def test_commands_start_from_committed_offsets(spark, commits, tmp_path, capsys):
    records_df = spark.createDataFrame(
        [make_record(0, b"read"), make_record(1, b"backlog")], RECORD_SCHEMA
    )
    records_df.write.parquet(str(tmp_path / "t" / "captured"))
    options = ("--topic-root", tmp_path, "--group", "g", "--commits", commits)
    for name in ("first", "second"):
        drain(
            run_command(
                spark,
                "relay",
                "--source-topic",
                "t",
                *options,
                "--checkpoint",
                tmp_path / name,
            )
        )
    drain_wall_clock_windows(
        run_command(spark, "count-topic", "--topic", "t", "--window", 1, *options), 1
    )
    assert collect_lines(
        decode_payloads(FolderTopic(str(tmp_path), "sink-topic").read(spark))
    ) == ["backlog"]
    assert capsys.readouterr().out.splitlines() == ["backlog : 1"]


def test_commits_are_passed_to_connector_as_starting_offsets(
    spark, commits, inbox, monkeypatch, tmp_path
):
    captured_offsets = []

    def fake_read_stream(topic, _):
        captured_offsets.append(topic.starting_offsets)
        return inbox(RECORD_SCHEMA).stream

    monkeypatch.setattr(KafkaTopic, "read_stream", fake_read_stream)
    monkeypatch.setattr(commands, "lasting_root", lambda _: None)
    options = ("--topic", "t", "--group", "g", "--commits", commits, "--partitions", 2)
    with pytest.raises(SystemExit, match="lasting folder"):
        run_command(spark, "count-topic", *options)
    run_command(
        spark, "count-topic", *options, "--checkpoint", tmp_path / "progress"
    ).stop()
    assert captured_offsets == ['{"t": {"0": 1, "1": -1}}']


def test_count_socket_prints_window_counts(spark, typed, capsys):
    drain_wall_clock_windows(
        run_command(spark, "count-socket", "--lines-from", typed, "--window", 1), 1
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "Hi : 1",
        "hello : 1",
        "hi : 2",
    ]


def test_route_socket_writes_one_directory_per_route_and_resumes(
    spark, typed, tmp_path
):
    for name in ("second", "third"):
        (typed / name).write_text("hi\n")
        drain(
            run_command(
                spark,
                "route-socket",
                "--lines-from",
                typed,
                "--output",
                tmp_path / "out",
            )
        )
    assert collect_lines(read_text(spark, [f"{tmp_path}/out/equalFive"])) == [
        "hello=5 : 1"
    ]
    assert collect_lines(read_text(spark, [f"{tmp_path}/out/main"]))[-1] == "hi : 4"


def test_publish_relay_and_window_counts_end_to_end(spark, typed, tmp_path, capsys):
    options = ("--topic-root", tmp_path / "topics")
    drain(run_command(spark, "publish-socket", "--lines-from", typed, *options))
    for _ in range(2):
        drain(
            run_command(
                spark,
                "relay",
                "--source-topic",
                "line-topic",
                "--sink-topic",
                "source-topic",
                *options,
            )
        )
    drain_wall_clock_windows(run_command(spark, "count-topic-to-topic", *options), 1)
    drain_wall_clock_windows(
        run_command(spark, "count-topic", "--window", 1, "--drop-retries", *options), 1
    )

    published_df = decode_payloads(
        FolderTopic(str(tmp_path / "topics"), "sink-topic").read(spark)
    )
    assert collect_lines(published_df) == ["Hi: 1", "hello: 1", "hi: 2"]
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "Hi : 1",
        "hello : 1",
        "hi : 2",
    ]


def test_watch_folder_writes_totals_per_file(spark, typed, tmp_path):
    drain(
        run_command(
            spark, "watch-folder", "--input", typed, "--output", tmp_path / "out"
        )
    )
    updates_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(updates_df, "file_name", "word", "total") == [
        ("first", "hello", 1),
        ("first", "hi", 3),
    ]


def test_plan_command_writes_result_to_parquet(spark, small_capture, tmp_path):
    cli.run(
        spark,
        parse(
            "plan", "word_totals", "--data", small_capture, "--output", tmp_path / "out"
        ),
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["word", "count"]

"""CLI command handlers that configure each job's source, sink and checkpoint location."""

import hashlib
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from wordtide.jobs import file_count
from wordtide.jobs.delivery import (
    deduplicate_lines,
    get_publisher_id,
    start_publish,
    start_relay,
)
from wordtide.jobs.reader_group import ConsumerGroup
from wordtide.jobs.routing import start_route_and_count
from wordtide.jobs.running_counts import start_file_totals, start_running_count
from wordtide.jobs.window_counts import start_window_publish, start_window_report
from wordtide.operators.offsets import filter_from_offsets, starting_offsets
from wordtide.operators.records import decode_payloads
from wordtide.operators.routing import LENGTH_TAGS
from wordtide.plans.catalog import get_all_plans
from wordtide.sinks.base import Sink
from wordtide.sinks.console import PrintSink
from wordtide.sinks.folder import ParquetSink, TextSink
from wordtide.sources.files import watch_numbered_lines, watch_text
from wordtide.sources.generator import StringGenerator
from wordtide.sources.sockets import read_socket
from wordtide.sources.topics import FolderTopic, KafkaTopic, Topic
from wordtide.storage import Location, ScratchFolder, lasting_root, materialize
from wordtide.streaming.clock import with_processing_time


def count_files(spark: SparkSession, args: Namespace) -> None:
    """Write a running count of the words in text files."""
    file_count.count_files(spark, args.input, args.output)


def count_feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a running count of generated strings."""
    feed_df = StringGenerator(args.seed, args.rate).stream(spark)
    return start_running_count(
        feed_df, _create_text_sink(args.output), _checkpoint(spark, args)
    )


def count_socket(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count words from a socket in processing-time windows."""
    lines_df = with_processing_time(_read_socket_lines(spark, args))
    return start_window_report(
        lines_df, _create_text_sink(args.output), _checkpoint(spark, args), args.window
    )


def route_socket(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route words from a socket by length, and count the short ones."""
    sinks = {
        tag: _create_text_sink(args.output and f"{args.output}/{tag}")
        for tag in LENGTH_TAGS
    }
    return start_route_and_count(
        _read_socket_lines(spark, args), sinks, _checkpoint(spark, args)
    )


def count_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count words from a topic in processing-time windows."""
    group, checkpoint = _join_consumer_group(spark, args, args.topic)
    lines_df = _to_timestamped_lines(_subscribe(spark, args, group), args)
    return start_window_report(
        lines_df, _create_text_sink(args.output), checkpoint, args.window
    )


def count_topic_to_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count words from a topic in windows, and publish the counts to another topic."""
    group, checkpoint = _join_consumer_group(
        spark, args, args.source_topic, args.sink_topic
    )
    lines_df = _to_timestamped_lines(_subscribe(spark, args, group), args)
    return start_window_publish(
        lines_df, _create_topic(args, args.sink_topic), checkpoint, args.window
    )


def relay(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Copy record values from one topic to another."""
    group, checkpoint = _join_consumer_group(
        spark, args, args.source_topic, args.sink_topic
    )
    records_df = _subscribe(spark, args, group)
    sink = _create_topic(args, args.sink_topic)
    if args.drop_retries:
        records_df = deduplicate_lines(
            records_df.withColumn("arrived_at", current_timestamp()), args.retry_seconds
        )
    start_query = group.start_relay if group.is_stored(spark) else start_relay
    return start_query(records_df, sink, checkpoint)


def publish_feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish generated strings to a topic."""
    feed_df = StringGenerator(args.seed, args.rate).stream(spark)
    checkpoint = _checkpoint(spark, args)
    records_df = feed_df.withColumn(
        "record_id", concat_ws(":", lit(get_publisher_id(spark, checkpoint)), "id")
    )
    return start_publish(
        records_df, _create_topic(args, args.topic), checkpoint, "record_id"
    )


def publish_socket(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish socket lines to a topic."""
    lines_df = _read_socket_lines(spark, args, watch_numbered_lines)
    return start_publish(
        lines_df, _create_topic(args, args.topic), _checkpoint(spark, args), "line_id"
    )


def watch_folder(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update running word totals as text files arrive in a directory."""
    lines_df = watch_text(spark, args.input, args.whole_files, args.batch_mb << 20)
    return start_file_totals(
        lines_df, ParquetSink(args.output), _checkpoint(spark, args)
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on a capture, and write the result as Parquet or show its first rows."""
    result_df = get_all_plans()[args.name](spark, args.data)
    if args.output is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(args.output)


def _read_socket_lines(
    spark: SparkSession, args: Namespace, read_file_stream: Callable = watch_text
) -> DataFrame:
    if args.lines_from is not None:
        return read_file_stream(spark, args.lines_from)
    checkpoint = _resolve_checkpoint(args)
    if checkpoint is not None and Location(spark, checkpoint).names():
        raise SystemExit(
            "a socket cannot be resumed; give a new --output and --checkpoint"
        )
    return read_socket(spark, args.host, args.port)


def _create_topic(args: Namespace, name: str, **reader_options: str) -> Topic:
    if args.topic_root is None:
        return KafkaTopic(
            args.brokers, name, options=dict(args.kafka_option), **reader_options
        )
    return FolderTopic(args.topic_root, name)


def _subscribe(spark: SparkSession, args: Namespace, group: ConsumerGroup) -> DataFrame:
    """Stream the consumer group's topic, resuming from its stored offsets if it has any."""
    topic = _create_topic(
        args, group.topic, group=group.name, starting_offsets=args.starting_offsets
    )
    if not group.is_stored(spark):
        return topic.read_stream(spark)
    stored_offsets_df = materialize(group.positions(spark), "positions")
    if isinstance(topic, FolderTopic):
        return filter_from_offsets(topic.read_stream(spark), stored_offsets_df)
    if args.partitions is None:
        raise SystemExit(
            "give --partitions, since Kafka must be told where to start in each of them"
        )
    offsets = starting_offsets(stored_offsets_df, group.topic, args.partitions)
    return replace(topic, starting_offsets=offsets).read_stream(spark)


def _to_timestamped_lines(records: DataFrame, args: Namespace) -> DataFrame:
    if args.drop_retries:
        return deduplicate_lines(
            with_processing_time(records, memory_seconds=args.retry_seconds)
        )
    return with_processing_time(decode_payloads(records))


def _create_text_sink(output: str | None) -> Sink:
    return PrintSink() if output is None else TextSink(output)


def _resolve_checkpoint(args: Namespace) -> str | None:
    """Return the checkpoint path, by default under the output directory so the two stay in sync."""
    return args.checkpoint or (args.output and f"{args.output}/_checkpoint")


def _checkpoint(spark: SparkSession, args: Namespace) -> str:
    return _resolve_checkpoint(args) or ScratchFolder(spark, args.command).path


def _join_consumer_group(
    spark: SparkSession, args: Namespace, *topics: str
) -> tuple[ConsumerGroup, str]:
    """Return the consumer group for the first topic, and its checkpoint path.

    By default both use a persistent directory keyed by job, group and topics, so later runs can resume.
    """
    if args.topic_root is not None:
        groups_root = f"{args.topic_root}/_groups"
        brokers = ""
    else:
        groups_root, brokers = (
            persistent_root := lasting_root(spark)
        ) and f"{persistent_root}/groups", args.brokers
    subscription_hash = hashlib.sha256(
        "\n".join([brokers, args.group, *topics]).encode()
    ).hexdigest()[:16]
    state_dir = (
        f"{groups_root}/{args.command}-{subscription_hash}"
        if groups_root
        else _resolve_checkpoint(args)
    )
    if state_dir is None:
        raise SystemExit(
            "a reader group needs a lasting folder; give --checkpoint or spark.checkpoint.dir"
        )
    group = ConsumerGroup(args.group, topics[0], f"{state_dir}/positions")
    if args.commits is not None:
        records_df = (
            None
            if args.topic_root is None
            else _create_topic(args, group.topic).read(spark)
        )
        group.take_over(spark.read.parquet(args.commits), datetime.now(UTC), records_df)
    return group, _resolve_checkpoint(args) or state_dir

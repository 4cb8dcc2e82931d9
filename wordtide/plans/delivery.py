"""Plans for publishing, relaying and multi-job pipelines, using directory-backed topics."""

from datetime import UTC, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, when
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.headers import RECORD_ID_HEADER, get_int_header
from wordtide.jobs.delivery import (
    deduplicate_lines,
    with_publisher_time,
    start_fanout,
    start_publish,
    start_record_dedup,
    start_relay,
)
from wordtide.jobs.reader_group import ConsumerGroup
from wordtide.jobs.recovery_drill import CrashDrill
from wordtide.jobs.topic_names import LINE_TOPIC, SINK_TOPIC, SOURCE_TOPIC
from wordtide.jobs.window_counts import (
    REPORT_SCHEMA,
    parse_published_counts,
    start_window_publish,
    start_window_report,
)
from wordtide.operators.records import (
    POSITION_COLUMNS,
    drop_retries,
    payload_size,
    decode_payloads,
    parse_source_position,
)
from wordtide.operators.traffic import count_lines_by_dataset
from wordtide.operators.words import union_all
from wordtide.plans import sql
from wordtide.plans.windows import SOCKET_WINDOW_COUNT_SQL
from wordtide.plans.workspace import Workspace
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import Replay, run_replays
from wordtide.sources.topics import FolderTopic
from wordtide.streaming.runtime import drain

TAKEOVER = datetime(2024, 3, 1, tzinfo=UTC)

# A line is routed to every topic whose pattern matches at least one of its words.
WORD_TOPICS = {
    "mention-topic": r"@\S+",
    "hashtag-topic": r"#\S+",
    "number-topic": "[0-9]+",
}


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed to the source topic and return the topic's deduplicated records."""
    workspace = Workspace(spark, "feed-publish")
    feed = CaptureReader(spark, data_dir).stream("feed_strings")
    topic = _create_topic(workspace, SOURCE_TOPIC)
    drain(start_publish(feed, topic, workspace.checkpoint, record_id="seq_no"))
    consumed = decode_payloads(drop_retries(topic.read(spark)))
    return consumed.select(
        get_int_header(RECORD_ID_HEADER).alias("seq_no"), "topic", "line"
    )


FEED_PUBLISH_SQL = "SELECT seq_no, 'source-topic' AS topic, line FROM feed_strings"


def socket_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the socket lines to the line topic and return the topic's deduplicated records."""
    workspace = Workspace(spark, "socket-publish")
    lines = CaptureReader(spark, data_dir).stream("socket_lines")
    topic = _create_topic(workspace, LINE_TOPIC)
    drain(start_publish(lines, topic, workspace.checkpoint, record_id="line_id"))
    consumed = decode_payloads(drop_retries(topic.read(spark)))
    line_id = get_int_header(RECORD_ID_HEADER).alias("line_id")
    return consumed.select(line_id, "topic", "line", payload_size().alias("size_bytes"))


SOCKET_PUBLISH_SQL = """
SELECT line_id, 'line-topic' AS topic, line, strlen(line) AS size_bytes FROM socket_lines
"""


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the source topic, restarting partway through, and return the sink topic's records."""
    workspace = Workspace(spark, "relay")
    replay = _replay_source_topic(CaptureReader(spark, data_dir))
    sink = _create_topic(workspace, SINK_TOPIC)
    run_replays(
        [replay], lambda: start_relay(replay.stream, sink, workspace.checkpoint)
    )
    return decode_payloads(sink.read(spark)).select(
        "topic", "line", payload_size().alias("size_bytes")
    )


TOPIC_RELAY_SQL = f"""
SELECT 'sink-topic' AS topic, line, strlen(line) AS size_bytes
FROM {sql.DELIVERIES} deliveries WHERE deliveries.topic = 'source-topic'
"""


def relay_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a crash into a running relay and return each line's ``sent`` and ``published`` counts."""
    capture = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "relay-drill")
    replay = _replay_source_topic(capture)
    sink = _create_topic(workspace, SINK_TOPIC)
    # The fault injector monitors a job at startup, and the replay restarts the job for its last slice.
    num_batches = replay.slices_left
    fault_sink = CrashDrill(sink, crash_at=num_batches - 1)
    run_replays(
        [replay],
        lambda: fault_sink.run(
            lambda: start_relay(replay.stream, fault_sink, workspace.checkpoint)
        ),
    )
    if num_batches:
        fault_sink.confirm()
    sent = capture.table("topic_records").filter(col("topic") == SOURCE_TOPIC)
    return count_lines_by_dataset(
        {"sent": decode_payloads(sent), "published": decode_payloads(sink.read(spark))}
    )


RELAY_CRASH_RECOVERY_SQL = f"""
SELECT line, count(*) AS sent, count(*) AS published
FROM {sql.DELIVERIES} WHERE topic = 'source-topic' GROUP BY line
"""


def group_takeover_relay(
    spark: SparkSession,
    data_dir: str,
    group_name: str = "relay-group",
    takeover_at: datetime = TAKEOVER,
) -> DataFrame:
    """Take over a consumer group and return the relayed records with the offsets the relay commits.

    The relay uses a new checkpoint on every start, so it resumes from the stored offsets alone.
    """
    capture = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "takeover")
    run_ids = count()
    group = ConsumerGroup(group_name, SOURCE_TOPIC, workspace.path("positions"))
    sink = _create_topic(workspace, SINK_TOPIC)
    group.take_over(
        capture.table("offset_commits"), takeover_at, log=capture.table("topic_records")
    )
    topic_filter = col("topic") == SOURCE_TOPIC
    replay = capture.replay(
        "topic_records",
        *POSITION_COLUMNS,
        "payload",
        order="record_offset",
        where=topic_filter,
    )
    run_replays(
        [replay],
        lambda: group.start_relay(
            replay.stream, sink, workspace.path(f"start-{next(run_ids)}")
        ),
    )
    saved_offsets = group.positions(spark).select(
        "partition_id", col("next_offset").alias("saved_offset")
    )
    relayed = decode_payloads(sink.read(spark)).select(*parse_source_position(), "line")
    return relayed.join(saved_offsets, "partition_id", "left")


GROUP_TAKEOVER_RELAY_SQL = f"""
WITH log AS (
    SELECT *, 1 + max(record_offset) FILTER (arrived_at < '{TAKEOVER}')
        OVER (PARTITION BY partition_id) AS log_end
    FROM {sql.RECORDS} WHERE topic = 'source-topic'
), committed AS (
    SELECT partition_id, next_offset FROM offset_commits
    WHERE group_name = 'relay-group' AND topic = 'source-topic' AND committed_at < '{TAKEOVER}'
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT partition_id, record_offset, line,
       1 + max(record_offset) OVER (PARTITION BY partition_id) AS saved_offset
FROM log LEFT JOIN committed USING (partition_id)
WHERE record_offset >= coalesce(next_offset, log_end, record_offset)
"""


def topic_fanout_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out lines to the mention, hashtag and number topics and return their deduplicated records.

    The job crashes once, after writing the last batch to only the first topic, and is then restarted.
    """

    def select_topics(line: Column) -> Column:
        matches = (
            when(line.rlike(rf"(?<!\S){pattern}(?!\S)"), name)
            for name, pattern in WORD_TOPICS.items()
        )
        return array_compact(array(*matches))

    workspace = Workspace(spark, "fanout")
    replay = CaptureReader(spark, data_dir).replay_records(
        "payload", topic=SOURCE_TOPIC
    )
    first_topic, *other_topics = topics = [
        _create_topic(workspace, name) for name in WORD_TOPICS
    ]
    num_batches = replay.slices_left
    fault_sink = CrashDrill(first_topic, crash_at=num_batches - 1)

    def start_query() -> StreamingQuery:
        sinks = {first_topic.name: fault_sink} | {
            topic.name: topic for topic in other_topics
        }
        return start_fanout(replay.stream, select_topics, sinks, workspace.checkpoint)

    run_replays([replay], lambda: fault_sink.run(start_query))
    if num_batches:
        fault_sink.confirm()
    consumed = decode_payloads(
        union_all([drop_retries(topic.read(spark)) for topic in topics])
    )
    return consumed.select(
        col("topic").alias("sink_topic"), *parse_source_position(), "line"
    )


TOPIC_FANOUT_PUBLISH_SQL = f"""
SELECT DISTINCT CASE WHEN word LIKE '@_%' THEN 'mention-topic' WHEN word LIKE '#_%' THEN 'hashtag-topic'
                     WHEN regexp_full_match(word, '[0-9]+') THEN 'number-topic' END AS sink_topic,
       partition_id, record_offset, line
FROM {sql.unnest_raw_words(sql.DELIVERIES)} WHERE topic = 'source-topic' AND sink_topic IS NOT NULL
"""


def record_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by dropping redeliveries and publisher retries."""
    workspace = Workspace(spark, "record-dedup")
    replay = CaptureReader(spark, data_dir).replay_records("payload", "headers")
    run_replays(
        [replay],
        lambda: start_record_dedup(
            replay.stream, workspace.output, workspace.checkpoint
        ),
    )
    deduplicated = workspace.results(
        "topic string, partition_id bigint, record_offset bigint, payload binary"
    )
    return decode_payloads(deduplicated).drop("payload")


RECORD_ID_DEDUP_SQL = f"""
SELECT topic, partition_id, record_offset, line
FROM (SELECT *, list_filter(headers, lambda h: h.header_key = 'record-id')[-1].header_value AS id
      FROM {sql.RECORDS})
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY topic, id ORDER BY arrived_at, partition_id, record_offset) = 1
"""


def feed_to_relay_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and relay the feed, then count each line in the feed, source topic and sink topic."""
    capture = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "feed-relay-chain")
    replay = capture.replay(
        "feed_strings", "seq_no", "emitted_at", "line", order="emitted_at"
    )
    intermediate_topic = _create_topic(workspace, SOURCE_TOPIC)
    sink = _create_topic(workspace, SINK_TOPIC)
    consumed = deduplicate_lines(
        with_publisher_time(intermediate_topic.read_stream(spark))
    )
    run_replays(
        [replay],
        lambda: start_publish(
            replay.stream,
            intermediate_topic,
            workspace.path("publisher"),
            "seq_no",
            "emitted_at",
        ),
        lambda: start_relay(consumed, sink, workspace.path("relay")),
    )
    datasets = {
        "fed": capture.table("feed_strings"),
        "published": decode_payloads(drop_retries(intermediate_topic.read(spark))),
        "relayed": decode_payloads(sink.read(spark)),
    }
    return count_lines_by_dataset(datasets)


FEED_TO_RELAY_CHAIN_SQL = """
SELECT line, count(*) AS fed, count(*) AS published, count(*) AS relayed FROM feed_strings GROUP BY line
"""


def feed_to_window_count_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, count words per second in a downstream job and return the sink topic's counts."""
    workspace = Workspace(spark, "feed-window-chain")
    sent_at = col("emitted_at").alias("arrived_at")
    replay = CaptureReader(spark, data_dir).replay(
        "feed_strings", "seq_no", sent_at, "line"
    )
    intermediate_topic = _create_topic(workspace, SOURCE_TOPIC)
    sink = _create_topic(workspace, SINK_TOPIC)
    run_replays(
        [replay],
        lambda: start_publish(
            replay.stream,
            intermediate_topic,
            workspace.path("publisher"),
            "seq_no",
            "arrived_at",
        ),
        lambda: start_window_publish(
            _read_downstream_lines(replay, intermediate_topic),
            sink,
            workspace.path("counter"),
        ),
    )
    return parse_published_counts(sink.read(spark))


FEED_TO_WINDOW_COUNT_CHAIN_SQL = f"""
SELECT {sql.window(1, "emitted_at")} AS window_start, word, count(*) AS count, 'sink-topic' AS topic,
       word || ': ' || count AS line
FROM {sql.unnest_raw_words("feed_strings")} GROUP BY window_start, word
"""


def socket_to_window_count_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the socket lines, count words per window in a downstream job and return its report."""
    workspace = Workspace(spark, "socket-window-chain")
    replay = CaptureReader(spark, data_dir).replay(
        "socket_lines", "line_id", "arrived_at", "line"
    )
    intermediate_topic = _create_topic(workspace, LINE_TOPIC)
    run_replays(
        [replay],
        lambda: start_publish(
            replay.stream,
            intermediate_topic,
            workspace.path("publisher"),
            "line_id",
            "arrived_at",
        ),
        lambda: start_window_report(
            _read_downstream_lines(replay, intermediate_topic),
            workspace.output,
            workspace.path("counter"),
        ),
    )
    return workspace.results(REPORT_SCHEMA)


SOCKET_TO_WINDOW_COUNT_CHAIN_SQL = SOCKET_WINDOW_COUNT_SQL


def _create_topic(workspace: Workspace, name: str) -> FolderTopic:
    return FolderTopic(workspace.path("topics"), name)


def _replay_source_topic(capture: CaptureReader) -> Replay:
    topic_filter = col("topic") == SOURCE_TOPIC
    return capture.replay("topic_records", "arrived_at", "payload", where=topic_filter)


def _read_downstream_lines(replay: Replay, topic: FolderTopic) -> DataFrame:
    """Stream deduplicated lines from a topic populated by ``replay``, followed by its final tick."""
    return deduplicate_lines(
        replay.with_final_tick(with_publisher_time(topic.read_stream(replay.spark)))
    )

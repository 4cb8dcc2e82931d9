"""Windowed counts over replayed streams. Arrival timestamps serve as processing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wordtide.functions.text import raw_words
from wordtide.jobs.drift import DriftMonitor
from wordtide.jobs.topic_names import LINE_TOPIC, SINK_TOPIC, SOURCE_TOPIC
from wordtide.jobs.window_counts import (
    REPORT_SCHEMA,
    parse_published_counts,
    start_event_time_count,
    start_late_output,
    start_top_words,
    start_trend_alerts,
    start_window_publish,
    start_window_report,
)
from wordtide.operators.records import POSITION_COLUMNS, decode_payloads
from wordtide.operators.windows import (
    sessionize,
    merged_window_count,
    window_word_count,
)
from wordtide.operators.words import explode_words
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sinks.folder import ParquetSink
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import Replay, run_replays
from wordtide.sources.topics import FolderTopic
from wordtide.streaming.clock import (
    drain_wall_clock_windows,
    with_clock_watermark,
    with_processing_time,
)
from wordtide.streaming.count_windows import CountWindows
from wordtide.streaming.event_time import EventTimeWindows
from wordtide.streaming.runtime import write_stream


def socket_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the socket lines per 5-second tumbling window, reporting through a single writer."""
    workspace = Workspace(spark, "socket-windows")
    replay = _replay_socket(CaptureReader(spark, data_dir))
    lines_df = replay.with_final_tick()
    run_replays(
        [replay],
        lambda: start_window_report(lines_df, workspace.output, workspace.checkpoint),
    )
    return workspace.results(REPORT_SCHEMA)


SOCKET_WINDOW_COUNT_SQL = f"""
SELECT {sql.window(5)} AS window_start, word, count(*) AS count, word || ' : ' || count AS line
FROM {sql.unnest_raw_words("socket_lines")} GROUP BY window_start, word
"""


def topic_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the line topic per 5-second tumbling window, reporting through a single writer."""
    workspace = Workspace(spark, "topic-windows")
    replay = _replay_topic(CaptureReader(spark, data_dir), LINE_TOPIC)
    lines_df = decode_payloads(replay.with_final_tick())
    run_replays(
        [replay],
        lambda: start_window_report(lines_df, workspace.output, workspace.checkpoint),
    )
    return workspace.results(REPORT_SCHEMA)


TOPIC_WINDOW_COUNT_SQL = f"""
SELECT {sql.window(5)} AS window_start, word, count(*) AS count, word || ' : ' || count AS line
FROM {sql.unnest_raw_words(sql.DELIVERIES)} WHERE topic = 'line-topic' GROUP BY window_start, word
"""


def topic_to_topic_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source topic's word counts per 1-second window to the sink topic and read them back."""
    workspace = Workspace(spark, "published-windows")
    replay = _replay_topic(CaptureReader(spark, data_dir), SOURCE_TOPIC)
    lines_df = decode_payloads(replay.with_final_tick())
    sink = FolderTopic(workspace.path("topics"), SINK_TOPIC)
    run_replays(
        [replay], lambda: start_window_publish(lines_df, sink, workspace.checkpoint)
    )
    return parse_published_counts(sink.read(spark))


TOPIC_TO_TOPIC_WINDOW_COUNT_SQL = f"""
SELECT {sql.window(1)} AS window_start, word, count(*) AS count, 'sink-topic' AS topic,
       word || ': ' || count AS line
FROM {sql.unnest_raw_words(sql.DELIVERIES)} words WHERE words.topic = 'source-topic'
GROUP BY window_start, word
"""


def live_clock_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 5-second wall-clock windows and return each word's total and number of windows.

    The run ends once the wall clock closes the last window, even though no more input arrives.
    """
    workspace = Workspace(spark, "live-windows")
    window_seconds = 5
    lines_df = with_processing_time(
        CaptureReader(spark, data_dir).stream("socket_lines").select("line")
    )
    counts_df = window_word_count(with_clock_watermark(lines_df), window_seconds)
    drain_wall_clock_windows(
        write_stream(counts_df, workspace.output, workspace.checkpoint), window_seconds
    )
    results_df = workspace.results("word string, count bigint")
    return results_df.groupBy("word").agg(
        F.sum("count").alias("count"), count("*").alias("windows")
    )


def event_time_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all topics in 5-second event-time windows with one minute of allowed lateness.

    Records that exceed the allowed lateness or have no ``created_at`` go to a side output.
    """
    workspace = Workspace(spark, "event-time-windows")
    windows = EventTimeWindows(seconds=5, wait_seconds=60, identity=POSITION_COLUMNS)
    replay = CaptureReader(spark, data_dir).replay_records("created_at", "payload")
    lines_df = decode_payloads(replay.with_final_tick())
    late_sink = ParquetSink(workspace.path("late"))
    run_replays(
        [replay],
        lambda: start_event_time_count(
            lines_df, workspace.output, workspace.checkpoint, windows
        ),
        lambda: start_late_output(
            replay.stream, late_sink, workspace.path("late-checkpoint"), windows
        ),
    )
    return workspace.results("window_start timestamp, word string, count bigint")


EVENT_TIME_WINDOW_COUNT_SQL = f"""
SELECT {sql.window(5, "created_at")} AS window_start, word, count(*) AS count
FROM {sql.unnest_raw_words(sql.RECORDS)} WHERE arrived_at <= window_start + INTERVAL 65 SECOND GROUP BY ALL
"""


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the socket lines over 15-second windows that slide every 5 seconds."""
    workspace = Workspace(spark, "sliding-windows")
    replay = _replay_socket(CaptureReader(spark, data_dir))
    counts_df = window_word_count(
        with_clock_watermark(replay.with_final_tick()), seconds=15, slide_seconds=5
    )
    run_replays(
        [replay],
        lambda: write_stream(counts_df, workspace.output, workspace.checkpoint),
    )
    return workspace.results(
        "window_start timestamp, window_end timestamp, word string, count bigint"
    )


SLIDING_WINDOW_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, word, count(*) AS count
FROM (SELECT word, {sql.window(5)} - to_seconds(unnest([0, 5, 10])) AS window_start
      FROM {sql.unnest_raw_words("socket_lines")})
GROUP BY ALL
"""


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each connection's lines into sessions separated by more than 30 seconds of inactivity."""
    workspace = Workspace(spark, "sessions")
    replay = CaptureReader(spark, data_dir).replay(
        "socket_lines", "conn_id", "arrived_at", "line"
    )
    sessions_df = sessionize(
        with_clock_watermark(replay.with_final_tick()), "conn_id", gap_seconds=30
    )
    run_replays(
        [replay],
        lambda: write_stream(sessions_df, workspace.output, workspace.checkpoint),
    )
    return workspace.results(
        "conn_id bigint, first_at timestamp, last_at timestamp, lines bigint, words bigint"
    )


CONNECTION_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(arrived_at)
        - lag(epoch_us(arrived_at)) OVER (PARTITION BY conn_id ORDER BY arrived_at) AS pause
    FROM socket_lines
), bursts AS (
    SELECT *,
           count(*) FILTER (pause > 30000000) OVER (PARTITION BY conn_id ORDER BY arrived_at) AS burst
    FROM marked
)
SELECT conn_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS lines,
       sum(len({sql.raw_word_list()}))::BIGINT AS words
FROM bursts GROUP BY conn_id, burst
"""


def count_window_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a row for every 100 occurrences of a word in the socket lines, using count-based windows."""
    workspace = Workspace(spark, "count-windows")
    replay = _replay_socket(CaptureReader(spark, data_dir))
    words_df = explode_words(replay.stream, raw_words, ["arrived_at"])
    run_replays(
        [replay],
        lambda: CountWindows(size=100).start(
            words_df, workspace.output, workspace.checkpoint
        ),
    )
    return workspace.results(
        "word string, block_no bigint, first_at timestamp, last_at timestamp"
    )


COUNT_WINDOW_BLOCKS_SQL = f"""
SELECT word, block_no, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM (SELECT word, arrived_at,
             (row_number() OVER (PARTITION BY word ORDER BY arrived_at) + 99) // 100 AS block_no
      FROM {sql.unnest_raw_words("socket_lines")})
GROUP BY ALL HAVING count(*) = 100
"""


def window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent normalized words of each topic in every 5-second window."""
    workspace = Workspace(spark, "top-words")
    replay = CaptureReader(spark, data_dir).replay_records("payload")
    run_replays(
        [replay],
        lambda: start_top_words(
            replay.with_final_tick(), workspace.output, workspace.checkpoint
        ),
    )
    return workspace.results(
        "topic string, window_start timestamp, place bigint, word string, count bigint"
    )


WINDOW_TOP_WORDS_SQL = f"""
SELECT topic, window_start,
       row_number() OVER (PARTITION BY topic, window_start ORDER BY count DESC, word) AS place,
       word, count
FROM (SELECT topic, {sql.window(5)} AS window_start, word, count(*) AS count
      FROM {sql.unnest_normalized_words(sql.RECORDS)} GROUP BY ALL)
QUALIFY place <= 5
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose count in a minute is at least 10 and at least triple the previous minute's."""
    workspace = Workspace(spark, "trends")
    replay = CaptureReader(spark, data_dir).replay_records("payload")
    run_replays(
        [replay],
        lambda: start_trend_alerts(
            replay.with_final_tick(), workspace.output, workspace.checkpoint
        ),
    )
    return workspace.results(
        "window_start timestamp, word string, count bigint, previous_count bigint"
    )


TRENDING_WORDS_SQL = f"""
WITH minutes AS (
    SELECT {sql.window(60)} AS window_start, word, count(*) AS count
    FROM {sql.unnest_normalized_words(sql.RECORDS)} GROUP BY ALL
)
SELECT this.*, coalesce(previous.count, 0) AS previous_count
FROM minutes this LEFT JOIN minutes previous
    ON previous.word = this.word AND previous.window_start = this.window_start - INTERVAL 60 SECOND
WHERE this.count >= greatest(10, 3 * previous_count)
    AND this.window_start > (SELECT min(arrived_at) FROM topic_records)
"""


def histogram_drift_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's word distribution per 5-second window with a baseline from the text files."""
    reader = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "drift")
    monitor = DriftMonitor(workspace.path("baseline"))
    monitor.store_baseline(reader.file_texts())
    replay = reader.replay("topic_records", "topic", "arrived_at", "payload")
    run_replays(
        [replay],
        lambda: monitor.start(
            decode_payloads(replay.with_final_tick()),
            workspace.output,
            workspace.checkpoint,
        ),
    )
    return workspace.results(
        "topic string, window_start timestamp, occurrences bigint, unknown_occurrences bigint, overlap double"
    )


HISTOGRAM_DRIFT_WATCH_SQL = f"""
WITH baseline AS (
    SELECT word, count(*) / sum(count(*)) OVER () AS usual
    FROM {sql.unnest_normalized_words(sql.FILES)} GROUP BY word
), counts AS (
    SELECT topic, {sql.window(5)} AS window_start, word, count(*) AS count
    FROM {sql.unnest_normalized_words(sql.DELIVERIES)} GROUP BY ALL
)
SELECT topic, window_start, sum(count)::BIGINT AS occurrences,
       sum(if(usual IS NULL, count, 0))::BIGINT AS unknown_occurrences,
       sum(least(share, coalesce(usual, 0))) AS overlap
FROM (SELECT *, count / sum(count) OVER (PARTITION BY topic, window_start) AS share FROM counts)
LEFT JOIN baseline USING (word) GROUP BY ALL
"""


def merged_stream_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per 5-second window over the union of the socket, line topic and feed streams."""
    reader = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "merged-windows")
    socket_replay = _replay_socket(reader)
    topic_replay = _replay_topic(reader, LINE_TOPIC)
    feed_replay = reader.replay(
        "feed_strings", col("emitted_at").alias("arrived_at"), "line"
    )
    streams = [
        socket_replay.with_final_tick(),
        decode_payloads(topic_replay.with_final_tick()),
        feed_replay.with_final_tick(),
    ]
    counts_df = merged_window_count(
        [with_clock_watermark(lines_df) for lines_df in streams], seconds=5
    )
    run_replays(
        [socket_replay, topic_replay, feed_replay],
        lambda: write_stream(counts_df, workspace.output, workspace.checkpoint),
    )
    return workspace.results(
        "window_start timestamp, word string, count bigint, sources int"
    )


_MERGED_LINES = f"""(
    SELECT 'socket' AS source, arrived_at, line FROM socket_lines
    UNION ALL SELECT 'topic', arrived_at, line FROM {sql.DELIVERIES} WHERE topic = 'line-topic'
    UNION ALL SELECT 'feed', emitted_at, line FROM feed_strings)"""

MERGED_STREAM_WINDOW_COUNT_SQL = f"""
SELECT {sql.window(5)} AS window_start, word, count(*) AS count, count(DISTINCT source)::INT AS sources
FROM {sql.unnest_raw_words(_MERGED_LINES)} GROUP BY ALL
"""


def _replay_socket(reader: CaptureReader) -> Replay:
    return reader.replay("socket_lines", "arrived_at", "line")


def _replay_topic(reader: CaptureReader, topic: str) -> Replay:
    topic_filter = col("topic") == topic
    return reader.replay("topic_records", "arrived_at", "payload", where=topic_filter)

"""Stored tables maintained by streaming queries or incremental batch loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.text import normalized_words, raw_words
from wordtide.functions.times import window_start
from wordtide.jobs.stored_tables import (
    CurrentWordTotals,
    LatestLines,
    IncrementalCounts,
    TopicArchive,
    WindowRollup,
    WordTotals,
)
from wordtide.jobs.word_index import WordIndex
from wordtide.operators.records import decode_payloads
from wordtide.operators.words import count_words
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import run_replays

# Cutoff timestamps at which the second incremental load begins, for files and for records.
SECOND_FILE_LOAD = datetime(2024, 2, 28, tzinfo=UTC)
SECOND_RECORD_LOAD = datetime(2024, 3, 1, tzinfo=UTC)

_ACTION = "CASE added WHEN 0 THEN 'unchanged' WHEN count THEN 'inserted' ELSE 'updated' END AS action"


def stream_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert word totals from a stream of all topics and return the resulting table."""
    workspace = Workspace(spark, "word-totals")
    totals = WordTotals(workspace.path("table"))
    replay = CaptureReader(spark, data_dir).replay_records("payload")
    run_replays([replay], lambda: totals.start(replay.stream, workspace.checkpoint))
    return totals.table.read(spark)


STREAM_TOTALS_UPSERT_SQL = f"""
SELECT word, count(*) AS count, max(arrived_at) AS last_seen
FROM {sql.unnest_raw_words(sql.RECORDS)} GROUP BY word
"""


def topic_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into a table of the latest line per topic and record key, and return it."""
    workspace = Workspace(spark, "latest-lines")
    latest_lines = LatestLines(workspace.path("table"))
    replay = CaptureReader(spark, data_dir).replay_records("record_key", "payload")
    run_replays(
        [replay], lambda: latest_lines.start(replay.stream, workspace.checkpoint)
    )
    return latest_lines.table.read(spark)


TOPIC_LATEST_BY_KEY_SQL = f"""
SELECT topic, hex(record_key) AS key_hex, line, arrived_at
FROM {sql.DELIVERIES} WHERE record_key IS NOT NULL
QUALIFY line IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY topic, record_key ORDER BY arrived_at DESC, partition_id DESC, record_offset DESC)
"""


def retracting_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the latest line per key, retracting counts when a line is updated or deleted."""
    workspace = Workspace(spark, "current-totals")
    totals = CurrentWordTotals(workspace.path("tables"))
    replay = CaptureReader(spark, data_dir).replay_records("record_key", "payload")
    run_replays([replay], lambda: totals.start(replay.stream, workspace.checkpoint))
    return totals.table.read(spark)


RETRACTING_WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS count FROM {sql.unnest_normalized_words(f"({TOPIC_LATEST_BY_KEY_SQL})")} GROUP BY word
"""


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics for later replay and return the archive listing."""
    workspace = Workspace(spark, "archive")
    archive = TopicArchive(workspace.path("records"))
    replay = CaptureReader(spark, data_dir).replay("topic_records", "*")
    run_replays([replay], lambda: archive.start(replay.stream, workspace.checkpoint))
    return archive.listing(spark)


TOPIC_ARCHIVE_SQL = f"""
SELECT topic, {sql.window(3600)} AS hour_start, partition_id, count(*) AS records,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM {sql.RECORDS} GROUP BY ALL
"""


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup table of word counts across all topics per second, 5 seconds, minute and hour."""
    rollup = WindowRollup(Workspace(spark, "rollup").path("table"))
    rollup.rebuild(CaptureReader(spark, data_dir).deliveries())
    return rollup.table.read(spark)


WINDOW_ROLLUP_SQL = f"""
SELECT size_seconds, time_bucket(to_seconds(size_seconds), arrived_at) AS window_start, word,
       count(*) AS count
FROM (SELECT arrived_at, word, unnest([1, 5, 60, 3600]) AS size_seconds
      FROM {sql.unnest_raw_words(sql.DELIVERIES)})
GROUP BY ALL
"""


def file_totals_merge(
    spark: SparkSession, data_dir: str, second_load_at: datetime = SECOND_FILE_LOAD
) -> DataFrame:
    """Load word counts from the older text files into a table, then merge in the newer files."""
    texts_df = CaptureReader(spark, data_dir).file_texts()
    is_first_load = col("modified_at") < second_load_at
    table = IncrementalCounts(
        Workspace(spark, "file-totals").path("table"), "word string"
    )
    for load_id, batch_df in enumerate(
        [texts_df.filter(is_first_load), texts_df.filter(~is_first_load)]
    ):
        table.load(count_words(batch_df, normalized_words), load_id)
    return table.read(spark)


FILE_TOTALS_MERGE_SQL = f"""
SELECT word, count(*) AS count,
       count(*) FILTER (modified_at >= TIMESTAMPTZ '{SECOND_FILE_LOAD}') AS added, {_ACTION}
FROM {sql.unnest_normalized_words(sql.FILES)} GROUP BY word
"""


def late_window_merge(
    spark: SparkSession, data_dir: str, second_load_at: datetime = SECOND_RECORD_LOAD
) -> DataFrame:
    """Store word counts per minute of event time, then merge in late records from a second load."""
    records_df = CaptureReader(spark, data_dir).records(
        "payload", "created_at", "arrived_at"
    )
    lines_df = decode_payloads(records_df.dropna(subset=["created_at"]))
    lines_df = lines_df.withColumn("window_start", window_start(col("created_at"), 60))
    is_first_load = col("arrived_at") < second_load_at
    path = Workspace(spark, "minute-counts").path("table")
    table = IncrementalCounts(path, "window_start timestamp, word string")
    for load_id, batch_df in enumerate(
        [lines_df.filter(is_first_load), lines_df.filter(~is_first_load)]
    ):
        table.load(count_words(batch_df, raw_words, ["window_start"]), load_id)
    return table.read(spark)


LATE_WINDOW_MERGE_SQL = f"""
SELECT {sql.window(60, "created_at")} AS window_start, word, count(*) AS count,
       count(*) FILTER (arrived_at >= TIMESTAMPTZ '{SECOND_RECORD_LOAD}') AS added, {_ACTION}
FROM {sql.unnest_raw_words(sql.RECORDS)} WHERE created_at IS NOT NULL GROUP BY window_start, word
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index of where each normalized word stands in the text files."""
    index = WordIndex(Workspace(spark, "word-index").path("table"))
    index.build(CaptureReader(spark, data_dir).file_texts())
    return index.read(spark)


WORD_FILE_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS count, list(pos ORDER BY pos) AS positions,
       count(*) OVER (PARTITION BY word) AS files
FROM {sql.unnest_normalized_words(sql.FILES)} GROUP BY word, file_id
"""

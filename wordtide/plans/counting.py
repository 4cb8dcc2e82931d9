"""Plans for word totals and running counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from wordtide.functions.styles import CountStyle
from wordtide.functions.text import decode_utf8, normalized_words, raw_words
from wordtide.functions.times import floor_divide, micros_between
from wordtide.jobs.running_counts import (
    start_new_words,
    start_running_count,
    start_running_sums,
)
from wordtide.operators.blocks import range_block_id
from wordtide.operators.printed import compute_file_count_totals
from wordtide.operators.records import (
    POSITION_COLUMNS,
    deduplicate_records,
    payload_size,
    decode_payloads,
)
from wordtide.operators.running import running_aggregate, running_word_count
from wordtide.operators.words import count_words, count_words_by_source, explode_words
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import run_replays
from wordtide.streaming.clock import deduplicate_within_watermark
from wordtide.streaming.expiring import ExpiringCount
from wordtide.streaming.runtime import drain


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram of normalized words over all text files."""
    return count_words(CaptureReader(spark, data_dir).file_texts(), normalized_words)


WORD_TOTALS_SQL = f"SELECT word, count(*) AS count FROM {sql.unnest_normalized_words(sql.FILES)} GROUP BY word"


def union_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word across files, socket lines and topics, both in total and per source."""
    capture = CaptureReader(spark, data_dir)
    sources = {
        "from_files": capture.file_texts(),
        "from_sockets": capture.text_table("socket_lines"),
        "from_topics": capture.deliveries(),
    }
    return count_words_by_source(sources, normalized_words)


_ALL_LINES = f"""(
    SELECT 'file' AS source, line FROM {sql.FILES}
    UNION ALL SELECT 'socket', line FROM socket_lines
    UNION ALL SELECT 'topic', line FROM {sql.DELIVERIES})"""

UNION_SOURCE_TOTALS_SQL = f"""
SELECT word, count(*) FILTER (source = 'file') AS from_files,
       count(*) FILTER (source = 'socket') AS from_sockets,
       count(*) FILTER (source = 'topic') AS from_topics, count(*) AS count
FROM {sql.unnest_normalized_words(_ALL_LINES)} GROUP BY word
"""


def column_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence with its running count, computed in document order."""
    capture = CaptureReader(spark, data_dir)
    documents = capture.table("documents")
    size_bytes = capture.size_bytes("documents")
    return running_word_count(
        documents, normalized_words, ["doc_id"], "text", size_bytes
    )


COLUMN_RUNNING_COUNT_SQL = f"""
SELECT doc_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY doc_id, pos) AS count
FROM {sql.unnest_normalized_words("(SELECT doc_id, text AS line FROM documents)")}
"""


def weighted_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyed record with the running total of payload bytes for its key."""
    deliveries = (
        CaptureReader(spark, data_dir)
        .table("topic_records")
        .dropna(subset=["record_key"])
    )
    weighted = deliveries.withColumns(
        {"key_hex": F.hex("record_key"), "weight": zeroifnull(payload_size())}
    )
    records = deduplicate_records(weighted, "arrived_at", "key_hex", "weight")
    order_cols = ["arrived_at", *POSITION_COLUMNS]
    # Sample the raw deliveries rather than the records to avoid two extra deduplication passes.
    block_id = range_block_id(deliveries, order_cols)
    increments = records.withColumn("total", col("weight"))
    return running_aggregate(
        increments, ["key_hex"], order_cols, {"total": F.sum}, block_id
    ).drop("arrived_at")


WEIGHTED_RUNNING_SUM_SQL = f"""
SELECT topic, partition_id, record_offset, hex(record_key) AS key_hex,
       coalesce(octet_length(payload), 0) AS weight,
       (sum(weight) OVER (PARTITION BY record_key
                          ORDER BY arrived_at, topic, partition_id, record_offset))::BIGINT AS total
FROM {sql.RECORDS} WHERE record_key IS NOT NULL
"""


def stream_field_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream keyed topic records and emit per-key running totals of bytes and signed delay for each."""
    workspace = Workspace(spark, "field-sums")
    order_cols = ["arrived_at", *POSITION_COLUMNS]
    delay_ms = floor_divide(micros_between(col("created_at"), col("arrived_at")), 1000)
    fields = (
        F.hex("record_key").alias("key_hex"),
        payload_size().alias("bytes"),
        delay_ms.alias("delay_ms"),
    )
    has_key = col("record_key").isNotNull()
    replay = CaptureReader(spark, data_dir).replay(
        "topic_records", *order_cols, *fields, where=has_key
    )
    records = deduplicate_within_watermark(replay.stream, POSITION_COLUMNS)
    sum_cols = {"total_bytes": "bytes", "total_delay_ms": "delay_ms"}
    run_replays(
        [replay],
        lambda: start_running_sums(
            records,
            ["key_hex"],
            order_cols,
            sum_cols,
            workspace.output,
            workspace.checkpoint,
        ),
    )
    return workspace.results(
        "topic string, partition_id bigint, record_offset bigint, key_hex string, "
        "total_bytes bigint, total_delay_ms bigint"
    )


STREAM_FIELD_SUMS_SQL = f"""
SELECT topic, partition_id, record_offset, hex(record_key) AS key_hex,
       (sum(coalesce(octet_length(payload), 0)) OVER so_far)::BIGINT AS total_bytes,
       (sum(coalesce(delay // 1000 - (delay % 1000 < 0)::INT, 0)) OVER so_far)::BIGINT AS total_delay_ms
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(created_at) AS delay FROM {sql.RECORDS})
WHERE record_key IS NOT NULL
WINDOW so_far AS (PARTITION BY record_key ORDER BY arrived_at, topic, partition_id, record_offset)
"""


def feed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over the feed stream, where nearly every word is a new key."""
    workspace = Workspace(spark, "feed-count")
    feed = CaptureReader(spark, data_dir).stream("feed_strings")
    drain(start_running_count(feed, workspace.output, workspace.checkpoint))
    return workspace.results("word string, count bigint, line string")


FEED_RUNNING_COUNT_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word) AS count, word || ' : ' || count AS line
FROM {sql.unnest_raw_words("feed_strings")}
"""


def running_count_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over streamed text files, seeded from the logs of previous runs."""
    capture = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "warm-start")
    initial_counts = compute_file_count_totals(capture.table("printed_lines"))
    texts = capture.stream("text_files").select(
        decode_utf8(col("content")).alias("line")
    )
    drain(
        start_running_count(
            texts,
            workspace.output,
            workspace.checkpoint,
            normalized_words,
            CountStyle.TUPLE,
            initial_counts,
        )
    )
    return workspace.results("word string, count bigint")


RUNNING_COUNT_WARM_START_SQL = f"""
WITH runs AS (
    SELECT run_id, word, max(count) AS reached FROM {sql.PRINTED_RESULTS}
    WHERE run_kind = 'running' AND style = 'tuple' GROUP BY ALL
), openings AS (SELECT word, sum(reached) AS opening FROM runs GROUP BY word)
SELECT word, (coalesce(opening, 0) + row_number() OVER (PARTITION BY word))::BIGINT AS count
FROM {sql.unnest_normalized_words(sql.FILES)} LEFT JOIN openings USING (word)
"""


def expiring_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over all topics, expiring a word's state after 60 idle seconds."""
    workspace = Workspace(spark, "expiring-count")
    counter = ExpiringCount(idle_seconds=60)
    replay = CaptureReader(spark, data_dir).replay(
        "topic_records", "arrived_at", "payload"
    )
    words = explode_words(decode_payloads(replay.stream), raw_words, ["arrived_at"])
    run_replays(
        [replay], lambda: counter.start(words, workspace.output, workspace.checkpoint)
    )
    return workspace.results("word string, arrived_at timestamp, count bigint")


EXPIRING_RUNNING_COUNT_SQL = f"""
WITH marked AS (
    SELECT word, arrived_at, epoch_us(arrived_at)
        - lag(epoch_us(arrived_at)) OVER (PARTITION BY word ORDER BY arrived_at) AS pause
    FROM {sql.unnest_raw_words(sql.DELIVERIES)}
), lives AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY word ORDER BY arrived_at) AS life
    FROM marked
)
SELECT word, arrived_at, row_number() OVER (PARTITION BY word, life ORDER BY arrived_at) AS count
FROM lives
"""


def first_seen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each normalized word once, with the earliest record that contains it across all topics."""
    workspace = Workspace(spark, "new-words")
    order_cols = ["arrived_at", *POSITION_COLUMNS]
    replay = CaptureReader(spark, data_dir).replay(
        "topic_records", *order_cols, "payload"
    )
    lines = decode_payloads(replay.stream)
    run_replays(
        [replay],
        lambda: start_new_words(
            lines, order_cols, workspace.output, workspace.checkpoint
        ),
    )
    first_occurrences = workspace.results(
        "word string, arrived_at timestamp, topic string, partition_id bigint, record_offset bigint"
    )
    return first_occurrences.withColumnRenamed("arrived_at", "first_at")


FIRST_SEEN_WORDS_SQL = f"""
SELECT word, arrived_at AS first_at, topic, partition_id, record_offset
FROM {sql.unnest_normalized_words(sql.DELIVERIES)}
QUALIFY row_number() OVER (
    PARTITION BY word ORDER BY arrived_at, topic, partition_id, record_offset) = 1
"""

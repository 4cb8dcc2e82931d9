"""Audit plans for topics, consumer groups, mirrors and the output of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.jobs.topic_names import SOURCE_TOPIC
from wordtide.operators.offsets import (
    audit_offsets,
    compute_consumer_lag,
    get_unread_records,
)
from wordtide.operators.printed import (
    RUNNING_STYLE,
    audit_running_counts,
    compute_final_totals,
    parse_valid_lines,
)
from wordtide.operators.records import deduplicate_records, decode_payloads
from wordtide.operators.traffic import reconcile_lines, compute_topic_throughput
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import run_replays
from wordtide.streaming.matching import DeadlineMatcher

# A source topic and its mirror. An external relay replicates the record values.
MIRRORED_TOPICS = ("alert-topic", "alert-mirror")

_COMMITS_IN_FORCE = """(
    SELECT group_name, topic, partition_id, next_offset FROM offset_commits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC))"""


def group_resume_read(
    spark: SparkSession,
    data_dir: str,
    group: str = "count-group",
    topic: str = SOURCE_TOPIC,
) -> DataFrame:
    """Return the records a consumer group reads when it resumes from its committed offsets."""
    capture = CaptureReader(spark, data_dir)
    topic_filter = col("topic") == topic
    deliveries = capture.table("topic_records")
    commits = capture.table("offset_commits")
    unread = get_unread_records(
        deliveries.filter(topic_filter), commits.filter(topic_filter), group
    )
    return decode_payloads(deduplicate_records(unread, "payload")).drop(
        "topic", "payload"
    )


GROUP_RESUME_READ_SQL = f"""
SELECT partition_id, record_offset, line
FROM {sql.RECORDS} JOIN {_COMMITS_IN_FORCE} USING (topic, partition_id)
WHERE group_name = 'count-group' AND topic = 'source-topic' AND record_offset >= next_offset
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and the oldest unread record's arrival time per consumer group and partition."""
    capture = CaptureReader(spark, data_dir)
    return compute_consumer_lag(
        capture.table("topic_records"), capture.table("offset_commits")
    )


CONSUMER_LAG_SQL = f"""
SELECT c.*, if(next_offset IS NULL, NULL, count(record_offset)) AS waiting,
       min(arrived_at) AS oldest_waiting_at
FROM {_COMMITS_IN_FORCE} c LEFT JOIN {sql.RECORDS} r
    ON r.topic = c.topic AND r.partition_id = c.partition_id AND record_offset >= next_offset
GROUP BY group_name, c.topic, c.partition_id, next_offset
"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries and offset gaps for each topic partition."""
    return audit_offsets(CaptureReader(spark, data_dir).table("topic_records"))


PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, partition_id, count(*) AS records, sum(times - 1)::BIGINT AS redelivered,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing, max(gap) AS longest_gap
FROM (SELECT topic, partition_id, record_offset, count(*) AS times,
             coalesce(record_offset - 1 - lag(record_offset) OVER (
                 PARTITION BY topic, partition_id ORDER BY record_offset), 0) AS gap
      FROM topic_records GROUP BY topic, partition_id, record_offset)
GROUP BY ALL
"""


def mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mirror with its source and return lost, duplicated and mirror-only values."""
    lines = decode_payloads(CaptureReader(spark, data_dir).records("payload"))
    source, mirror = (lines.filter(col("topic") == topic) for topic in MIRRORED_TOPICS)
    return reconcile_lines(source, mirror)


MIRROR_RECONCILIATION_SQL = f"""
SELECT line, count(*) FILTER (topic = 'alert-topic') AS in_source,
       count(*) FILTER (topic = 'alert-mirror') AS in_sink,
       CASE WHEN in_sink < in_source THEN 'lost' WHEN in_source = 0 THEN 'foreign'
            ELSE 'doubled' END AS status
FROM {sql.RECORDS} GROUP BY line HAVING in_source <> in_sink
"""


def mirror_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's replication latency, or null if it was not mirrored within 60 seconds."""
    capture = CaptureReader(spark, data_dir)
    workspace = Workspace(spark, "mirror-latency")
    replays = [
        capture.replay_records("payload", topic=topic) for topic in MIRRORED_TOPICS
    ]
    matcher = DeadlineMatcher(key="line", deadline_seconds=60)
    combined = matcher.both_sides(
        *(
            decode_payloads(replay.with_final_tick()).drop("payload")
            for replay in replays
        )
    )
    run_replays(
        replays, lambda: matcher.start(combined, workspace.output, workspace.checkpoint)
    )
    delays = workspace.results(
        "partition_id bigint, record_offset bigint, answered_at timestamp, delay_us bigint"
    )
    return delays.withColumnRenamed("answered_at", "mirrored_at")


MIRROR_LATENCY_SQL = f"""
SELECT s.partition_id, s.record_offset, min(m.arrived_at) AS mirrored_at,
       epoch_us(mirrored_at) - epoch_us(s.arrived_at) AS delay_us
FROM (SELECT * FROM {sql.RECORDS} WHERE topic = 'alert-topic' AND line IS NOT NULL) s
LEFT JOIN (SELECT * FROM {sql.RECORDS} WHERE topic = 'alert-mirror') m
    ON m.line = s.line AND m.arrived_at BETWEEN s.arrived_at AND s.arrived_at + INTERVAL 60 SECOND
GROUP BY s.partition_id, s.record_offset, s.arrived_at
"""


def window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic throughput per 5-second window, including idle ones, to detect spikes and outages."""
    return compute_topic_throughput(
        CaptureReader(spark, data_dir).table("topic_records"), seconds=5
    )


WINDOW_THROUGHPUT_SQL = f"""
WITH busy AS (
    SELECT topic, {sql.window(5)} AS window_start, count(*) AS records,
           sum(octet_length(payload)) AS size
    FROM {sql.RECORDS} GROUP BY ALL
), grid AS (
    SELECT topic, unnest(generate_series(
        (SELECT min(window_start) FROM busy), (SELECT max(window_start) FROM busy), INTERVAL 5 SECOND
    )) AS window_start
    FROM (SELECT DISTINCT topic FROM busy)
), filled AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY window_start) AS place
    FROM grid LEFT JOIN busy USING (topic, window_start)
)
SELECT topic, window_start, coalesce(filled.records, 0) AS records,
       coalesce(size, 0)::BIGINT AS payload_bytes,
       place - max(if(filled.records > 0, place, 0)) OVER (PARTITION BY topic ORDER BY place)
           AS idle_windows
FROM filled
"""


def printed_totals_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the final total for each run and word from the console logs of word count jobs."""
    return compute_final_totals(
        parse_valid_lines(CaptureReader(spark, data_dir).text_table("printed_lines"))
    )


PRINTED_TOTALS_RECOVERY_SQL = f"""
SELECT run_id, run_kind, word, if(run_kind = 'running', max(count), sum(count))::BIGINT AS total,
       count(*) AS lines
FROM {sql.PRINTED_RESULTS} GROUP BY run_id, run_kind, word
"""


def running_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose logged running counts have missing or duplicate updates."""
    log_lines = (
        CaptureReader(spark, data_dir)
        .text_table("printed_lines")
        .filter(col("run_kind") == RUNNING_STYLE)
    )
    return audit_running_counts(parse_valid_lines(log_lines), ["run_id", "word"])


RUNNING_OUTPUT_AUDIT_SQL = f"""
SELECT run_id, word, max(count) AS highest, highest - count(DISTINCT count) AS missing,
       count(*) - count(DISTINCT count) AS repeated, min(place) FILTER (count > place) AS first_missing
FROM (SELECT *, dense_rank() OVER (PARTITION BY run_id, word ORDER BY count) AS place
      FROM {sql.PRINTED_RESULTS} WHERE run_kind = 'running')
GROUP BY run_id, word HAVING missing > 0 OR repeated > 0
"""

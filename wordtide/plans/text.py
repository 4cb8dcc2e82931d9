"""Decoding, line framing, tokenization, and formatting and parsing of word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from wordtide.functions.styles import CountStyle
from wordtide.functions.text import (
    normalized_words,
    raw_words,
    text_lines,
    utf16_length,
)
from wordtide.jobs.file_count import export_counts
from wordtide.jobs.quarantine import decode_with_quarantine, parse_with_quarantine
from wordtide.operators.words import count_words, posexplode_words
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sources.capture import CaptureReader
from wordtide.sources.generator import StringGenerator
from wordtide.sources.replay import run_replays
from wordtide.storage import materialize
from wordtide.streaming.framing import LineFramer


def text_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text file into numbered lines, tolerating mixed line endings and malformed bytes."""
    texts_df = CaptureReader(spark, data_dir).file_texts()
    lines_df = texts_df.select(
        "file_id", posexplode(text_lines(col("line"))).alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", col("line_no").cast("long"))


TEXT_FILE_SCAN_SQL = f"""
SELECT file_id, line_no, line
FROM (
    SELECT file_id, len(pieces) AS pieces, unnest(pieces) AS line,
           generate_subscripts(pieces, 1) - 1 AS line_no
    FROM (SELECT file_id, string_split_regex(line, '\\r?\\n') AS pieces FROM {sql.FILES}))
WHERE line <> '' OR line_no < pieces - 1
"""


def socket_line_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each connection's lines from a stream of raw socket chunks."""
    workspace = Workspace(spark, "framing")
    framer = LineFramer()
    replay = CaptureReader(spark, data_dir).replay(
        "socket_chunks", "conn_id", "chunk_no", "payload", order="chunk_no"
    )
    run_replays(
        [replay],
        lambda: framer.start(replay.stream, workspace.output, workspace.checkpoint),
    )
    framer.close(replay.stream, workspace.output, workspace.checkpoint)
    return workspace.results(
        "conn_id bigint, line_no bigint, line string, last_chunk_no bigint"
    )


SOCKET_LINE_FRAMING_SQL = f"""
WITH bytes AS (
    SELECT conn_id, chunk_no, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT DISTINCT conn_id, chunk_no, regexp_extract_all(hex(payload), '..') AS pairs
          FROM socket_chunks)
), numbered AS (
    SELECT *, count(*) FILTER (byte = '0A') OVER (
        PARTITION BY conn_id ORDER BY chunk_no, place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM bytes
), lines AS (
    SELECT conn_id, line_no, max(chunk_no) AS last_chunk_no,
           unhex(regexp_replace(string_agg(byte, '' ORDER BY chunk_no, place), '(0D)?0A$', '')) AS data
    FROM numbered GROUP BY ALL
)
SELECT conn_id, line_no, {sql.decode_utf8("data")} AS line, last_chunk_no FROM lines
"""


def seeded_string_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic substitute for the captured feed, with one string per feed row."""
    return StringGenerator().table(
        spark, CaptureReader(spark, data_dir).table("feed_strings").count()
    )


SEEDED_STRING_SOURCE_SQL = """
SELECT id, left(sha256('42:' || id), 10) AS line, id // 10000 AS due_second
FROM (SELECT row_number() OVER () - 1 AS id FROM feed_strings)
"""


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic record's text and decode status. Malformed records are also quarantined."""
    deliveries_df = CaptureReader(spark, data_dir).table("topic_records")
    return decode_with_quarantine(
        deliveries_df, Workspace(spark, "malformed-records").output
    )


DECODE_RECORDS_SQL = f"""
SELECT topic, partition_id, record_offset,
       CASE WHEN payload IS NULL THEN 'null' WHEN encode(line) = payload THEN 'ok'
            ELSE 'malformed' END AS status,
       line
FROM {sql.RECORDS}
"""


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split socket lines into raw words with position and length, using the streaming jobs' tokenizer."""
    words_df = posexplode_words(
        CaptureReader(spark, data_dir).text_table("socket_lines"),
        raw_words,
        ["line_id"],
    )
    return words_df.withColumns(
        {"length": utf16_length(col("word")), "count": lit(1).cast("long")}
    )


WHITESPACE_TOKENS_SQL = f"""
SELECT line_id, pos, word, {sql.WORD_LENGTH} AS length, 1::BIGINT AS count
FROM {sql.unnest_raw_words("socket_lines")}
"""


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split socket lines into lowercase words with positions, using the file job's tokenizer."""
    lines_df = CaptureReader(spark, data_dir).text_table("socket_lines")
    return posexplode_words(lines_df, normalized_words, ["line_id"])


NORMALIZED_TOKENS_SQL = (
    f"SELECT line_id, pos, word FROM {sql.unnest_normalized_words('socket_lines')}"
)


def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format socket word totals in all three styles and export each style to its own directory."""
    lines_df = CaptureReader(spark, data_dir).text_table("socket_lines")
    totals_df = materialize(count_words(lines_df, raw_words), "totals")
    workspace = Workspace(spark, "exports")
    for style in CountStyle:
        export_counts(totals_df, style, workspace.path(style.name.lower()))
    return totals_df.withColumns(
        {f"{style.name.lower()}_line": style.format() for style in CountStyle}
    )


FORMAT_COUNTS_SQL = f"""
SELECT word, count(*) AS count, word || ' : ' || count AS spaced_line,
       word || ': ' || count AS compact_line, '(' || word || ',' || count || ')' AS tuple_line
FROM {sql.unnest_raw_words("socket_lines")} GROUP BY word
"""


def parse_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse printed results into words and counts. Invalid lines are also quarantined."""
    printed_df = (
        CaptureReader(spark, data_dir)
        .text_table("printed_lines")
        .select("print_id", "line")
    )
    return parse_with_quarantine(
        printed_df, Workspace(spark, "rejected-lines").output
    ).drop("line")


PARSE_COUNT_LINES_SQL = f"""
SELECT print_id, coalesce(style, 'invalid') AS style, word, count
FROM printed_lines LEFT JOIN {sql.PRINTED_RESULTS} USING (print_id)
"""

"""Streaming jobs that count words per window and emit each window once, when it closes.

``lines`` inputs must have ``arrived_at`` and ``line`` columns, arrive in time order and include ticks,
as produced by ``with_processing_time`` and ``Replay.with_final_tick``. Jobs that take ``records``
deduplicate redeliveries by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.headers import get_record_time
from wordtide.functions.styles import CountStyle
from wordtide.functions.text import normalized_words
from wordtide.operators.ranking import top_n_per_group
from wordtide.operators.records import POSITION_COLUMNS, decode_payloads, to_records
from wordtide.operators.windows import detect_count_spikes, window_word_count
from wordtide.operators.words import with_formatted_line
from wordtide.sinks.base import Sink
from wordtide.sinks.folder import ParquetSink
from wordtide.streaming.clock import with_clock_watermark, deduplicate_within_watermark
from wordtide.streaming.event_time import EventTimeWindows
from wordtide.streaming.runtime import cached, for_each_batch, write_stream

PRINTED_WINDOW_SECONDS = 5
PUBLISHED_WINDOW_SECONDS = 1
REPORT_SCHEMA = "window_start timestamp, word string, count bigint, line string"


def start_window_report(
    lines: DataFrame,
    sink: Sink,
    checkpoint: str,
    window_seconds: int = PRINTED_WINDOW_SECONDS,
    num_writers: int = 1,
) -> StreamingQuery:
    """Write each window's counts as ``word : count``, using a single writer task by default.

    Aggregation stays parallel; only the final results are repartitioned. Increase ``num_writers``
    if one task cannot keep up.
    """
    counts = with_formatted_line(
        window_word_count(with_clock_watermark(lines), window_seconds),
        CountStyle.SPACED,
    )
    return write_stream(counts.repartition(num_writers), sink, checkpoint)


def start_window_publish(
    lines: DataFrame,
    topic: Sink,
    checkpoint: str,
    window_seconds: int = PUBLISHED_WINDOW_SECONDS,
) -> StreamingQuery:
    """Publish each window's counts as ``word: count``, with the window start in a header."""
    counts = with_formatted_line(
        window_word_count(with_clock_watermark(lines), window_seconds),
        CountStyle.COMPACT,
    )
    return write_stream(to_records(counts, time="window_start"), topic, checkpoint)


def parse_published_counts(records: DataFrame) -> DataFrame:
    """Parse records written by ``start_window_publish`` into windows, words and counts."""
    parsed = decode_payloads(records).withColumn(
        "parsed", CountStyle.COMPACT.parse(col("line"))
    )
    return parsed.select(
        get_record_time().alias("window_start"),
        "parsed.word",
        "parsed.count",
        "topic",
        "line",
    )


def start_event_time_count(
    lines: DataFrame, sink: Sink, checkpoint: str, windows: EventTimeWindows
) -> StreamingQuery:
    """Write word counts windowed by event time (``created_at``), excluding late lines."""
    return write_stream(windows.count_words(lines), sink, checkpoint)


def start_late_output(
    records: DataFrame, sink: Sink, checkpoint: str, windows: EventTimeWindows
) -> StreamingQuery:
    """Write records that the event-time count excludes as late or missing a timestamp. Expects no ticks."""
    return write_stream(windows.set_aside(records), sink, checkpoint)


def start_top_words(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    window_seconds: int = 5,
    top_n: int = 5,
) -> StreamingQuery:
    """Write the most frequent normalized words of each ``topic`` and window."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # All counts for a window are emitted in the same micro-batch, so this ranking is complete.
        order_by = [desc("count"), "word"]
        sink.write(
            top_n_per_group(batch, ["topic", "window_start"], order_by, top_n), batch_id
        )

    lines = decode_payloads(deduplicate_within_watermark(records, POSITION_COLUMNS))
    counts = window_word_count(
        lines, window_seconds, splitter=normalized_words, by=["topic"]
    )
    return for_each_batch(counts, write_batch, checkpoint)


def start_trend_alerts(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    window_seconds: int = 60,
    min_count: int = 10,
    min_factor: int = 3,
) -> StreamingQuery:
    """Write alerts for words whose count spikes from one window to the next.

    The stream's first window has no baseline and produces no alerts. When it closes, its start time
    is saved under the checkpoint directory.
    """
    first_window_store = ParquetSink(f"{checkpoint}/first-window")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(batch):
            if batch.count() and not first_window_store.holds(spark):
                first_window_store.write(
                    batch.agg(F.min("window_start").alias("began"))
                )
            first_window_start = first_window_store.read(
                spark, "began timestamp"
            ).scalar()
            sink.write(
                batch.filter(
                    col("word").isNotNull() & (col("window_start") > first_window_start)
                ),
                batch_id,
            )

    lines = decode_payloads(deduplicate_within_watermark(records, POSITION_COLUMNS))
    return for_each_batch(
        detect_count_spikes(lines, window_seconds, min_count, min_factor),
        write_batch,
        checkpoint,
    )

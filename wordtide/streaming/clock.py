"""Watermark and heartbeat helpers for closing windows.

Spark closes a window when a later row advances the watermark past it, so an idle stream would never
emit its last window. A *tick* prevents that: a heartbeat row with a timestamp and nulls in all other
columns. It contributes no words but advances the watermark. A live job emits one tick per second,
and a replay emits a single tick at the end.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wordtide.functions.times import add_seconds
from wordtide.operators.timeline import CLOCK_COL, CLOCK_LEAD_SECONDS, Timeline

WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"
# Watermarks have millisecond precision.
WATERMARK_STEP_SECONDS = 0.001
POLL_INTERVAL_SECONDS = 0.25


def with_processing_time(lines_df: DataFrame, memory_seconds: int = 0) -> DataFrame:
    """Set ``arrived_at`` to each line's processing time and add a tick every second.

    ``memory_seconds`` is the state retention for ``deduplicate_within_watermark``. Spark derives it
    from the watermark delay, so ticks are shifted ahead by the same amount to close windows on time.
    """
    rate_reader = lines_df.sparkSession.readStream.format("rate").options(
        rowsPerSecond=1, numPartitions=1
    )
    ticks_df = rate_reader.load().select(
        add_seconds(current_timestamp(), memory_seconds).alias("arrived_at")
    )
    timestamped_df = lines_df.withColumn("arrived_at", current_timestamp())
    combined_df = timestamped_df.unionByName(ticks_df, allowMissingColumns=True)
    return combined_df.withWatermark("arrived_at", f"{memory_seconds} seconds")


def with_clock_watermark(
    df: DataFrame, time_col: str = "arrived_at", slack_seconds: float = 0
) -> DataFrame:
    """Add a watermark that allows rows to lag earlier batches by up to ``slack_seconds``.

    Downstream steps must keep the added watermark column, ``CLOCK_COL``. An existing watermark
    takes precedence. ``drain`` fails if a row exceeds the allowed lateness.
    """
    if (
        CLOCK_COL in df.columns
        or WATERMARK_METADATA_KEY in df.schema[time_col].metadata
    ):
        return df
    clock_df = df.withColumn(CLOCK_COL, add_seconds(col(time_col), CLOCK_LEAD_SECONDS))
    return clock_df.withWatermark(
        CLOCK_COL, f"{round(slack_seconds * 1000)} milliseconds"
    )


def deduplicate_within_watermark(
    df: DataFrame, key_cols: Sequence[str], slack_seconds: int = 0
) -> DataFrame:
    """Deduplicate on ``key_cols`` using expiring state. The stream must be in ``arrived_at`` order.

    Spark treats a row exactly at the watermark as late, so the delay is extended by one step to
    allow rows with equal timestamps to arrive in different batches.
    """
    watermarked_df = with_clock_watermark(
        df, slack_seconds=slack_seconds + WATERMARK_STEP_SECONDS
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(key_cols))


def with_window_time(df: DataFrame, window_time: Column) -> DataFrame:
    """Use ``window_time`` for window assignment while the watermark still tracks arrival time."""
    timeline = Timeline.of(df)
    time_col = timeline.reading(window_time).alias(
        timeline.column, metadata=df.schema[timeline.column].metadata
    )
    return df.select(time_col, *df.drop(timeline.column).columns)


def drain_wall_clock_windows(query: StreamingQuery, window_seconds: int) -> None:
    """Stop a processing-time query once its input is idle and its last window has fired.

    The tick stream is unbounded, so ``drain`` would block forever on such a query.
    """
    try:
        while not query.awaitTermination(
            POLL_INTERVAL_SECONDS
        ) and not _all_windows_fired(query, window_seconds):
            pass
    finally:
        query.stop()


def _all_windows_fired(query: StreamingQuery, window_seconds: int) -> bool:
    def get_window_id(timestamp: str) -> float:
        return datetime.fromisoformat(timestamp).timestamp() // window_seconds

    batches = query.recentProgress
    if not batches:
        return False
    last_input = next(filter(_has_new_input, reversed(batches)), batches[0])
    # The batch's minimum event time is that of its input lines, since ticks may be shifted ahead.
    last_input_time = (
        last_input.eventTime.get("min") if _has_new_input(last_input) else None
    )
    return get_window_id(batches[-1].eventTime["watermark"]) > get_window_id(
        last_input_time or last_input.timestamp
    )


def _has_new_input(batch: StreamingQueryProgress) -> bool:
    *input_sources, _tick_source = batch.sources
    return any(source.startOffset != source.endOffset for source in input_sources)

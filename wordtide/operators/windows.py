"""Time window aggregations for batch DataFrames and watermarked streams.

Windows are epoch-aligned and end-exclusive. Spark partially aggregates by window and key before
the shuffle, so a hot key shuffles only one row per task and window.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    session_window,
    when,
)

from wordtide.functions.text import normalized_words, raw_words
from wordtide.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    micros_between,
    window_start,
)
from wordtide.operators.timeline import Timeline
from wordtide.operators.words import Tokenizer, count_words, explode_words, union_all


def window_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str | Column],
    aggregates: Sequence[Column],
    seconds: int,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Aggregate by window and key, returning ``window_start``, ``window_end``, keys and aggregates."""
    timeline = Timeline.of(df, time_col)
    grouped = df.groupBy(timeline.windows(seconds, slide_seconds), *keys)
    return timeline.with_bounds(grouped.agg(*aggregates))


def window_word_count(
    lines: DataFrame,
    seconds: int,
    slide_seconds: int | None = None,
    time_col: str = "arrived_at",
    splitter: Tokenizer = raw_words,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` of each ``word`` per tumbling or sliding window.

    Sliding windows are summed from shared tumbling panes, so each occurrence is counted once.
    """
    timeline = Timeline.of(lines, time_col)
    pane_seconds = math.gcd(seconds, slide_seconds or seconds)
    words = explode_words(lines, splitter, [timeline.column, *by])
    counts = words.groupBy(timeline.windows(pane_seconds), *by, "word").count()
    if pane_seconds < seconds:
        sliding_window = timeline.windows(seconds, slide_seconds, of="window")
        counts = counts.groupBy(sliding_window, *by, "word").agg(
            F.sum("count").alias("count")
        )
    return timeline.with_bounds(counts)


def merged_window_count(inputs: Sequence[DataFrame], seconds: int) -> DataFrame:
    """Count words per window across inputs, with the number of ``sources`` containing each word.

    Set a watermark on each input stream so that windows wait for the slowest one before closing.
    """
    time_col = Timeline.of(inputs[0]).column
    lines = union_all(
        [
            df.select(time_col, "line", lit(i).alias("source"))
            for i, df in enumerate(inputs)
        ]
    )
    source_flags = [F.max(col("source") == i).cast("int") for i in range(len(inputs))]
    aggregates = [count("*").alias("count"), sum(source_flags).alias("sources")]
    words = explode_words(lines, raw_words, [time_col, "source"])
    return window_aggregate(words, time_col, ["word"], aggregates, seconds)


def detect_count_spikes(
    lines: DataFrame, seconds: int, min_count: int, min_factor: int
) -> DataFrame:
    """Return words whose window ``count`` reaches ``min_count`` and ``min_factor * previous_count``.

    A sliding window of twice the duration covers both counts, avoiding a self-join. Each window
    containing any line, even one without words, also emits a sentinel row with a null word.
    """

    def tokenize_with_sentinel(line: Column) -> Column:
        return array_append(normalized_words(coalesce(line, lit(""))), None)

    timeline = Timeline.of(lines)
    words = explode_words(lines, tokenize_with_sentinel, [timeline.column])
    elapsed_micros = micros_between(col("window.start"), col(timeline.column))
    current_count = count_if(elapsed_micros >= seconds * MICROS_PER_SECOND)
    counts = (
        words.withColumn("window", timeline.windows(2 * seconds, seconds))
        .groupBy("window", "word")
        .agg(
            current_count.alias("count"),
            (count("*") - current_count).alias("previous_count"),
        )
    )
    threshold = greatest(lit(min_count), min_factor * col("previous_count"))
    spikes = counts.filter(
        col("count") >= when(col("word").isNull(), 1).otherwise(threshold)
    )
    midpoint = add_seconds(timeline.true_time(col("window.start")), seconds)
    return spikes.select(
        midpoint.alias("window_start"), "word", "count", "previous_count"
    )


def sessionize(lines: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Group each key's lines into sessions. A gap of more than ``gap_seconds`` starts a new session.

    Rows with a null key only advance the watermark.
    """
    timeline = Timeline.of(lines)
    sessions = lines.groupBy(
        key, session_window(timeline.column, f"{gap_seconds} seconds")
    ).agg(
        timeline.true_time(F.min(timeline.column)).alias("first_at"),
        timeline.true_time(F.max(timeline.column)).alias("last_at"),
        count(key).alias("lines"),
        F.sum(F.size(raw_words(col("line")))).alias("words"),
    )
    return sessions.filter(col("lines") > 0).drop("session_window")


def roll_up_word_counts(lines: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count words in a batch DataFrame at several window sizes, labeled by ``size_seconds``.

    The text is read once: each size is rolled up from the previous one and must be a multiple of it.
    """
    if any(longer % shorter for shorter, longer in pairwise(sizes)):
        raise ValueError(f"each window length must divide the next: {list(sizes)}")
    windowed = lines.withColumn(
        "window_start", window_start(col("arrived_at"), sizes[0])
    )
    levels = [count_words(windowed, raw_words, ["window_start"])]
    for size in sizes[1:]:
        start = window_start(col("window_start"), size).alias("window_start")
        levels.append(
            levels[-1].groupBy(start, "word").agg(F.sum("count").alias("count"))
        )
    return union_all(
        [
            level.select(lit(size).alias("size_seconds"), "*")
            for size, level in zip(sizes, levels)
        ]
    )

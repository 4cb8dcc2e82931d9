"""Counts and reductions with user-defined tokenizers, mappers, key selectors and reduce functions."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from wordtide.functions.python import make_flat_map_udf
from wordtide.functions.text import cooccurrence_pairs, normalized_words, utf16_length
from wordtide.functions.times import timestamp_to_ntz, ntz_to_timestamp, window_start
from wordtide.operators.records import decode_payloads
from wordtide.operators.windows import window_aggregate
from wordtide.operators.words import count_templates, count_words
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sinks.folder import ParquetSink
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import run_replays
from wordtide.streaming.clock import with_clock_watermark
from wordtide.streaming.reducing import RunningAggregate, RunningReduce, WindowReduce
from wordtide.streaming.runtime import write_stream


def user_flat_map_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams using a custom tokenizer that emits each line's adjacent word pairs."""

    def extract_bigrams(line: Column) -> Column:
        return cooccurrence_pairs(normalized_words(line))

    lines_df = CaptureReader(spark, data_dir).text_table("socket_lines")
    return count_words(lines_df, extract_bigrams).select("word.*", "count")


USER_FLAT_MAP_PAIRS_SQL = f"""
SELECT first_word, second_word, count(*) AS count
FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS second_word
      FROM {sql.unnest_normalized_words("socket_lines")})
WHERE second_word IS NOT NULL GROUP BY ALL
"""


def user_map_and_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with a custom mapper and key selector: mask numbers, then group by the first token."""
    records_df = (
        CaptureReader(spark, data_dir).records("payload").dropna(subset=["payload"])
    )
    counts_df = count_templates(
        decode_payloads(records_df),
        mapping=lambda line: regexp_replace(line, "[0-9]+", "#"),
        key=lambda template: substring_index(template, " ", 1),
    )
    return counts_df.withColumnRenamed("key", "head")


USER_MAP_AND_KEY_COUNT_SQL = f"""
SELECT split_part(template, ' ', 1) AS head, count(*) AS records, count(DISTINCT template) AS templates
FROM (SELECT regexp_replace(line, '[0-9]+', '#', 'g') AS template FROM {sql.RECORDS})
WHERE template IS NOT NULL GROUP BY head
"""


def user_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each connection's longest line with a custom running aggregate, keeping the earliest on ties."""
    workspace = Workspace(spark, "running-reduce")
    has_line = col("line").isNotNull()
    order_cols = ["arrived_at", "line_id"]
    negated_length = (-length("line")).cast("long").alias("shortness")
    replay = CaptureReader(spark, data_dir).replay(
        "socket_lines", "conn_id", *order_cols, negated_length, where=has_line
    )
    candidates_df = replay.stream.select(
        "conn_id", *order_cols, struct("shortness", *order_cols).alias("best")
    )
    reducer = RunningAggregate(["conn_id"], order_cols, {"best": F.min})
    run_replays(
        [replay],
        lambda: reducer.start(candidates_df, workspace.output, workspace.checkpoint),
    )
    results_df = workspace.results(
        "line_id bigint, conn_id bigint, best struct<shortness: bigint, line_id: bigint>"
    )
    longest_line_exprs = (
        "best.line_id AS best_line_id",
        "-best.shortness AS best_length",
    )
    return results_df.selectExpr("line_id", "conn_id", *longest_line_exprs)


USER_RUNNING_REDUCE_SQL = """
SELECT line_id, conn_id, best.line_id AS best_line_id, -best.shortness AS best_length
FROM (SELECT line_id, conn_id,
             min({'shortness': -length(line), 'time': epoch_us(arrived_at), 'line_id': line_id})
                 OVER (PARTITION BY conn_id ORDER BY arrived_at, line_id) AS best
      FROM socket_lines WHERE line IS NOT NULL)
"""


def user_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute custom hourly aggregates per event type: row count and the sum, min and max of finite values."""
    workspace = Workspace(spark, "window-reduce")
    event_time = ntz_to_timestamp(col("ts")).alias("time")
    replay = CaptureReader(spark, data_dir).replay(
        "events",
        event_time,
        "event_type",
        "value",
        order="time",
        where=col("ts").isNotNull(),
    )
    finite_value = when(F.abs("value") < float("inf"), col("value"))
    agg_exprs = [
        count("*").alias("count"),
        F.sum(finite_value).alias("total"),
        F.min(finite_value).alias("low"),
        F.max(finite_value).alias("high"),
    ]
    events_df = with_clock_watermark(replay.with_final_tick(), "time")
    hourly_df = window_aggregate(
        events_df, "time", ["event_type"], agg_exprs, seconds=3600
    )
    hourly_df = hourly_df.withColumn(
        "window_start", timestamp_to_ntz(col("window_start"))
    )
    run_replays(
        [replay],
        lambda: write_stream(hourly_df, workspace.output, workspace.checkpoint),
    )
    return workspace.results(
        "window_start timestamp_ntz, event_type string, count bigint, "
        "total double, low double, high double"
    )


USER_WINDOW_REDUCE_SQL = """
SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS count,
       sum(finite) AS total, min(finite) AS low, max(finite) AS high
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
"""


def python_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a windowed reduce with a Python function that no built-in aggregate can express.

    Counts lines and ``repeats`` per connection and minute. Repeats are consecutive duplicate
    lines, which indicate a producer that is stuck or sending twice.
    """

    def merge_segments(left: dict, right: dict) -> dict:
        return {
            "first": left["first"],
            "last": right["last"],
            "lines": left["lines"] + right["lines"],
            "repeats": left["repeats"]
            + right["repeats"]
            + (left["last"] == right["first"]),
        }

    workspace = Workspace(spark, "python-window-reduce")
    replay = CaptureReader(spark, data_dir).replay(
        "socket_lines", "line_id", "conn_id", "arrived_at", "line"
    )
    value_type = "struct<first: string, last: string, lines: bigint, repeats: bigint>"
    line_value = when(
        col("line").isNotNull(), struct("line", "line", lit(1), lit(0)).cast(value_type)
    )
    values_df = replay.with_final_tick().withColumn("value", line_value).drop("line")
    reducer = WindowReduce(
        ["conn_id"], ["arrived_at", "line_id"], merge_segments, 60, associative=True
    )
    run_replays(
        [replay],
        lambda: reducer.start(values_df, workspace.output, workspace.checkpoint),
    )
    results_df = workspace.results(
        f"window_start timestamp, conn_id bigint, value {value_type}"
    )
    return results_df.select("window_start", "conn_id", "value.lines", "value.repeats")


PYTHON_WINDOW_REDUCE_SQL = f"""
SELECT window_start, conn_id, count(*) AS lines, count(*) FILTER (line = previous) AS repeats
FROM (SELECT {sql.window(60)} AS window_start, conn_id, line,
             lag(line) OVER (PARTITION BY conn_id, window_start ORDER BY arrived_at, line_id) AS previous
      FROM socket_lines WHERE line IS NOT NULL)
GROUP BY ALL
"""


def left_to_right_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connection's exponential moving average of line length, both running and per minute.

    The reduce function is not associative, so each connection's lengths are reduced strictly in order.
    """

    def update_ema(acc: dict, value: dict) -> dict:
        ema = 0.9 * acc["smoothed"] + 0.1 * value["smoothed"]
        return {"line_id": value["line_id"], "lines": acc["lines"] + 1, "smoothed": ema}

    workspace = Workspace(spark, "strict-reduce")
    has_line = col("line").isNotNull()
    key_cols = ["conn_id"]
    order_cols = ["arrived_at", "line_id"]
    window_seconds = 60
    value_type = "struct<line_id: bigint, lines: bigint, smoothed: double>"
    line_value = (
        struct("line_id", lit(1), utf16_length(col("line")))
        .cast(value_type)
        .alias("value")
    )
    replay = CaptureReader(spark, data_dir).replay(
        "socket_lines", *key_cols, *order_cols, line_value, where=has_line
    )
    window_reducer = WindowReduce(key_cols, order_cols, update_ema, window_seconds)
    window_sink = ParquetSink(workspace.path("minutes"))
    run_replays(
        [replay],
        lambda: RunningReduce(key_cols, order_cols, update_ema).start(
            replay.stream, workspace.output, workspace.checkpoint
        ),
        lambda: window_reducer.start(
            replay.with_final_tick(), window_sink, workspace.path("minute-checkpoint")
        ),
    )

    def select_with_scope(scope: str, df: DataFrame) -> DataFrame:
        columns = (
            "value.line_id",
            "conn_id",
            "window_start",
            "value.lines",
            "value.smoothed",
        )
        return df.select(lit(scope).alias("scope"), *columns)

    running_df = workspace.results(
        f"conn_id bigint, arrived_at timestamp, value {value_type}"
    )
    running_df = running_df.withColumn(
        "window_start", window_start(col("arrived_at"), window_seconds)
    )
    windowed_df = window_sink.read(
        spark, f"conn_id bigint, window_start timestamp, value {value_type}"
    )
    return select_with_scope("running", running_df).union(
        select_with_scope("window", windowed_df)
    )


LEFT_TO_RIGHT_REDUCE_SQL = f"""
WITH measured AS (
    SELECT line_id, conn_id, arrived_at, {sql.window(60)} AS window_start, {sql.WORD_LENGTH}::DOUBLE AS size
    FROM (SELECT *, line AS word FROM socket_lines WHERE line IS NOT NULL)
), gathered AS (
    SELECT 'running' AS scope, line_id, conn_id, window_start,
           list(size) OVER (PARTITION BY conn_id ORDER BY arrived_at, line_id) AS sizes
    FROM measured
    UNION ALL
    SELECT 'window', last(line_id ORDER BY arrived_at, line_id), conn_id, window_start,
           list(size ORDER BY arrived_at, line_id)
    FROM measured GROUP BY conn_id, window_start
)
SELECT * EXCLUDE (sizes), len(sizes) AS lines, list_reduce(sizes, lambda a, b: 0.9 * a + 0.1 * b) AS smoothed
FROM gathered
"""


def python_process_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per output tag using a Python function that can emit to several outputs per line.

    Routing rules assign exactly one tag to each word. This function instead extracts mentions,
    hashtags and numbers from the socket lines, so a word can go to zero or more outputs.
    """
    patterns = {"mention": r"@\w+", "hashtag": r"#\w+", "number": r"\d+"}

    def extract_tagged_tokens(line: str) -> Iterator[tuple[str, str]]:
        for tag, pattern in patterns.items():
            yield from ((tag, token) for token in re.findall(pattern, line, re.ASCII))

    lines_df = CaptureReader(spark, data_dir).text_table("socket_lines")
    tokenizer = make_flat_map_udf(
        extract_tagged_tokens, "struct<tag: string, word: string>"
    )
    return count_words(lines_df, tokenizer).select("word.*", "count")


PYTHON_PROCESS_OUTPUTS_SQL = r"""
SELECT CASE word[1] WHEN '@' THEN 'mention' WHEN '#' THEN 'hashtag' ELSE 'number' END AS tag,
       word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[@#]\w+') || regexp_extract_all(line, '\d+')) AS word
      FROM socket_lines)
GROUP BY word
"""

"""Topic throughput, latency and source-to-sink reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
    zeroifnull,
)

from wordtide.functions.times import (
    micros_between,
    window_start_from_index,
    window_index,
)
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ranges import explode_range
from wordtide.operators.records import deduplicate_records, payload_size
from wordtide.operators.words import union_all
from wordtide.storage import materialize

DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def compute_topic_throughput(
    deliveries: DataFrame, seconds: int, start_by: Column | None = None
) -> DataFrame:
    """Return ``records`` and ``payload_bytes`` per topic for every window the log spans.

    ``idle_windows`` counts consecutive empty windows ending at the current one. If the log begins
    after the ``start_by`` timestamp, the output is padded with empty windows back to that time.
    """
    active_index = col("number")
    indexed = deliveries.withColumns(
        {
            "number": window_index(col("arrived_at"), seconds),
            "size": zeroifnull(payload_size()),
        }
    )
    grouped = deduplicate_records(indexed, "number", "size").groupBy("topic", "number")
    active_windows = grouped.agg(
        count("*").alias("records"), F.sum("size").alias("payload_bytes")
    )
    active_windows = materialize(active_windows, "busy-windows")

    # Fill gaps with empty windows after each active window and before each topic's first.
    first, last = (
        active_windows.agg(aggregate("number")).scalar() for aggregate in (F.min, F.max)
    )
    if start_by is not None:
        first = least(first, window_index(start_by, seconds))
    window_spec = Window.partitionBy("topic").orderBy("number")
    spans = active_windows.withColumns(
        {
            "since": when(row_number().over(window_spec) == 1, first).otherwise(
                active_index
            ),
            "until": coalesce(lead("number").over(window_spec) - 1, last),
        }
    )
    index = col("window")
    idle_count = when(index >= active_index, index - active_index).otherwise(
        index - col("since") + 1
    )
    return explode_range(spans, col("since"), col("until"), "window").select(
        "topic",
        window_start_from_index(index, seconds).alias("window_start"),
        when(index == active_index, col("records")).otherwise(0).alias("records"),
        when(index == active_index, col("payload_bytes"))
        .otherwise(0)
        .alias("payload_bytes"),
        idle_count.alias("idle_windows"),
    )


def compute_delay_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return approximate quantiles and the exact maximum of creation-to-arrival delay per topic.

    Each quantile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    delay = micros_between(col("created_at"), col("arrived_at"))
    delays = deliveries.filter(col("created_at").isNotNull()).withColumn("delay", delay)
    estimates = percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy)
    summary = (
        deduplicate_records(delays, "delay")
        .groupBy("topic")
        .agg(
            count("*").alias("records"),
            estimates.cast("array<double>").alias("estimates"),
        )
    )
    # The sketch uses doubles, which lose precision on centuries-long delays. Look up the exact values.
    quantile_cols = (
        F.min(
            when(col("delay").cast("double") == col("estimates")[i], col("delay"))
        ).alias(name)
        for i, name in enumerate(DELAY_QUANTILES)
    )
    joined = join_lookup(delays, summary, ["topic"])
    return joined.groupBy("topic", "records").agg(
        *quantile_cols, F.max("delay").alias("max_us")
    )


def count_lines_by_dataset(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each ``line``, including null, with one count column per dataset."""
    lines = union_all(
        [df.select("line", lit(name).alias("place")) for name, df in datasets.items()]
    )
    return lines.groupBy("line").agg(
        *(count_if(col("place") == name).alias(name) for name in datasets)
    )


def reconcile_lines(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return the lines whose counts differ between source and sink."""
    counts = count_lines_by_dataset({"in_source": source, "in_sink": sink})
    source_count = col("in_source")
    sink_count = col("in_sink")
    status = (
        when(sink_count < source_count, "lost")
        .when(source_count == 0, "foreign")
        .otherwise("doubled")
    )
    return counts.filter(source_count != sink_count).withColumn("status", status)

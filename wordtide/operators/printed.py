"""Parse and audit the printed output of earlier word count jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from wordtide.functions.styles import parse_any_style

INVALID_STYLE = "invalid"
RUNNING_STYLE = "running"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``style``, ``word`` and ``count``. Unrecognized lines get the style ``invalid``."""
    parsed = lines.withColumn("_parsed", parse_any_style(col("line")))
    return parsed.select(*lines.columns, "_parsed.*").fillna(INVALID_STYLE, ["style"])


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse output lines, dropping log messages and malformed lines."""
    # A generator parses each line once; a filter would make Spark parse it twice.
    parsed = array_compact(array(parse_any_style(col("line"))))
    return lines.select("*", inline(parsed))


def compute_final_totals(results: DataFrame) -> DataFrame:
    """Return the ``total`` per run and word: the maximum running count or the sum of window counts."""
    count = col("count")
    is_running = col("run_kind") == RUNNING_STYLE
    total = coalesce(F.max(when(is_running, count)), F.sum(when(~is_running, count)))
    return results.groupBy("run_id", "run_kind", "word").agg(
        total.alias("total"), F.count("*").alias("lines")
    )


def compute_file_count_totals(lines: DataFrame) -> DataFrame:
    """Sum each word's final ``count`` across all runs of the file count job."""
    results = parse_valid_lines(lines.filter(col("run_kind") == RUNNING_STYLE))
    file_counts = results.filter(
        (col("style") == "tuple") & col("word").rlike(r"\A[a-z0-9_]+\z")
    )
    return (
        compute_final_totals(file_counts)
        .groupBy("word")
        .agg(F.sum("total").alias("count"))
    )


def audit_running_counts(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose counts have gaps or duplicates in the sequence 1 to ``highest``.

    The first missing count is either 1 or an observed count plus 1. Each row emits both candidates,
    so two aggregations can find the smallest missing count without a per-key sort.
    """
    count = col("count")
    candidates = array(
        *(
            struct(number.cast("long").alias("number"), lit(printed).alias("printed"))
            for number, printed in ((count, 1), (count + 1, 0), (lit(1), 0))
        )
    )
    grouped = results.select(*keys, inline(candidates)).groupBy(*keys, "number")
    number = col("number")
    is_present = col("times") > 0
    max_count = F.max(when(is_present, number))
    num_distinct = count_if(is_present)
    audit = (
        grouped.agg(F.sum("printed").alias("times"))
        .groupBy(*keys)
        .agg(
            max_count.alias("highest"),
            (max_count - num_distinct).alias("missing"),
            (F.sum("times") - num_distinct).alias("repeated"),
            when(max_count > num_distinct, F.min(when(~is_present, number))).alias(
                "first_missing"
            ),
        )
    )
    return audit.filter((col("missing") > 0) | (col("repeated") > 0))

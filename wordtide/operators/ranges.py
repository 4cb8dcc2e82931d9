"""Explode integer ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from wordtide.session import get_parallelism

RUN_LENGTH = 8192
MAX_SPANS = 65536


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, in column ``name``.

    A single range can produce a third of the output. To avoid skew, ranges are split into spans and
    repartitioned across all tasks. Each span is exploded in chunks small enough to fit in an array.
    """
    low, high, width, run_start = (
        col(column) for column in ("_low", "_high", "_width", "_run")
    )
    min_width = call_function("div", high - low, lit(MAX_SPANS)) + 1
    spans = (
        df.withColumns({"_low": first.cast("long"), "_high": last.cast("long")})
        .filter(low <= high)
        .withColumn("_width", greatest(min_width, lit(RUN_LENGTH)))
        .withColumn("_low", explode(sequence(low, high, width)))
        .withColumn("_high", low + least(high - low, width - 1))
    )
    return (
        spans.repartition(get_parallelism(df.sparkSession), *df.columns, "_low")
        .withColumn("_run", explode(sequence(low, high, lit(RUN_LENGTH))))
        .withColumn(
            name,
            explode(
                sequence(
                    run_start, run_start + least(high - run_start, lit(RUN_LENGTH - 1))
                )
            ),
        )
        .drop("_low", "_high", "_width", "_run")
    )


def expand_running_counts(
    totals: DataFrame, added: str = "added", total: str = "total"
) -> DataFrame:
    """Emit a running ``count`` for each of the last ``added`` occurrences, ending at ``total``.

    When every occurrence has weight 1, running counts can be derived from the totals alone, which
    avoids shuffling or sorting the individual occurrences.
    """
    first = col(total) - col(added) + 1
    expanded = explode_range(totals, first, col(total), "_count").drop(added, total)
    return expanded.withColumnRenamed("_count", "count")

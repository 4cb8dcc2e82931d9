"""Running word count over text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.styles import CountStyle
from wordtide.functions.text import normalized_words
from wordtide.operators.ranges import expand_running_counts
from wordtide.operators.words import count_words, with_formatted_line
from wordtide.sinks.console import PrintSink
from wordtide.sources.files import from_lines, read_text


def count_updates(lines: DataFrame) -> DataFrame:
    """Return running counts, with one ``word, count, line`` row per occurrence of each normalized word."""
    totals = count_words(lines, normalized_words)
    increments = totals.select(
        "word", col("count").alias("added"), col("count").alias("total")
    )
    return with_formatted_line(expand_running_counts(increments), CountStyle.TUPLE)


def count_files(
    spark: SparkSession, input_paths: Sequence[str] = (), output_dir: str | None = None
) -> None:
    """Write each running count update as ``(word,count)`` to ``output_dir``, which must not exist.

    Defaults to a built-in sample if no input paths are given, and prints the lines if ``output_dir`` is None.
    """
    updates = count_updates(
        read_text(spark, input_paths) if input_paths else from_lines(spark)
    )
    if output_dir is None:
        PrintSink().write(updates)
    else:
        updates.select("line").write.text(output_dir)


def export_counts(
    counts: DataFrame, style: CountStyle, output_dir: str, single_file: bool = False
) -> None:
    """Write ``word, count`` rows to a new directory as UTF-8 text, one line per row."""
    lines = counts.select(style.format())
    (lines.repartition(1) if single_file else lines).write.text(output_dir)

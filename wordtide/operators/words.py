"""Operators for tokenizing lines and aggregating word counts."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, posexplode

from wordtide.functions.styles import CountStyle

Tokenizer = Callable[[Column], Column]
"""A function that splits a text column into an array column, e.g. ``raw_words`` or ``normalized_words``."""


def explode_words(
    lines: DataFrame,
    tokenizer: Tokenizer,
    keep_cols: Sequence[str] = (),
    text: str = "line",
) -> DataFrame:
    """Return one row per word occurrence, with ``keep_cols`` and a ``word`` column."""
    return lines.select(*keep_cols, explode(tokenizer(col(text))).alias("word"))


def posexplode_words(
    lines: DataFrame,
    tokenizer: Tokenizer,
    keep_cols: Sequence[str] = (),
    text: str = "line",
) -> DataFrame:
    """Like ``explode_words``, but add ``pos``, the zero-based position of each word in its line."""
    words = lines.select(
        *keep_cols, posexplode(tokenizer(col(text))).alias("pos", "word")
    )
    return words.withColumn("pos", col("pos").cast("long"))


def count_words(
    lines: DataFrame, tokenizer: Tokenizer, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each ``word``, grouped by ``group_cols``."""
    return (
        explode_words(lines, tokenizer, group_cols).groupBy(*group_cols, "word").count()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_words_by_source(
    sources: Mapping[str, DataFrame], tokenizer: Tokenizer
) -> DataFrame:
    """Return each word's total ``count``, plus a count column named after each key in ``sources``."""
    lines = union_all(
        [
            df.select(lit(i).alias("source"), "line")
            for i, df in enumerate(sources.values())
        ]
    )
    source_counts = [
        count_if(col("source") == i).alias(name) for i, name in enumerate(sources)
    ]
    words = explode_words(lines, tokenizer, ["source"])
    return words.groupBy("word").agg(*source_counts, count("*").alias("count"))


def count_templates(
    lines: DataFrame,
    mapping: Callable[[Column], Column],
    key: Callable[[Column], Column],
) -> DataFrame:
    """Map each line to a template and group the templates by a ``key`` computed from them.

    ``records`` is the number of lines per key and ``templates`` is the number of distinct
    templates. Pre-aggregating by template spreads the work for a skewed key across many tasks.
    """
    templates = lines.groupBy(mapping(col("line")).alias("template")).count()
    return templates.groupBy(key(col("template")).alias("key")).agg(
        F.sum("count").alias("records"), count("*").alias("templates")
    )


def with_formatted_line(counts: DataFrame, style: CountStyle) -> DataFrame:
    """Add a ``line`` column with ``word`` and ``count`` formatted in the given style."""
    return counts.withColumn("line", style.format())

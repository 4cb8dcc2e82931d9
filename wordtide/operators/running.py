"""Skew-resistant running aggregates for batch DataFrames.

A window partitioned only by key sorts all rows of a hot key in a single task. Instead, rows are
range-partitioned into blocks along the sort order. Partial aggregates per key and block provide
each block's initial value (its prefix), so the blocks can be processed in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from wordtide.operators.blocks import (
    BLOCK_COL,
    IS_DATA_ROW_COL,
    range_block_id,
    union_initial_values,
)
from wordtide.operators.words import Tokenizer, posexplode_words, explode_words
from wordtide.session import get_parallelism

MergeableAggregate = Callable[[str], Column]
"""An aggregate that can be applied to its own results, such as ``F.sum``, ``F.min`` or ``F.max``."""

# Target size of stored text per block, which limits the word occurrences one task sorts.
TEXT_BYTES_PER_BLOCK = 64 << 20


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    block_id: Column | None = None,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per key.

    Ties in ``order_by`` are accumulated one row at a time. ``block_id`` may be any expression that
    is non-decreasing in the sort order; by default it is derived from a sample of ``df``.
    """
    with_blocks = df.withColumn(
        BLOCK_COL, range_block_id(df, order_by) if block_id is None else block_id
    )
    return aggregate_from_prefixes(
        with_blocks,
        compute_block_prefixes(with_blocks, keys, aggregates),
        keys,
        order_by,
        aggregates,
    )


def compute_block_prefixes(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Aggregate all preceding blocks for each key and block, omitting all-null results."""
    partials = df.groupBy(*keys, BLOCK_COL).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = partials.withColumns(
        {
            name: aggregate(name).over(preceding_blocks)
            for name, aggregate in aggregates.items()
        }
    )
    return prefixes.filter(reduce(or_, (col(name).isNotNull() for name in aggregates)))


def aggregate_from_prefixes(
    df: DataFrame,
    prefixes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Compute running aggregates per key and block, starting from the matching row in ``prefixes``."""
    return _aggregate_within_blocks(
        union_initial_values(df, prefixes), keys, order_by, aggregates
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str = "total",
) -> DataFrame:
    """Add ``output_col``, the running sum of ``weight`` per key, including the current row."""
    return running_aggregate(
        df.withColumn(output_col, weight), keys, order_by, {output_col: F.sum}
    )


def running_word_count(
    df: DataFrame,
    tokenizer: Tokenizer,
    order_by: Sequence[str],
    text_col: str = "line",
    size_bytes: int = 0,
) -> DataFrame:
    """Return each word occurrence in ``text_col`` with its ``pos`` and running ``count``.

    A first pass counts words per block. The resulting prefixes and the texts are then partitioned
    by block, so the texts are shuffled once and the much larger exploded rows are never shuffled.
    Pass the table's ``size_bytes`` to create enough blocks to bound the size of each task's sort.
    """
    num_blocks = max(
        get_parallelism(df.sparkSession), size_bytes // TEXT_BYTES_PER_BLOCK
    )
    aggregates = {"count": F.sum}
    texts = df.select(
        *order_by, text_col, range_block_id(df, order_by, num_blocks).alias(BLOCK_COL)
    )
    words = explode_words(texts, tokenizer, [BLOCK_COL], text_col)
    prefixes = compute_block_prefixes(
        words.withColumn("count", lit(1)), ["word"], aggregates
    )

    def tokenize_row(text: Column) -> Column:
        return when(col(IS_DATA_ROW_COL), tokenizer(text)).otherwise(array("word"))

    partitioned = union_initial_values(texts, prefixes).repartitionById(
        num_blocks, BLOCK_COL
    )
    exploded = posexplode_words(
        partitioned,
        tokenize_row,
        [BLOCK_COL, IS_DATA_ROW_COL, "count", *order_by],
        text_col,
    )
    counts = _aggregate_within_blocks(
        exploded.fillna(1, ["count"]), ["word"], [*order_by, "pos"], aggregates
    )
    return counts.select(*order_by, "pos", "word", "count")


def _aggregate_within_blocks(
    seeded: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    window_spec = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(IS_DATA_ROW_COL, *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: aggregate(name).over(window_spec)
        for name, aggregate in aggregates.items()
    }
    return (
        seeded.withColumns(running_cols)
        .filter(IS_DATA_ROW_COL)
        .drop(IS_DATA_ROW_COL, BLOCK_COL)
    )

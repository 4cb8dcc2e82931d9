"""Reduce values by key with a user-defined Python function.

The function combines an earlier and a later value into one of the same type and must not mutate
either. Structs are passed as dicts. By default, a single task reduces each key strictly left to
right, holding one Arrow batch at a time. With ``associative=True``, each key is instead reduced in
blocks across multiple tasks. Both modes preserve order.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit

from wordtide.operators.blocks import (
    BLOCK_COL,
    IS_DATA_ROW_COL,
    range_block_id,
    union_initial_values,
)

ReduceFunction = Callable[[Any, Any], Any]

VALUE = "value"


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: ReduceFunction,
    associative: bool = False,
) -> DataFrame:
    """Reduce each key's values, sorted by ``order_by``, to a single ``value``."""
    if not associative:
        return _reduce_groups(df, keys, order_by, func)
    with_blocks = df.withColumn(BLOCK_COL, range_block_id(df, order_by))
    return _reduce_groups(
        _reduce_groups(with_blocks, [*keys, BLOCK_COL], order_by, func),
        keys,
        [BLOCK_COL],
        func,
    )


def running_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: ReduceFunction,
    initial_values: DataFrame | None = None,
    associative: bool = False,
) -> DataFrame:
    """Replace ``value`` with the running reduction per key, including the current row.

    ``initial_values`` provides a starting ``value`` per key, applied before any rows.
    """
    if not associative:
        seeded = union_initial_values(
            df, df.limit(0) if initial_values is None else initial_values
        )
        return (
            _scan_groups(seeded, keys, [IS_DATA_ROW_COL, *order_by], func)
            .filter(IS_DATA_ROW_COL)
            .select(*df.columns)
        )

    with_blocks = df.withColumn(BLOCK_COL, range_block_id(df, order_by))
    partials = _reduce_groups(with_blocks, [*keys, BLOCK_COL], order_by, func)
    if initial_values is not None:
        partials = partials.unionByName(initial_values.withColumn(BLOCK_COL, lit(-1)))

    # A key's accumulated value at the end of one block is the initial value of its next block.
    next_block = lead(BLOCK_COL).over(Window.partitionBy(*keys).orderBy(BLOCK_COL))
    cumulative = _scan_groups(
        partials.withColumn("_next", next_block), keys, [BLOCK_COL], func
    )
    prefixes = cumulative.select(*keys, col("_next").alias(BLOCK_COL), VALUE).dropna(
        subset=[BLOCK_COL]
    )

    scanned = _scan_groups(
        union_initial_values(with_blocks, prefixes),
        [*keys, BLOCK_COL],
        [IS_DATA_ROW_COL, *order_by],
        func,
    )
    return scanned.filter(IS_DATA_ROW_COL).select(*df.columns)


def _reduce_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], func: ReduceFunction
) -> DataFrame:
    """Return the final value of each group's running reduction."""
    scanned = _scan_groups(df.select(*keys, *order_by, VALUE), keys, order_by, func)
    return scanned.filter("_ends").select(*keys, VALUE)


def _scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], func: ReduceFunction
) -> DataFrame:
    """Compute each group's running reduction. ``_starts`` and ``_ends`` flag its first and last rows."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            results = []
            for is_first, value in zip(
                batch["_starts"].to_pylist(), batch[VALUE].to_pylist()
            ):
                acc = value if is_first else func(acc, value)
                results.append(acc)
            field = batch.schema.field(VALUE)
            field_index = batch.schema.get_field_index(VALUE)
            yield batch.set_column(field_index, field, pa.array(results, field.type))

    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    flagged = df.withColumns(
        {
            "_starts": lag(lit(False), default=True).over(window_spec),
            "_ends": lead(lit(False), default=True).over(window_spec),
        }
    )
    return flagged.sortWithinPartitions(*keys, *order_by).mapInArrow(
        scan_partition, flagged.schema
    )

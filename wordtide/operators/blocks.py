"""Range-partition rows into similarly sized blocks so that ordered operations can run in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, TimestampType

from wordtide.functions.arrays import bind_once
from wordtide.session import get_parallelism

BLOCK_COL = "_block"
IS_DATA_ROW_COL = "_is_row"

BLOCKS_PER_TASK = 2
SAMPLES_PER_BLOCK = 64


def range_block_id(
    df: DataFrame,
    order_cols: Sequence[str],
    num_blocks: int | None = None,
    size: int | None = None,
) -> Column:
    """Return a block ID from 0 to ``num_blocks - 1`` that is non-decreasing in ``order_cols``.

    Boundaries come from a fixed-size sample of the full sort key, so blocks stay balanced even when
    the leading column has ties or outliers. They are computed eagerly and embedded as a literal,
    so the expression yields the same ID in every branch of a plan and on every task retry.
    The boundaries only affect load balancing, never results.

    ``size`` is the row count, if the caller already knows it.
    """
    num_blocks = num_blocks or _default_num_blocks(df)
    if num_blocks == 1:
        return lit(0)
    boundaries = _sample_boundaries(
        df, order_cols, num_blocks, df.count() if size is None else size
    )
    return _search_boundaries(boundaries, num_blocks - 1, _sort_key(df, order_cols))


def with_range_block_id(
    df: DataFrame, order_cols: Sequence[str], reference_df: DataFrame, size: int
) -> DataFrame:
    """Add ``BLOCK_COL`` as ``range_block_id`` would, sampling from the ``size`` rows of ``reference_df``.

    Each binary search step is a separate projection. Spark generates code for these but interprets
    the single expression from ``range_block_id``, so prefer this form for large, word-level inputs.
    """
    num_blocks = _default_num_blocks(df)
    rank = col(BLOCK_COL)
    boundaries = sort_array(
        _sample_boundaries(reference_df, order_cols, num_blocks, size)
    )
    sort_key = col("_position")
    df = df.withColumns({"_position": _sort_key(df, order_cols), BLOCK_COL: lit(0)})
    for step in _binary_search_steps(num_blocks - 1):
        should_advance = get(boundaries, rank + (step - 1)) <= sort_key
        df = df.withColumn(BLOCK_COL, when(should_advance, rank + step).otherwise(rank))
    return df.drop("_position")


def is_skewed_key(
    df: DataFrame, key_cols: Sequence[str], size: int, within: Sequence[str] = ()
) -> Column:
    """Flag keys holding more than one block's share of the ``size`` rows, based on a fixed-size sample.

    With ``within``, rows are counted per key and those columns. There are no more skewed keys than
    blocks. Like the block boundaries, they are embedded as literals and only affect load balancing.
    """
    key_hash = xxhash64(*key_cols)
    by_key = _sample_rows(df, _default_num_blocks(df), size).groupBy(
        key_hash.alias("_key"), *within
    )
    skewed_df = by_key.agg(count("*").alias("_rows")).filter(
        col("_rows") >= SAMPLES_PER_BLOCK
    )
    skewed_hashes = [row[0] for row in skewed_df.select("_key").collect()]
    return key_hash.isin(skewed_hashes) if skewed_hashes else lit(False)


def compute_quantile_blocks(
    df: DataFrame, order_col: str, num_blocks: int
) -> tuple[Column, int]:
    """Like ``range_block_id`` for one timestamp or integer column; also return the row count, in a single pass."""
    sort_key = _to_json_safe_column(df, order_col).cast("long")
    quantiles = percentile_approx(
        sort_key, [i / num_blocks for i in range(1, num_blocks)] or [1.0]
    )
    num_rows, boundaries_json = df.agg(
        count("*"), to_json(F.slice(quantiles, 1, num_blocks - 1))
    ).first()
    return (
        _search_boundaries(
            from_json(lit(boundaries_json or "[]"), "array<long>"), num_blocks, sort_key
        ),
        num_rows,
    )


def union_initial_values(df: DataFrame, initial_values_df: DataFrame) -> DataFrame:
    """Union each block's initial values with the data rows to avoid a join.

    ``IS_DATA_ROW_COL`` is null for initial values, so sorting by it puts them first in their block.
    """
    return df.withColumn(IS_DATA_ROW_COL, lit(True)).unionByName(
        initial_values_df, allowMissingColumns=True
    )


def _default_num_blocks(df: DataFrame) -> int:
    return BLOCKS_PER_TASK * get_parallelism(df.sparkSession)


def _sort_key(df: DataFrame, order_cols: Sequence[str]) -> Column:
    return struct(
        *(_to_json_safe_column(df, col_name).alias(col_name) for col_name in order_cols)
    )


def _sample_rows(df: DataFrame, num_blocks: int, size: int) -> DataFrame:
    return df.sample(
        fraction=min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(size, 1)), seed=0
    )


def _sample_boundaries(
    df: DataFrame, order_cols: Sequence[str], num_blocks: int, size: int
) -> Column:
    """Return a constant array with the lower bound of every block except the first."""
    sort_keys_df = df.select(_sort_key(df, order_cols).alias("position"))
    sample_df = _sample_rows(sort_keys_df, num_blocks, size).agg(
        collect_list("position").alias("sample")
    )
    boundaries = bind_once(
        sort_array("sample"), lambda keys: _select_split_points(keys, num_blocks - 1)
    )
    (boundaries_json,) = sample_df.select(to_json(boundaries)).first()
    return from_json(
        lit(boundaries_json), ArrayType(sort_keys_df.schema["position"].dataType)
    )


def _select_split_points(items: Column, num_splits: int) -> Column:
    """Return the ``num_splits`` elements that divide an array into equal parts, or none if it is empty."""
    indices = sequence(lit(1), lit(num_splits))
    spacing = F.size(items) / (num_splits + 1)
    return array_compact(
        transform(indices, lambda i: get(items, (i * spacing).cast("int")))
    )


def _to_json_safe_column(df: DataFrame, col_name: str) -> Column:
    """Return the column, converting timestamps to epoch microseconds to preserve precision in JSON."""
    is_timestamp = isinstance(df.schema[col_name].dataType, TimestampType)
    return unix_micros(col_name) if is_timestamp else col(col_name)


def _binary_search_steps(size: int) -> list[int]:
    return [1 << power for power in reversed(range(size.bit_length()))]


def _search_boundaries(boundaries: Column, size: int, sort_key: Column) -> Column:
    """Count the boundaries less than or equal to ``sort_key`` using binary search."""
    boundaries = sort_array(boundaries)
    steps = lit(_binary_search_steps(size))

    def advance_rank(rank: Column, step: Column) -> Column:
        return when(
            get(boundaries, rank + step - 1) <= sort_key, rank + step
        ).otherwise(rank)

    return aggregate(steps, lit(0), advance_rank)

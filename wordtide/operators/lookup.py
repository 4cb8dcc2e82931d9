"""Lookup joins that are robust to skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from wordtide.storage import materialize

# Keys are broadcast as 8-byte hashes, so this limits memory use to a few dozen megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` with a lookup table that has one row per key.

    The lookup table is materialized first, so Spark broadcasts it only if it is actually small. Otherwise
    adaptive query execution (AQE) splits the skewed partitions. AQE skips that optimization when a
    downstream operator could reuse the join's partitioning; the null-safe condition prevents such reuse.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    materialized_df = materialize(lookup_df, "lookup").withColumnsRenamed(key_aliases)
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(materialized_df, join_condition).drop(*key_aliases.values())


def build_key_prefilter(
    keys_df: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps at least the rows of a large table whose keys appear in ``keys_df``.

    ``keys_df`` is counted eagerly. If it is small, its key hashes are broadcast to drop unmatched rows
    before any shuffle. Otherwise the filter is a no-op and a downstream join does the filtering.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return lambda df: df

    def prefilter(df: DataFrame) -> DataFrame:
        hashes_df = keys_df.select(
            xxhash64(*(col(key).cast(df.schema[key].dataType) for key in join_keys))
        )
        return df.join(
            broadcast(hashes_df.toDF("_hash")),
            xxhash64(*join_keys) == col("_hash"),
            "left_semi",
        )

    return prefilter

"""Count-based windows, which close after a fixed number of rows rather than a time interval."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, least, lit, when

from wordtide.operators.blocks import BLOCK_COL, is_skewed_key, with_range_block_id
from wordtide.operators.ranges import explode_range
from wordtide.operators.running import running_aggregate
from wordtide.streaming.ordered import OrderedOperator, get_state_for_batch_keys


@dataclass(frozen=True)
class CountWindows(OrderedOperator):
    """Emits a result for each complete block of ``size`` rows per key, in time order.

    Results contain the keys, a 1-based ``block_no``, and the ``first_at`` and ``last_at`` timestamps.
    The state stores each key's running count and the start time of its latest block.
    """

    size: int
    keys: Sequence[str] = ("word",)
    time: str = "arrived_at"

    @property
    def state_keys(self) -> Sequence[str]:
        return self.keys

    def state_shape(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, self.time, lit(0).cast("long").alias("total"))

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys, self.time).agg(count("*").alias("added"))

    def advance(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return one row per key and block updated by the batch, with the key's running ``total``."""
        # Seed each key's running sum with its state: one row in its latest block, weighted by the prior total.
        weighted_df = batch_df.withColumn("total", col("added")).unionByName(
            get_state_for_batch_keys(batch_df, state_df, self.keys).withColumn(
                "added", lit(0)
            )
        )
        row_count = batch_df.count()
        order_cols = [self.time, "added"]
        bucketed_df = with_range_block_id(weighted_df, [self.time], batch_df, row_count)
        skew_bucket = when(
            is_skewed_key(batch_df, self.keys, row_count), col(BLOCK_COL)
        ).otherwise(0)
        totals_df = running_aggregate(
            bucketed_df, self.keys, order_cols, {"total": F.sum}, skew_bucket
        )

        last_row = col("total")
        first_row = least(last_row - col("added") + 1, last_row)
        bounds_df = totals_df.withColumns(
            {
                "first_block": self._block_of(first_row),
                "last_block": self._block_of(last_row),
                "first_at": col(self.time),
                "last_at": col(self.time),
            }
        )
        ranges_df = self._merge(bounds_df, "first_block", "last_block")
        exploded_df = explode_range(
            ranges_df, col("first_block"), col("last_block"), "block_no"
        )
        return (
            self._merge(exploded_df, "block_no").filter(col("added") > 0).drop("added")
        )

    def results(self, updated_df: DataFrame) -> DataFrame:
        return updated_df.filter(col("total") >= col("block_no") * self.size).drop(
            "total"
        )

    def next_state(self, updated_df: DataFrame) -> DataFrame:
        latest_block_start = F.max("first_at").alias(self.time)
        return updated_df.groupBy(*self.keys).agg(
            latest_block_start, F.max("total").alias("total")
        )

    def _merge(self, df: DataFrame, *block_cols: str) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("last_at", "total", "added"))
        return df.groupBy(*self.keys, *block_cols).agg(
            F.min("first_at").alias("first_at"), *max_exprs
        )

    def _block_of(self, row_number: Column) -> Column:
        return call_function("div", row_number - 1, lit(self.size)) + 1

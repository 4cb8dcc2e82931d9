"""Running count per key with an idle timeout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct, when

from wordtide.functions.times import MICROS_PER_SECOND, micros_between, window_index
from wordtide.operators.blocks import (
    BLOCK_COL,
    IS_DATA_ROW_COL,
    is_skewed_key,
    union_initial_values,
    with_range_block_id,
)
from wordtide.operators.ranges import expand_running_counts
from wordtide.operators.running import aggregate_from_prefixes
from wordtide.streaming.ordered import Materializer, OrderedOperator


@dataclass(frozen=True)
class ExpiringCount(OrderedOperator):
    """Computes a running ``count`` per key that resets after a gap longer than ``idle_seconds``.

    Keys not seen within that timeout of the latest row are evicted, so the state stays bounded on
    an unbounded stream of new keys.
    """

    idle_seconds: int
    keys: Sequence[str] = ("word",)
    time: str = "arrived_at"

    def state_shape(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, self.time, lit(0).cast("long").alias("total"))

    def condense(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, self.time)

    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        return self.advance_once(df, state_df, keep=lambda summary_df: summary_df)

    def advance_once(
        self, df: DataFrame, state_df: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Return the rows with block IDs plus a summary per key and block, caching only the summaries."""
        # No block is longer than the idle timeout, so a count can reset only between blocks. Sampled
        # range boundaries split skewed keys further, even when the batch covers a short time range.
        row_count = df.count()
        skew_offset = when(
            is_skewed_key(df, self.keys, row_count), col(BLOCK_COL)
        ).otherwise(0)
        block_id = window_index(col(self.time), self.idle_seconds) + skew_offset
        blocked_df = with_range_block_id(df, [self.time], df, row_count)
        increments_df = blocked_df.withColumns(
            {BLOCK_COL: block_id, "total": lit(1).cast("long")}
        )
        intermediate_df = union_initial_values(
            increments_df, keep(self._spans(increments_df, state_df))
        )
        return intermediate_df.withColumn(
            "_bursts", is_skewed_key(df, self.keys, row_count, within=[self.time])
        )

    def results(self, intermediate_df: DataFrame) -> DataFrame:
        def compute_running_totals(
            increments_df: DataFrame, summary_df: DataFrame
        ) -> DataFrame:
            prefixes_df = summary_df.select(
                *self.keys, BLOCK_COL, col("_opening").alias("total")
            )
            return aggregate_from_prefixes(
                increments_df, prefixes_df, self.keys, [self.time], {"total": F.sum}
            )

        group_cols = [*self.keys, self.time, BLOCK_COL]
        is_bursty = col("_bursts")
        data_df = intermediate_df.filter(IS_DATA_ROW_COL)
        summary_df = intermediate_df.filter(col("_opening") > 0)
        regular_df = compute_running_totals(
            data_df.filter(~is_bursty).select(*group_cols, "total"),
            summary_df.filter(~is_bursty),
        )
        # Range boundaries cannot split rows with the same timestamp, so keys skewed on one timestamp
        # are pre-aggregated per timestamp and then expanded back to individual rows.
        timestamp_counts_df = (
            data_df.filter(is_bursty)
            .groupBy(*group_cols)
            .agg(count("*").alias("added"))
        )
        bursty_df = compute_running_totals(
            timestamp_counts_df.withColumn("total", col("added")),
            summary_df.filter(is_bursty),
        )
        return regular_df.withColumnRenamed("total", "count").unionByName(
            expand_running_counts(bursty_df)
        )

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        summary_df = intermediate_df.filter(col(IS_DATA_ROW_COL).isNull())
        max_event_time = summary_df.agg(F.max(self.time)).scalar()
        active_df = summary_df.filter(
            micros_between(col(self.time), max_event_time) <= self._idle_micros
        )
        latest = F.max(struct(self.time, "total")).alias("_latest")
        return active_df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")

    @property
    def _idle_micros(self) -> int:
        return self.idle_seconds * MICROS_PER_SECOND

    def _spans(self, increments_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the initial count, last timestamp and final ``total`` for each key and block.

        The previous state is treated as a block that sorts before all others.
        """
        summary_df = (
            increments_df.unionByName(state_df, allowMissingColumns=True)
            .groupBy(*self.keys, BLOCK_COL)
            .agg(
                F.min(self.time).alias("_first"),
                F.max(self.time).alias("_last"),
                F.sum("total").alias("_size"),
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(
            col(BLOCK_COL).asc_nulls_first()
        )
        gap_micros = micros_between(lag("_last").over(key_window), col("_first"))
        summary_df = summary_df.withColumns(
            {
                "_continues": gap_micros <= self._idle_micros,
                "_before": F.sum("_size").over(key_window) - col("_size"),
            }
        )
        expired_count = F.max(
            when(col("_continues"), 0).otherwise(col("_before"))
        ).over(key_window)
        summary_df = summary_df.withColumn("_opening", col("_before") - expired_count)
        block_end_cols = col("_last").alias(self.time), (
            col("_opening") + col("_size")
        ).alias("total")
        return summary_df.select(*self.keys, BLOCK_COL, "_opening", *block_end_cols)

"""Running and windowed stream aggregations with user-supplied functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from wordtide.functions.times import window_start
from wordtide.operators.blocks import BLOCK_COL, range_block_id
from wordtide.operators.reducing import (
    VALUE,
    ReduceFunction,
    reduce_by_key,
    running_reduce,
)
from wordtide.operators.running import (
    MergeableAggregate,
    compute_block_prefixes,
    aggregate_from_prefixes,
)
from wordtide.streaming.ordered import OrderedOperator, get_state_for_batch_keys


@dataclass(frozen=True)
class RunningAggregate(OrderedOperator):
    """Replaces each column in ``aggregates`` with its running aggregate per key.

    Uses Spark's built-in aggregates, so execution stays in the JVM and a hot key is spread across
    tasks. ``order`` must be unique within each key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    aggregates: Mapping[str, MergeableAggregate]

    @property
    def state_keys(self) -> Sequence[str]:
        return self.keys

    def state_shape(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, *self.aggregates)

    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        blocked_df = df.withColumn(BLOCK_COL, range_block_id(df, self.order))
        initial_df = get_state_for_batch_keys(df, state_df, self.keys).withColumn(
            BLOCK_COL, lit(-1)
        )
        combined_df = blocked_df.unionByName(initial_df, allowMissingColumns=True)
        prefixes_df = compute_block_prefixes(combined_df, self.keys, self.aggregates)
        return aggregate_from_prefixes(
            blocked_df, prefixes_df, self.keys, self.order, self.aggregates
        )

    def results(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        latest = max_by(struct(*self.aggregates), struct(*self.order)).alias("_last")
        return (
            intermediate_df.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "_last.*")
        )


@dataclass(frozen=True)
class RunningReduce(OrderedOperator):
    """Replaces each row's ``value`` with the running result of a Python reduce function per key.

    ``order`` must be unique within each key. A hot key can be spread across tasks only if the
    function is ``associative``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    rule: ReduceFunction
    associative: bool = False

    @property
    def state_keys(self) -> Sequence[str]:
        return self.keys

    def state_shape(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, VALUE)

    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        initial_df = get_state_for_batch_keys(df, state_df, self.keys)
        return running_reduce(
            df, self.keys, self.order, self.rule, initial_df, self.associative
        )

    def results(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df.groupBy(*self.keys).agg(
            max_by(VALUE, struct(*self.order)).alias(VALUE)
        )


@dataclass(frozen=True)
class WindowReduce(OrderedOperator):
    """Emits ``window_start``, the keys and their reduced ``value`` when a tumbling window closes.

    The first ``order`` column is the event time. Rows with a null value, such as heartbeats, only
    advance event time. The state holds the partial results for the open window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    rule: ReduceFunction
    seconds: int
    associative: bool = False

    def state_shape(self, df: DataFrame) -> DataFrame:
        return self._windowed(df).select("window_start", *self.keys, VALUE)

    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        # State rows have null order columns, so they sort before the batch rows.
        windowed_df = self._windowed(df).unionByName(state_df, allowMissingColumns=True)
        reduced_df = self._reduce(windowed_df)
        open_window_start = windowed_df.agg(F.max("window_start")).scalar()
        return reduced_df.withColumn("_closed", col("window_start") < open_window_start)

    def results(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df.filter("_closed").drop("_closed")

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df.filter(~col("_closed")).drop("_closed")

    def apply(self, df: DataFrame) -> DataFrame:
        """Reduce a static DataFrame, treating every window as closed, including the last."""
        return self._reduce(self._windowed(df))

    def _windowed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", window_start(col(self.order[0]), self.seconds)
        )

    def _reduce(self, windowed_df: DataFrame) -> DataFrame:
        non_null_df = windowed_df.filter(
            col(VALUE).isNotNull() & col("window_start").isNotNull()
        )
        return reduce_by_key(
            non_null_df,
            ["window_start", *self.keys],
            self.order,
            self.rule,
            self.associative,
        )

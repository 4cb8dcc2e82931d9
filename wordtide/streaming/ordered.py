"""Base class for stateful operators whose results depend on row order.

A per-key state function would send all rows of a hot key through one task. These operators
instead process each micro-batch as a static DataFrame and persist their state in a table under the
checkpoint directory. Batches must arrive in the operator's order; rows within a batch need not.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordtide.sinks.base import Sink
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.streaming.runtime import cached, for_each_batch

Materializer = Callable[[DataFrame], DataFrame]
"""Caches a DataFrame until the current micro-batch completes."""


class OrderedOperator(ABC):
    """Computes output rows and the next state from a micro-batch and the previous state."""

    @property
    def state_keys(self) -> Sequence[str]:
        """Key columns used to upsert ``next_state``. If empty, the state is overwritten."""
        return ()

    @abstractmethod
    def state_shape(self, df: DataFrame) -> DataFrame:
        """Project the input to the state columns. Only the resulting schema is used."""

    def condense(self, df: DataFrame) -> DataFrame:
        """Preprocess a batch for ``advance``. The result is cached, so the source is read only once."""
        return df

    @abstractmethod
    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Compute the intermediate DataFrame for ``results`` and ``next_state`` from a preprocessed batch."""

    def advance_once(
        self, df: DataFrame, state_df: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Cache the result of ``advance`` to avoid recomputation. Subclasses may cache only part of it."""
        return keep(self.advance(df, state_df))

    @abstractmethod
    def results(self, intermediate_df: DataFrame) -> DataFrame:
        """Return the output rows for the batch."""

    @abstractmethod
    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        """Return the state to persist for later batches."""

    def apply(self, df: DataFrame) -> DataFrame:
        """Run the operator on a static DataFrame as a single batch."""
        empty_state_df = df.sparkSession.createDataFrame(
            [], self._state_columns(df)
        ).limit(0)
        return self.results(self.advance(self.condense(df), empty_state_df))

    def start(self, df: DataFrame, sink: Sink, checkpoint: str) -> StreamingQuery:
        """Start a streaming query that writes the operator's results to a sink."""
        table = self.state_table(df, checkpoint)
        save_state = table.write if self.state_keys else table.replace

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                self.condense(batch_df)
            ) as input_df, ExitStack() as cache_stack:
                # Read the state version preceding this batch so that a replay produces the same rows.
                state_df = table.read(
                    batch_df.sparkSession,
                    batch_id,
                    input_df if self.state_keys else None,
                )
                intermediate_df = self.advance_once(
                    input_df, state_df, lambda x: cache_stack.enter_context(cached(x))
                )
                sink.write(self.results(intermediate_df), batch_id)
                save_state(self.next_state(intermediate_df), batch_id)

        return for_each_batch(df, process_batch, checkpoint)

    def state_table(self, df: DataFrame, checkpoint: str) -> KeyedTable:
        """Return the state table for a query over ``df`` with the given checkpoint."""
        return KeyedTable(
            f"{checkpoint}/carried", self._state_columns(df), self.state_keys
        )

    def _state_columns(self, df: DataFrame) -> str:
        schema = self.state_shape(df).schema
        return ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )


def get_state_for_batch_keys(
    batch_df: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the state rows whose keys appear in the batch, using null-safe equality."""
    batch_keys_df = batch_df.select(*keys).distinct()
    return state_df.join(
        batch_keys_df,
        [state_df[key].eqNullSafe(batch_keys_df[key]) for key in keys],
        "left_semi",
    )

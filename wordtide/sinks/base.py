"""Base interface for sinks."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class Sink(ABC):
    """A destination for batch or streaming DataFrames."""

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        """Write a batch DataFrame or one micro-batch. The same ``batch_id`` may be retried after a failure."""

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that sends the streaming DataFrame ``df`` to this sink."""
        return df.writeStream.foreachBatch(self.write)

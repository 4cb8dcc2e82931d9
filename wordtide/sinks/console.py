"""Console sink for human-readable output."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from wordtide.session import is_local
from wordtide.sinks.base import Sink


@dataclass(frozen=True)
class PrintSink(Sink):
    """Prints every ``line`` without the table formatting or truncation of Spark's console sink.

    With ``on_executors``, each task prints to its executor's log, which avoids sending all rows
    through the driver. This is the default on a cluster. Otherwise rows are printed to the
    driver's stdout, one partition at a time.
    """

    on_executors: bool | None = None

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        def print_lines(rows: Iterable[Row]) -> None:
            for (line,) in rows:
                print(line)
            print(end="", flush=True)

        on_executors = (
            not is_local(df.sparkSession)
            if self.on_executors is None
            else self.on_executors
        )
        if on_executors:
            df.select("line").foreachPartition(print_lines)
        else:
            print_lines(df.select("line").toLocalIterator(prefetchPartitions=True))

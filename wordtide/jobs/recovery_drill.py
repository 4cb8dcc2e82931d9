"""Fault injection for testing recovery from a crash after a batch is written but before it is committed."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordtide.sinks.base import Sink


class RehearsedCrash(RuntimeError):
    """Raised deliberately to simulate a crash."""


class CrashDrill(Sink):
    """Wraps a sink and fails once, immediately after batch ``crash_at`` is written."""

    def __init__(self, sink: Sink, crash_at: int = 0):
        self._sink = sink
        self._crash_at = crash_at
        self.has_crashed = False

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        self._sink.write(df, batch_id)
        if batch_id >= self._crash_at and not self.has_crashed:
            self.has_crashed = True
            raise RehearsedCrash(f"crashing on purpose after writing batch {batch_id}")

    def confirm(self) -> None:
        """Raise if the failure was never injected, since recovery was then not exercised."""
        if not self.has_crashed:
            raise RuntimeError(
                f"the job never reached batch {self._crash_at}, where it was to crash"
            )

    def run(self, start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Start a query that writes to this sink, restarting it from its checkpoint after the injected failure."""
        query = start_query()
        try:
            query.processAllAvailable()
        except StreamingQueryException as exc:
            if RehearsedCrash.__name__ not in str(exc):
                raise
            query.stop()
            return start_query()
        return query

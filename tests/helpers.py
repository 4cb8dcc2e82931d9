"""Streaming test helpers and pure-Python reference implementations of decoding and tokenization."""

import re
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.sinks.base import Sink
from wordtide.streaming.runtime import drain

BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME`` (midnight UTC)."""
    return BASE_TIME + timedelta(seconds=seconds)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_capture_rows(capture_dir: str, table_name: str) -> list[SimpleNamespace]:
    """Read the rows of a captured table without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{capture_dir}/{table_name}.parquet").to_pylist()
    ]


def make_record(
    offset: int,
    payload: bytes | None,
    key: bytes | None = None,
    ids=(),
    second: float = 0,
) -> tuple:
    """Build a record for topic ``t``, partition 0, with one ``record-id`` header per id."""
    headers = [("record-id", record_id) for record_id in ids]
    return (
        "t",
        0,
        offset,
        key,
        payload,
        timestamp_at(second - 1),
        0,
        headers,
        timestamp_at(second),
    )


def decode_bytes(data: bytes | None) -> str | None:
    return None if data is None else data.decode(errors="replace")


def split_raw(line: str | None) -> list[str]:
    if line is None:
        return []
    tokens = re.split("[ \t\n\x0b\f\r]", line)
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def split_normalized(line: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (line or "").lower())


class Inbox:
    """Parquet-backed streaming source that tests append rows to."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._columns = schema
        self.stream = spark.readStream.schema(schema).parquet(path)

    def add(self, *rows: tuple) -> None:
        df = self._spark.createDataFrame(list(rows), self._columns)
        df.repartition(1).write.mode("append").parquet(self._path)


def run_with_restarts(
    source: Inbox, start_query: Callable[[], StreamingQuery], *batches: list[tuple]
) -> None:
    """Restart the query for each batch, forcing it to recover all state from its checkpoint."""
    for batch in batches:
        source.add(*batch)
        drain(start_query())


class RecordingSink(Sink):
    """Idempotent sink that records the given columns. A replayed batch overwrites its earlier output."""

    def __init__(self, *columns: str):
        self._columns = columns
        self.batches: dict[int, list[tuple]] = {}

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        self.batches[batch_id] = collect_sorted(df, *self._columns)

    @property
    def rows(self) -> list[tuple]:
        return sort_rows(row for batch in self.batches.values() for row in batch)


class AppendingSink(RecordingSink):
    """Append-only sink that records every write, including replays, like a message broker."""

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        super().write(df, len(self.batches))

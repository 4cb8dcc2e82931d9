"""Reader for captures: recorded text-stream input stored as a directory of Parquet tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.text import decode_utf8
from wordtide.operators.records import (
    POSITION_COLUMNS,
    deduplicate_records,
    decode_payloads,
)
from wordtide.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from wordtide.sources.replay import Replay
from wordtide.sources.topics import RECORD_SCHEMA
from wordtide.storage import Location

COLUMNS = {
    "topic_records": RECORD_SCHEMA,
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, partition_id bigint, "
        "next_offset bigint, committed_at timestamp"
    ),
    "text_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, content binary"
    ),
    "input_paths": "arg_no bigint, folder string",
    "socket_lines": (
        "line_id bigint, conn_id bigint, host_name string, port_no int, arrived_at timestamp, "
        "line string"
    ),
    "socket_chunks": "conn_id bigint, chunk_no bigint, arrived_at timestamp, payload binary",
    "feed_strings": "seq_no bigint, emitted_at timestamp, line string",
    "printed_lines": "print_id bigint, run_id bigint, run_kind string, line string",
    "documents": "doc_id bigint, text string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}

# Session config key for the minimum number of micro-batches in a replay, even for a small capture.
MIN_SLICES = "spark.wordtide.replay.minSlices"

# On-disk sizes: the input per core in one micro-batch, Spark's minimum scan split, and the
# minimum amount of text that justifies a separate task.
BATCH_BYTES_PER_CORE = 128 << 20
MIN_SPLIT_BYTES = 4 << 20
MIN_SHARE_BYTES = 256 << 10


@dataclass(frozen=True)
class CaptureReader:
    """Reads tables from ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the raw table."""
        return self.spark.read.schema(COLUMNS[name]).parquet(self._location(name).path)

    def text_table(self, name: str) -> DataFrame:
        """Read the table, repartitioning if needed for CPU-bound work such as tokenization."""
        return self._spread(name, self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the table's files in no particular order, without copying them."""
        location = self._location(name)
        # The file source accepts a directory or a glob, but not the literal path of a single file.
        path = (
            location.path
            if location.is_folder()
            else f"{self.folder}/{{{name}}}.parquet"
        )
        reader = self.spark.readStream.schema(COLUMNS[name])
        reader = reader.options(
            maxBytesPerTrigger=self._batch_bytes(), **UNLIMITED_FILE_AGE_OPTIONS
        )
        return self._spread(name, reader.parquet(path))

    def replay(
        self,
        name: str,
        *columns: str | Column,
        order: str = "arrived_at",
        where: Column | None = None,
    ) -> Replay:
        """Replay the selected columns in batches ordered by ``order``. Duplicate rows are kept."""
        df = self.table(name) if where is None else self.table(name).filter(where)
        return Replay.in_slices(
            df.select(*columns), self.slices(name), order, partial(self._spread, name)
        )

    def replay_records(
        self, *columns: str | Column, topic: str | None = None
    ) -> Replay:
        """Replay deliveries from one or all topics, with ``arrived_at``, their position and ``columns``."""
        topic_filter = None if topic is None else col("topic") == topic
        return self.replay(
            "topic_records",
            "arrived_at",
            *POSITION_COLUMNS,
            *columns,
            where=topic_filter,
        )

    def size_bytes(self, name: str) -> int:
        return self._location(name).usage().size_bytes

    def slices(self, name: str) -> int:
        """Return the number of micro-batches used to replay the table, which is at least two."""
        required_slices = 1 + self.size_bytes(name) // self._batch_bytes()
        return max(required_slices, 2, int(self.spark.conf.get(MIN_SLICES, "0")))

    def file_texts(self) -> DataFrame:
        """Read the text files, with each file's full decoded content in ``line``."""
        return self.text_table("text_files").withColumn(
            "line", decode_utf8(col("content"))
        )

    def deliveries(self) -> DataFrame:
        """Read all topic records, including redeliveries, with the payload decoded into ``line``."""
        return decode_payloads(self.text_table("topic_records"))

    def records(self, *columns: str) -> DataFrame:
        """Read deduplicated topic records, with their position and the given columns."""
        return deduplicate_records(self.table("topic_records"), *columns)

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.parquet")

    def _batch_bytes(self) -> int:
        return BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        return repartition_small_scan(df, self._location(name))


def repartition_small_scan(df: DataFrame, location: Location) -> DataFrame:
    """Repartition a table whose scan would leave most cores idle. Large tables are left unchanged."""
    num_files, size_bytes = location.usage()
    if location.is_folder():
        scan_tasks = max(num_files, size_bytes // BATCH_BYTES_PER_CORE)
    else:
        scan_tasks = min(location.row_groups(), 1 + size_bytes // MIN_SPLIT_BYTES)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_SHARE_BYTES
    )
    return df.repartition(num_partitions) if num_partitions > 2 * scan_tasks else df

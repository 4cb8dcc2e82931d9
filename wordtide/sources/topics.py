"""Topics that act as both sources and sinks, backed by Kafka or by Parquet directories."""

import uuid
from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from wordtide.functions.headers import HEADERS_TYPE
from wordtide.session import current_query_id
from wordtide.sinks.base import Sink
from wordtide.storage import Location, write_once

RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, record_key binary, payload binary, "
    f"created_at timestamp, timestamp_type int, headers {HEADERS_TYPE}, arrived_at timestamp"
)


class Topic(Sink):
    """Base topic. Reads return ``RECORD_SCHEMA`` rows; writes require ``payload`` and ``headers``."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records as they are published."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Writes are at-least-once. ``starting_offsets`` applies only to a stream's first run; later runs
    resume from the checkpointed offsets. ``options`` are passed through to the connector, for
    security settings or a rate limit such as ``maxOffsetsPerTrigger``.
    """

    brokers: str
    name: str
    group: str = "wordtide"
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "startingOffsets", self.starting_offsets
        )
        return from_kafka(reader.options(**self.read_options()).load())

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        to_kafka(df).write.format("kafka").options(**self.write_options()).save()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return to_kafka(df).writeStream.format("kafka").options(**self.write_options())

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "groupIdPrefix": self.group,
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by the Parquet directory ``root/name``, for chaining jobs without a broker.

    Any number of jobs can publish to it, and each of their micro-batches is written exactly once.
    Published records have no keys or offsets, but files of captured records retain theirs.
    Streams start at the earliest record and track the names of processed files for one week.
    """

    root: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream)

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        producer_id = current_query_id(df.sparkSession) or uuid.uuid4()
        arrived_at = current_timestamp().alias("arrived_at")
        records_df = df.select(
            lit(self.name).alias("topic"), "payload", "headers", arrived_at
        )
        write_once(records_df, self._path, f"{producer_id}-{batch_id}")

    @property
    def _path(self) -> str:
        return f"{self.root}/{self.name}"

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        Location(spark, self._path).make_folder()
        return (
            reader.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._path)
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka connector rows to ``RECORD_SCHEMA``, setting ``arrived_at`` to the processing time."""
    return df.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
        col("timestamp").alias("created_at"),
        col("timestampType").alias("timestamp_type"),
        col("headers").cast(HEADERS_TYPE).alias("headers"),
        current_timestamp().alias("arrived_at"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Map records to the Kafka connector's write schema, without a message key."""
    return records_df.select(
        col("payload").alias("value"),
        col("headers")
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )

"""Append-only file sinks that write each micro-batch exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from wordtide.sinks.base import Sink
from wordtide.storage import Location, write_once


@dataclass(frozen=True)
class ParquetSink(Sink):
    """A Parquet table, optionally partitioned by the ``partition_by`` columns.

    Streaming writes use Spark's file sink and its commit log, while batch writes are committed by
    rename. In both cases readers never see a partial write. Each directory supports a single writer.
    """

    path: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        write_once(df, self.path, f"batch={batch_id}", partition_by=self.partition_by)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.partition_by)

    def holds(self, spark: SparkSession, batch_id: int = 0) -> bool:
        """Return whether ``write`` has committed this batch."""
        return Location(spark, f"{self.path}/batch={batch_id}").exists()

    def read(self, spark: SparkSession, schema_ddl: str) -> DataFrame:
        """Read the committed rows using the given DDL schema."""
        if not Location(spark, self.path).exists():
            return spark.createDataFrame([], schema_ddl)
        schema = StructType.fromDDL(schema_ddl)
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def read_stream(self, spark: SparkSession, schema_ddl: str) -> DataFrame:
        """Stream rows as they are committed. The directory may initially be empty."""
        Location(spark, self.path).make_folder()
        schema = StructType.fromDDL(schema_ddl)
        # Declare partition columns last, which is where Spark puts them after partition discovery.
        data_fields = [field for field in schema if field.name not in self.partition_by]
        partition_fields = [
            StructField("batch", LongType()),
            *(schema[name] for name in self.partition_by),
        ]
        stream_df = spark.readStream.schema(
            StructType(data_fields + partition_fields)
        ).parquet(self.path)
        return stream_df.select(*schema.names)


@dataclass(frozen=True)
class TextSink(Sink):
    """Writes the ``line`` column to UTF-8 text files."""

    path: str

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        write_once(df.select("line"), self.path, f"batch={batch_id}", "text")

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.select("line").writeStream.format("text").option("path", self.path)

"""Scratch space for one run of a plan."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.sinks.folder import ParquetSink
from wordtide.storage import ScratchFolder


class Workspace:
    """A new shared scratch directory with a ``checkpoint`` path and an ``output`` sink for a plan's job."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = ScratchFolder(spark, label).path
        self.checkpoint = self.path("checkpoint")
        self.output = ParquetSink(self.path("output"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self._folder}/{name}"

    def results(self, schema: str) -> DataFrame:
        """Read the output sink using ``schema``, a DDL string."""
        return self.output.read(self._spark, schema)

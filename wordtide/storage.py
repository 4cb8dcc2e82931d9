"""Shared file system utilities: scratch directories, lineage truncation and atomic writes."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wordtide.session import current_query_id, is_local


class StorageUsage(NamedTuple):
    """The file count and total size under a path."""

    files: int
    size_bytes: int


class Location:
    """A path on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def is_on_local_disk(self) -> bool:
        return self.uri().startswith("file:")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def usage(self) -> StorageUsage:
        summary = self._system.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which limits its scan parallelism."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_class.open(self._system.getConf(), self._path)) as reader:
            return reader.getRowGroups().size()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_file(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def lasting_root(spark: SparkSession) -> str | None:
    """The shared folder, if ``spark.checkpoint.dir`` names one that a later process can find again."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root and f"{root.rstrip('/')}/wordtide"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    if root := lasting_root(spark):
        return root
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return f"{sc.getCheckpointDir()}/wordtide"


class ManagedFolder(Location):
    """A directory created by this process. The library never deletes anything else."""

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)


class ScratchFolder(ManagedFolder):
    """A unique temporary directory on shared storage, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, f"{get_shared_root(spark)}/scratch/{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._system.deleteOnExit(self._path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, and a plain scan on which adaptive execution can split a skewed join.
    """
    path = f"{ScratchFolder(df.sparkSession, label).path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(
    df: DataFrame,
    parent: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> ManagedFolder | None:
    """Write ``df`` to the directory ``parent/name`` atomically and idempotently.

    Files are written to a hidden staging directory that is then renamed, so readers never see partial
    output. An existing target means an earlier attempt succeeded, so it is left unchanged. A stream
    that finds another query's output fails instead of treating its own batch as committed.

    Return the directory if this call created it, otherwise ``None``.
    """
    spark = df.sparkSession
    target = Location(spark, f"{parent}/{name}")
    query_id = current_query_id(spark)
    query_marker = f"_query-{query_id}"
    if target.exists():
        if query_id is not None and query_marker not in target.names():
            raise FileExistsError(
                f"{target.path} was not written from this query's checkpoint"
            )
        # A retried micro-batch must still be computed, or its state stores would not advance.
        df.write.format("noop").mode("append").save()
        return None
    staging = Location(spark, f"{parent}/_pending/{uuid.uuid4().hex}")
    df.write.format(file_format).partitionBy(*partition_by).save(staging.path)
    if query_id is not None:
        Location(spark, f"{staging.path}/{query_marker}").make_file(b"")
    staging.move_to(target)
    return ManagedFolder(spark, target.path)

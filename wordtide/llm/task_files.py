"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each file is renamed to its final path only once complete, and a retried task overwrites the same
path. A manifest, committed by Spark like any other table, lists the files from successful attempts.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wordtide.storage import Location

MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    return location.uri()


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` if the ``with`` block succeeds."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a seekable file. Files on a local or mounted disk are memory-mapped to avoid a copy."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file list evenly; it is so small that it would otherwise go to a single task."""
    return files.repartition(max(files.count(), 1))

"""Helpers for running this package's vectorized code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wordtide.storage import Location, ScratchFolder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group sizes."""
    _ship_library(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to size-bounded slices of sanitized, non-null texts, with one result per text."""
    _ship_library(SparkSession.active().sparkContext)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, slice_bytes)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return one or more row slices, each holding at most ``max_bytes`` excluding its first text."""
    bucket_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def concat_batch_columns(
    batches: Iterable[pa.RecordBatch], *names: str
) -> list[np.ndarray]:
    """Concatenate non-null integer columns across batches, returning one array per column."""
    batches = list(batches)
    return [
        concat_int_arrays(batch[name].to_numpy() for batch in batches) for name in names
    ]


def concat_int_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate integer arrays, returning an empty array if there are none."""
    return np.concatenate([np.empty(0, np.int64), *arrays])


@cache
def _ship_library(sc: SparkContext) -> None:
    """Ship the library's modules to the executors once, so it does not need to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_modules(files("wordtide"), "wordtide"):
            archive.writestr(name, source.read_bytes())
    spark = SparkSession.active()
    target = Location(
        spark, f"{ScratchFolder(spark, 'code').path}/wordtide-{uuid.uuid4().hex}.zip"
    )
    target.make_file(buffer.getvalue())
    sc.addPyFile(target.uri())


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
